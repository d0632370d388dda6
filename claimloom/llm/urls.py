"""URL filtering using manual rules and a tree of path templates learned for each host.

A host's paths form a tree with one segment per level. Numbers and hashes in a segment are first
replaced with wildcards. Then, level by level, rare branches are merged into ``*``, and labelled
branches whose bad-page rates do not differ significantly are also merged, pooling the counts of
their subtrees. A template is blocked if its smoothed bad-page rate is high.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.documents import other_columns
from claimloom.operators.frames import join_summary, join_lookup
from claimloom.sources.scratch import materialise, materialise_with_metric

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER = r"\b(?=[a-fA-F]{0,63}[0-9])(?=[0-9]{0,63}[a-fA-F-])[0-9a-fA-F]{8}[0-9a-fA-F-]{0,56}\b"
_COUNT_COLUMNS = ["n_urls", "n_labelled", "n_bad"]
_PARENT_KEY = ["host", "template"]
_RATE_BANDS = 10

# English keywords that indicate gambling, pharmaceutical or adult spam in a URL.
SPAM_WORDS = (
    "bets betting casino casinos cialis escort escorts gambling jackpot pills poker porn roulette "
    "viagra xxx"
).split()


@dataclass(frozen=True)
class TreeRules:
    """Parameters for building and scoring templates.

    A branch with fewer than ``min_urls`` URLs is rare. A branch with at least ``min_labelled``
    labelled pages may be merged with its siblings, unless a two-proportion z-test exceeds
    ``critical_z``. Segments beyond ``depth`` collapse into one wildcard. Purity (the bad-page rate)
    is smoothed with ``prior_pages`` pseudo-observations at rate ``prior_share``. Templates with a
    purity of at least ``min_purity`` are blocked.
    """

    min_urls: int = 5
    min_labelled: int = 3
    critical_z: float = 1.96
    depth: int = 6
    prior_share: float = 0.2
    prior_pages: float = 2.0
    min_purity: float = 0.8


def _parse_host_and_path() -> list[Column]:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, n)
        for n in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [host.alias("host"), path.alias("path")]


def _path_pattern(rules: TreeRules) -> Column:
    """Normalise the path by dropping empty segments and replacing variable parts with wildcards."""
    path = F.regexp_replace(
        F.regexp_replace("path", _IDENTIFIER, "{id}"), "[0-9]+", "{n}"
    )
    segments = F.array_remove(F.split(path, "/"), "")
    wildcard_suffix = F.when(F.size(segments) > rules.depth, "**")
    return F.concat_ws("/", F.slice(segments, 1, rules.depth), wildcard_suffix)


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _name_branches(branches: DataFrame, rules: TreeRules) -> DataFrame:
    """Assign each non-rare branch a ``name``: its segment, or the label of its merged class.

    Siblings are bucketed into bands by bad-page rate, and adjacent bands are merged unless they
    differ significantly. This limits each parent to eleven rows, regardless of its branch count.
    """
    bad_rate = F.col("n_bad") / F.col("n_labelled")
    band = F.when(
        F.col("n_labelled") >= max(rules.min_labelled, 1),
        F.floor(bad_rate * _RATE_BANDS),
    )
    branches = branches.filter(F.col("n_urls") >= rules.min_urls).withColumn(
        "band", band
    )
    bands = branches.filter(F.isnotnull("band")).groupBy(*_PARENT_KEY, "band")
    bands = bands.agg(*_sum_counts(), F.count("*").alias("n_branches"))

    band_window = Window.partitionBy(*_PARENT_KEY).orderBy("band")
    n, n_bad = F.col("n_labelled"), F.col("n_bad")
    prev_n = F.lag(n).over(band_window)
    prev_n_bad = F.lag(n_bad).over(band_window)
    pooled_rate = (n_bad + prev_n_bad) / (n + prev_n)
    std_error = F.sqrt(pooled_rate * (1 - pooled_rate) * (1 / n + 1 / prev_n))
    classes = (
        bands.withColumn(
            "differs", bad_rate - prev_n_bad / prev_n > rules.critical_z * std_error
        )
        .withColumn("class", F.count_if("differs").over(band_window) + 1)
        .withColumn(
            "n_merged",
            F.sum("n_branches").over(Window.partitionBy(*_PARENT_KEY, "class")),
        )
        .filter("n_merged > 1")
        .select(
            *_PARENT_KEY, "band", F.format_string("{alike %d}", "class").alias("merged")
        )
    )
    joined = join_lookup(branches, classes, [*_PARENT_KEY, "band"])
    return joined.select(
        *_PARENT_KEY, "segment", F.coalesce("merged", "segment").alias("name")
    )


def learn_templates(pages: DataFrame, rules: TreeRules = TreeRules()) -> DataFrame:
    """Learn ``(host, shape, template, purity)`` for all paths in the ``(url, bad)`` rows.

    ``bad`` may be null. All rows are counted, including duplicates. The purity of a template
    without labels equals the prior.
    """
    paths = pages.select(*_parse_host_and_path(), "bad").groupBy(
        "host", _path_pattern(rules).alias("shape")
    )
    paths = paths.agg(
        F.count("*").alias("n_urls"),
        F.count("bad").alias("n_labelled"),
        F.count_if("bad").alias("n_bad"),
        F.lit("").alias("template"),
    )
    segments = F.array_remove(F.split("shape", "/"), "")
    paths, depth = materialise_with_metric(paths, "paths", F.max(F.size(segments)))
    for level in range(depth or 0):
        paths = paths.withColumn("segment", F.get(segments, level))
        branches = (
            paths.filter(F.isnotnull("segment"))
            .groupBy(*_PARENT_KEY, "segment")
            .agg(*_sum_counts())
        )
        joined = join_lookup(
            paths, _name_branches(branches, rules), [*_PARENT_KEY, "segment"]
        )
        next_segment = F.when(F.isnotnull("segment"), F.coalesce("name", F.lit("*")))
        extended = joined.withColumn(
            "template", F.concat_ws("/", "template", next_segment)
        )
        paths = materialise(extended.drop("segment", "name"), "paths")

    prior_n_bad = rules.prior_share * rules.prior_pages
    purity = (F.sum("n_bad") + prior_n_bad) / (F.sum("n_labelled") + rules.prior_pages)
    templates = paths.groupBy(*_PARENT_KEY).agg(purity.alias("purity"))
    return join_lookup(paths, templates, _PARENT_KEY).select(
        "host", "shape", "template", "purity"
    )


def _resolve_host_rules(hosts: DataFrame, manual_rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains, highest precedence first."""
    name = F.concat("host", "path")
    entry = F.struct(
        -F.length(name),
        F.col("verdict") != "block",
        name.alias("name"),
        "path",
        "verdict",
    )
    manual_rules = manual_rules.dropna(subset=["host", "path", "verdict"])
    manual_rules = manual_rules.select(
        F.col("host").alias("domain"), entry.alias("entry")
    ).distinct()
    n_labels = F.size(F.split("domain", r"\."))
    max_labels = manual_rules.agg(F.max(n_labels)).first()[0] or 1
    domains = F.array(
        [F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)]
    )
    host_domains = hosts.distinct().withColumn(
        "domain", F.explode(F.array_distinct(domains))
    )
    matches = join_lookup(host_domains, manual_rules, "domain", "inner")
    return matches.groupBy("host").agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )


def apply_rules(pages: DataFrame, manual_rules: DataFrame) -> DataFrame:
    """Add or replace ``host``, ``path``, the ``rule`` that matches ``url``, and its ``verdict``.

    A rule ``(host, path, verdict)`` matches its host and subdomains by path prefix. The longest
    match takes precedence, with ties resolved to ``block``. If no rule matches, ``rule`` and
    ``verdict`` are null. A null URL, or one without ``://``, has an empty host and path. Rules with
    a null field are ignored.
    """
    df = pages.select(*_parse_host_and_path(), F.struct("*").alias("row"))
    df = join_summary(
        df, _resolve_host_rules(df.select("host"), manual_rules), ["host"], "left"
    )
    best_match = F.get(
        F.filter("entries", lambda entry: F.col("path").startswith(entry.path)), 0
    )
    return df.select(
        *other_columns(pages, ["host", "path", "rule", "verdict"], within="row"),
        "host",
        "path",
        best_match["name"].alias("rule"),
        best_match["verdict"].alias("verdict"),
    )


def with_weak_labels(
    pages: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Add or replace the weak label ``bad`` after :func:`apply_rules`, for an unreviewed crawl.

    A manual rule's verdict is used as the label. Other pages are bad if their host or path contains
    one of ``spam_words`` as a whole word (case-insensitive), and unlabelled otherwise. A single
    keyword match does not block a page: a template needs several to outweigh the prior.
    """
    pattern = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, spam_words))})(?!\p{{L}})"
    has_spam_word = (
        F.concat("host", "path").rlike(pattern) if spam_words else F.lit(False)
    )
    return pages.withColumn(
        "bad", F.coalesce(F.col("verdict") == "block", F.when(has_spam_word, True))
    )


def apply_templates(
    pages: DataFrame, templates: DataFrame, rules: TreeRules = TreeRules()
) -> DataFrame:
    """Fill in the verdicts that :func:`apply_rules` left null; add ``template`` and ``purity``.

    Unseen paths are allowed, and URLs are never truncated. All rows are preserved, including
    duplicates, and empty input gives empty output.
    """
    df = pages.select(
        "host", _path_pattern(rules).alias("shape"), F.struct("*").alias("row")
    )
    learned_verdict = F.when(F.col("purity") >= rules.min_purity, "block").otherwise(
        "allow"
    )
    return join_summary(df, templates, ["host", "shape"], "left").select(
        *other_columns(pages, ["verdict", "template", "purity"], within="row"),
        F.coalesce("row.verdict", learned_verdict).alias("verdict"),
        "template",
        "purity",
    )
