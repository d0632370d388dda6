"""Export scorecards as CSV files for annotators, and import their verdicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.basics import (
    first_matching_rule,
    is_not_blank,
    matching_rules,
    name_key,
)
from claimloom.operators.frames import join_lookup
from claimloom.sources.scratch import materialise
from claimloom.sources.store import Append, Replace, Store, Upsert, Version
from claimloom.targets import LINK_PRECISION

VERDICTS = "verdicts"
QUARANTINED_CARDS = "unreadable_cards"
PRECISION_REPORT = "review_precision"

ITEM_KEY = ["item_kind", "item_id"]
VERDICT_COLUMNS = ["first_verdict", "second_verdict"]
CARD_COLUMNS = [*ITEM_KEY, "subreddit", "draw", "evidence", *VERDICT_COLUMNS]

_ITEM_KINDS = ["claim", "link", "cluster"]
_VERDICT_KEY = [*ITEM_KEY, "annotator"]
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_scorecards(scorecards: DataFrame, output_dir: str) -> None:
    """Write scorecards to a new directory as spreadsheet-compatible CSV files."""
    scorecards.select(CARD_COLUMNS).write.csv(output_dir, **_CSV_OPTIONS)


def _parse_verdict(name: str) -> Column:
    """Parse a verdict column as a boolean, returning null for unrecognised values.

    Accepts ``true``, ``yes``, ``y``, ``1`` and their false counterparts, ignoring case.
    """
    return name_key(name).try_cast("boolean")


def import_scorecards(input_dir: str, store: Store) -> Version:
    """Upsert verdicts from a directory of completed scorecards, keyed by item and annotator.

    Rows with an unparseable verdict or an invalid item key are quarantined with the reasons. An
    item with several rows is confirmed only if none of them rejects it. The import is idempotent,
    and a corrected verdict replaces the old one. Precision per item kind is then stored as well.
    """
    schema = ", ".join(f"{name} string" for name in CARD_COLUMNS)
    # Use a null sentinel that no cell contains, so a quoted empty cell stays an empty string.
    scorecards = store.spark.read.csv(
        input_dir,
        schema,
        multiLine=True,
        nullValue="\0",
        enforceSchema=False,
        **_CSV_OPTIONS,
    )
    error_rules = {
        f"bad_{name}": is_not_blank(name) & _parse_verdict(name).isNull()
        for name in VERDICT_COLUMNS
    }
    has_valid_key = F.col("item_kind").isin(_ITEM_KINDS) & is_not_blank("item_id")
    error_rules["no_item"] = ~has_valid_key.eqNullSafe(True)
    scorecards = materialise(
        scorecards.withColumn("reasons", matching_rules(error_rules)), "cards"
    )

    exploded_verdicts = F.posexplode(
        F.array(*map(_parse_verdict, VERDICT_COLUMNS))
    ).alias("place", "verdict")
    verdicts = (
        scorecards.filter(F.size("reasons") == 0)
        .select(*ITEM_KEY, "subreddit", exploded_verdicts)
        .filter(F.isnotnull("verdict"))
        .groupBy(*ITEM_KEY, (F.col("place") + 1).alias("annotator"))
        .agg(
            F.min("subreddit").alias("subreddit"),
            F.bool_and("verdict").alias("verdict"),
        )
    )
    invalid_rows = scorecards.filter(F.size("reasons") > 0).distinct()
    if store.has(VERDICTS):
        verdicts = verdicts.join(
            store.read(VERDICTS), [*_VERDICT_KEY, "verdict"], "left_anti"
        )
        invalid_rows = invalid_rows.subtract(store.read(QUARANTINED_CARDS))
    import_version = store.commit(
        {
            VERDICTS: Upsert(verdicts, _VERDICT_KEY),
            QUARANTINED_CARDS: Append(invalid_rows),
        },
        notes={"from": input_dir},
    )

    precision = F.avg(F.col("verdict").cast("int"))
    target = F.when(F.col("item_kind") == "link", LINK_PRECISION)
    report = store.read(VERDICTS).groupBy("item_kind")
    report = report.agg(
        F.count("*").alias("n_verdicts"),
        precision.alias("kind_precision"),
        target.alias("target"),
        (precision >= target).alias("passed"),
    )
    store.commit({PRECISION_REPORT: Replace(report)})
    return import_version


def read_review_outcomes(store: Store) -> DataFrame:
    """Return each reviewed item with both verdicts and its outcome.

    The outcome is ``confirmed``, ``rejected`` or ``disputed``.
    """
    verdict = F.col("verdict")
    outcome_rules = {"confirmed": F.bool_and(verdict), "rejected": ~F.bool_or(verdict)}
    items = store.read(VERDICTS).groupBy(ITEM_KEY)
    items = items.agg(
        F.min("subreddit").alias("subreddit"),
        *[
            F.max(F.when(F.col("annotator") == n, verdict)).alias(f"verdict_{n}")
            for n in (1, 2)
        ],
        first_matching_rule(outcome_rules, otherwise="disputed").alias("ruling"),
    )
    return join_lookup(items, store.read(PRECISION_REPORT), "item_kind").select(
        *items.columns, "kind_precision"
    )
