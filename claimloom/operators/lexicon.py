"""Lexicon lookups (stop words, sentiment terms, negators, stance cues) as column expressions."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.basics import (
    all_of,
    bind,
    array_or_empty,
    filter_allowed_values,
)
from claimloom.functions.text import phrase_at, tokenize
from claimloom.operators.frames import compute_once, join_lookup

UNDETERMINED = "und"
INLINE_LIMIT = 2_000

_FIELDS = ["term", "kind", "lang", "weight"]
_ENTRIES = "_lexicon_entries"


class Lexicon:
    """A ``(term, kind, lang, weight)`` lookup table for use in column expressions.

    Lexicons with at most ``inline_limit`` terms are inlined into the query plan as hash sets, so
    scoring text needs no join or shuffle. For larger lexicons, :meth:`attach` joins each row to
    the few candidate entries its tokens could match. Both strategies give the same results.
    """

    def __init__(self, table: DataFrame, inline_limit: int = INLINE_LIMIT) -> None:
        self.table = table.select(_FIELDS)
        first_rows = self.table.limit(inline_limit + 1).collect()
        self._inline = first_rows if len(first_rows) <= inline_limit else None

    @cached_property
    def _classes(self) -> list[tuple[str, str, int | None, int]]:
        """The distinct combinations of kind, language, weight and token count (a small set)."""
        if self._inline is not None:
            return list(
                {
                    (r.kind, r.lang, r.weight, r.term.count(" ") + 1)
                    for r in self._inline
                }
            )
        n_tokens = F.size(F.split("term", " "))
        return (
            self.table.select("kind", "lang", "weight", n_tokens).distinct().collect()
        )

    def _inline_terms(self, **filters: str | int | None) -> list[str]:
        return sorted(
            {r.term for r in self._inline if all(r[k] == v for k, v in filters.items())}
        )

    def languages(self, kind: str) -> list[str]:
        """Return the languages that have terms of this kind, in alphabetical order."""
        return sorted(
            {lang for term_kind, lang, _, _ in self._classes if term_kind == kind}
        )

    def weights(self, kind: str) -> list[tuple[str, int | None]]:
        """Return the distinct ``(lang, weight)`` pairs for terms of this kind."""
        pairs = {
            (lang, weight)
            for term_kind, lang, weight, _ in self._classes
            if term_kind == kind
        }
        return sorted(pairs, key=str)

    def attach(self, df: DataFrame, text_col: str) -> DataFrame:
        """Join the candidate entries :meth:`has` needs for ``text_col``; a no-op when inlined."""
        if self._inline is not None:
            return df
        keyed_df = df.withColumn("_text_key", F.md5(F.coalesce(text_col, F.lit(""))))
        tokens_df = keyed_df.select(
            "_text_key", F.explode(F.array_distinct(tokenize(text_col))).alias("word")
        )
        lookup_df = self.table.withColumn("word", F.substring_index("term", " ", 1))
        entries_df = (
            join_lookup(tokens_df, lookup_df, "word", "inner")
            .groupBy("_text_key")
            .agg(F.collect_set(F.struct(*_FIELDS)).alias(_ENTRIES))
        )
        return join_lookup(keyed_df.drop(_ENTRIES), entries_df, "_text_key").drop(
            "_text_key"
        )

    def annotate(self, df: DataFrame, text_col: str, **columns: Column) -> DataFrame:
        """Add columns whose expressions look up the tokens of ``text_col`` in this lexicon."""
        return compute_once(self.attach(df, text_col), **columns).drop(_ENTRIES)

    def has(self, term: Column, kind: str, **filters: str | int | None) -> Column:
        """Check whether ``term`` has an entry with this kind and any given ``lang``/``weight``."""
        if self._inline is not None:
            return term.isin(self._inline_terms(kind=kind, **filters))
        criteria = {"term": term, "kind": kind, **filters}
        return F.exists(
            array_or_empty(F.col(_ENTRIES)),
            lambda entry: all_of(
                entry[name].eqNullSafe(value) for name, value in criteria.items()
            ),
        )

    def listed(self, terms: Column, kind: str, **filters: str | int | None) -> Column:
        """Filter ``terms`` to the elements that satisfy :meth:`has`, keeping duplicates."""
        if self._inline is not None:
            return filter_allowed_values(
                terms, self._inline_terms(kind=kind, **filters)
            )
        return F.filter(terms, lambda term: self.has(term, kind, **filters))

    def possible_phrases(self, tokens: Column, *kinds: str) -> Column:
        """Return the n-grams of ``tokens`` that could match terms of these kinds."""
        lengths = sorted(
            {1} | {n_tokens for kind, _, _, n_tokens in self._classes if kind in kinds}
        )

        def build_ngrams(token: Column, index: Column) -> Column:
            remaining = F.size(tokens) - index
            ngrams = F.array(
                *[
                    F.when(remaining >= n, phrase_at(tokens, index + 1, n))
                    for n in lengths
                ]
            )
            if self._inline is None:
                return ngrams
            first_tokens = {
                r.term.partition(" ")[0] for r in self._inline if r.kind in kinds
            }
            return F.when(token.isin(sorted(first_tokens)), ngrams)

        return F.array_compact(
            F.flatten(F.array_compact(F.transform(tokens, build_ngrams)))
        )

    def is_stopword(self, token: Column) -> Column:
        """Check whether the token is a stop word in any language."""
        return self.has(token, "stopword")

    def language_of(self, tokens: Column) -> Column:
        """Return ``(lang, n_hits)`` for the language with the most stop words in ``tokens``.

        Ties are broken alphabetically. Text with no stop words is labelled ``und``.
        """
        languages = self.languages("stopword")

        def count_hits_per_language(stopwords: Column) -> Column:
            hits = [
                F.size(self.listed(stopwords, "stopword", lang=lang))
                for lang in languages
            ]
            return F.array(F.lit(0), *hits)

        def select_language(hits: Column) -> Column:
            max_hits = F.array_max(hits)
            position = F.array_position(hits, max_hits).cast("int")
            lang = F.element_at(F.lit([UNDETERMINED, *languages]), position)
            return F.struct(lang.alias("lang"), max_hits.cast("long").alias("n_hits"))

        return bind(
            bind(self.listed(tokens, "stopword"), count_hits_per_language),
            select_language,
        )
