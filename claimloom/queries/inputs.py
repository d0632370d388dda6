"""Query input tables and the derived layers shared by several queries."""

from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import DataFrame

from claimloom.operators.entities import canonicalise, with_canonical_id
from claimloom.operators.lexicon import Lexicon
from claimloom.operators.silver import CleaningRules, build_silver_posts
from claimloom.sources.dumps import write_dumps
from claimloom.sources.message_log import FolderLog
from claimloom.sources.scratch import materialise, scratch_path
from claimloom.sources.tables import Tables

# This salt is for development data only. Production jobs receive their salt from the caller.
CLEANING_RULES = CleaningRules(salt="dev-salt-change-me")


class Inputs(Tables):
    """Input tables scoped to a single query, with silver and alias groups derived on demand."""

    @cached_property
    def lexicon(self) -> Lexicon:
        """Word lists loaded from the ``lexicon`` table."""
        return Lexicon(self["lexicon"])

    def dump_files(self) -> str:
        """Write the archived dump lines as gzipped files and return the directory path."""
        path = scratch_path(self.spark, "dumps")
        write_dumps(self["dump_lines"], path)
        return path

    def growing_log(self) -> Iterator[DataFrame]:
        """Yield the archived message log as a stream, first with its older half, then in full.

        Consuming each stream in turn simulates a scheduled job that stops and restarts.
        """
        log = FolderLog(self.spark, scratch_path(self.spark, "log"))
        return log.replay(self["log_messages"], "log_ts", instalments=2)

    def silver(self) -> DataFrame:
        """Return the silver posts as a lazy DataFrame, for queries that read them once."""
        return build_silver_posts(self["bronze_posts"], self.lexicon, CLEANING_RULES)

    def stored_silver(self, *columns: str) -> DataFrame:
        """Materialise the key and the given columns of the silver posts, for repeated reads."""
        return materialise(self.silver().select("subreddit", "id", *columns), "silver")

    def canonical(self) -> DataFrame:
        """Return each entity with its alias group and the group's canonical name."""
        return materialise(
            canonicalise(self["entities"], self["claims"]), "canonical-entities"
        )

    def canonical_ids(self) -> DataFrame:
        """Return ``(subreddit, entity_id, canonical_id)``, for queries that do not need names."""
        return with_canonical_id(self["entities"]).select(
            "subreddit", "entity_id", "canonical_id"
        )
