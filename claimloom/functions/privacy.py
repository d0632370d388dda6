"""Pseudonymisation of user names with salted hashes that are consistent across records."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETED_AUTHOR = "[deleted]"
USER_NAME = "[A-Za-z0-9_-]+"

_SALT = "_salt"
_MENTION = f"(?<![A-Za-z0-9_])u/({USER_NAME})"


def with_salt(rows: DataFrame, salt: str) -> DataFrame:
    """Add the salt column for :func:`author_hash` and :func:`hide_mentions`. Never write it out.

    The salt is passed as a scalar subquery over a one-row DataFrame. A literal would appear in
    every query plan that Spark prints, and so leak into the event log.
    """
    if not salt:
        raise ValueError(
            "an empty salt would let anyone recover user names from their hashes"
        )
    salt_df = rows.sparkSession.createDataFrame(pa.table({"salt": [salt]}))
    return rows.withColumn(_SALT, salt_df.scalar())


def _pseudonymise(name: Column) -> Column:
    return F.sha2(F.concat(_SALT, F.lower(name)), 256)


def normalise_user_name(author: Column) -> Column:
    """Lower-case the author's name; return null for an empty or deleted author."""
    return F.when(~author.isin("", DELETED_AUTHOR), F.lower(author))


def author_hash(author: Column) -> Column:
    """Return the author's salted hash, or null for a missing or deleted author."""
    return _pseudonymise(normalise_user_name(author))


def hide_mentions(text: Column) -> Column:
    """Replace every ``u/name`` with ``u/<pseudonym>``, leaving all other text unchanged."""
    segments = F.split(text, _MENTION)
    names = F.regexp_extract_all(text, F.lit(_MENTION), 1)
    masked_segments = F.zip_with(
        segments,
        names,
        lambda segment, name: F.concat_ws("u/", segment, _pseudonymise(name)),
    )
    return F.when(text.contains("u/"), F.array_join(masked_segments, "")).otherwise(
        text
    )
