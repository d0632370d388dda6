"""Table schemas and keys shared by all layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

POST_KEY = ["subreddit", "id"]
TRIPLE_KEY = ["subreddit", "head_entity_id", "rel_type", "tail_entity_id"]
EDGE_KEY = ["subreddit", "head_canonical_id", "rel_type", "tail_canonical_id"]
COMMUNITY_PARTITION_COLUMNS = ["subreddit"]

# Values of ``ingest_source`` and ``kind`` in bronze.
DUMP_SOURCE = "pushshift"
POLL_SOURCE = "praw"
POST_KINDS = ["post", "comment"]

# Embedding dimensions of the text and image models.
TEXT_DIMENSIONS = 384
IMAGE_DIMENSIONS = 512

# One row per ingested snapshot of a post or comment. The raw layer stores rows that violate the
# NOT NULL constraints; validation reports them.
BRONZE_SCHEMA = (
    StructType()
    .add("id", StringType(), nullable=False)
    .add("subreddit", StringType(), nullable=False)
    .add("author", StringType())
    .add("title", StringType())
    .add("selftext", StringType())
    .add("body", StringType())
    .add("created_utc", LongType(), nullable=False)
    .add("score", IntegerType())
    .add("is_self", BooleanType())
    .add("parent_id", StringType())
    .add("permalink", StringType())
    .add("url", StringType())
    .add("kind", StringType(), nullable=False)
    .add("over_18", BooleanType())
    .add("ingest_ts", TimestampType(), nullable=False)
    .add("ingest_source", StringType(), nullable=False)
    .add("pipeline_version", StringType(), nullable=False)
)

# One row per cleaned, pseudonymised post.
SILVER_SCHEMA = (
    StructType()
    .add("subreddit", StringType(), nullable=False)
    .add("id", StringType(), nullable=False)
    .add("kind", StringType())
    .add("author_hash", StringType())
    .add("created_utc", LongType(), nullable=False)
    .add("score", IntegerType())
    .add("parent_id", StringType())
    .add("url", StringType())
    .add("flair", StringType())
    .add("body_raw", StringType(), nullable=False)
    .add("body", StringType(), nullable=False)
    .add("lang", StringType(), nullable=False)
    .add("pipeline_version", StringType(), nullable=False)
)

# One row per message in the log between the poller and bronze.
MESSAGE_SCHEMA = (
    StructType()
    .add("log_partition", LongType())
    .add("log_offset", LongType())
    .add("log_ts", TimestampType())
    .add("msg_key", BinaryType())
    .add("msg_value", BinaryType())
)

# Required columns of the input tables supplied by external models and previous runs.
RUN_INPUT_SCHEMAS = {
    "bronze_posts": BRONZE_SCHEMA.simpleString(),
    "domain_schemas": "subreddit string, schema_version int, schema_json string",
    "raw_triples": (
        "post_id string, subreddit string, extractor string, schema_version int, head_name string, "
        "head_type string, rel_type string, tail_name string, tail_type string, "
        "entity_conf double, relation_conf double, sentence string"
    ),
    "entities": (
        "entity_id bigint, subreddit string, entity_type string, entity_name string, "
        "embedding array<float>, clip_embedding array<float>"
    ),
    "claims": "subreddit string, head_entity_id bigint, tail_entity_id bigint",
    "catalogue_labels": "qid bigint, item_label string, lang string",
    "text_vectors": "text_id string, subreddit string, kind string, embedding array<float>",
    "image_fetches": (
        "fetch_id bigint, subreddit string, post_id string, url string, fetched_at timestamp, "
        "http_status int, image_bytes binary, clip_embedding array<float>"
    ),
}


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimiser prunes from any plan that uses it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(null_columns).limit(0)


def required_columns(schema: StructType) -> list[str]:
    """Return the names of the non-nullable columns."""
    return [field.name for field in schema if not field.nullable]


def validate_schema(df: DataFrame, schema: StructType) -> None:
    """Raise if a ``schema`` column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name}: expected {field.dataType.simpleString()}, "
        f"found {actual_types.get(field.name, 'no such column')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
