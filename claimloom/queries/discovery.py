"""Discovery queries: sampling, vocabulary mining, topic clustering and domain schemas."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators import domain_schemas, phrases
from claimloom.operators.bronze import get_latest_posts
from claimloom.operators.sampling import estimate_score_cutoffs
from claimloom.operators.topics import with_topic_sizes
from claimloom.plans import discovery
from claimloom.queries.inputs import Inputs
from claimloom.sources.store import Store

_DRAW_COLUMNS = ["subreddit", "id", "stratum", "draw", "score", "flair"]


def discovery_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 300 top-scoring, 150 long and 50 recent posts per community for schema discovery."""
    silver_df = Inputs(spark, data_dir).stored_silver(
        "score", "created_utc", "flair", "lang", "body"
    )
    store = Store.temporary(spark, "discovery")
    discovery.write_discovery_sample(silver_df, store)
    return store.read(discovery.SAMPLE).select(_DRAW_COLUMNS)


def discovery_sample_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the discovery sample, stratifying long posts without flair by learned topic."""
    inputs = Inputs(spark, data_dir)
    store = Store.temporary(spark, "discovery")
    silver_df = inputs.stored_silver("score", "created_utc", "flair", "lang", "body")
    discovery.write_topics(silver_df, inputs.lexicon, store)
    discovery.write_discovery_sample(
        silver_df, store, topics=store.read(discovery.TOPICS)
    )
    return store.read(discovery.SAMPLE).select(_DRAW_COLUMNS)


def score_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each community's p50, p90 and p99 score from the latest version of each post."""
    bronze_df = Inputs(spark, data_dir)["bronze_posts"]
    scores_df = bronze_df.select("subreddit", "id", "created_utc", "ingest_ts", "score")
    return estimate_score_cutoffs(get_latest_posts(scores_df))


def emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's top 20 terms by lift in its latest week versus earlier posts."""
    inputs = Inputs(spark, data_dir)
    return phrases.rising_terms(
        inputs.stored_silver("created_utc", "body"), inputs.lexicon
    )


def topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each silver post to one of at most eight topics per community."""
    inputs = Inputs(spark, data_dir)
    store = Store.temporary(spark, "discovery")
    discovery.write_topics(inputs.silver(), inputs.lexicon, store)
    return with_topic_sizes(store.read(discovery.TOPICS))


def recurring_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate concepts: n-grams of up to three words that occur in at least three posts."""
    inputs = Inputs(spark, data_dir)
    return phrases.mine_phrases(inputs.silver(), inputs.lexicon)


def schema_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the domain schema documents to one row per entity type and relation type."""
    store = Store.temporary(spark, "schemas")
    discovery.write_schema_tables(Inputs(spark, data_dir)["domain_schemas"], store)
    return store.read(discovery.ENTITY_TYPES).union(
        store.read(discovery.RELATION_TYPES)
    )


def schema_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each domain schema's violations and flag the version that is active for extraction."""
    store = Store.temporary(spark, "schemas")
    discovery.file_schemas(Inputs(spark, data_dir)["domain_schemas"], store)
    return discovery.filed_schemas(store).drop("schema_json")


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the types added, removed or changed between successive versions of each domain schema."""
    return domain_schemas.diff_documents(Inputs(spark, data_dir)["domain_schemas"])


def schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each community's next domain schema from patterns in its posts and validate it."""
    inputs = Inputs(spark, data_dir)
    store = Store.temporary(spark, "discovery")
    silver_df = inputs.stored_silver("lang", "body")
    return discovery.discover_schemas(
        silver_df, inputs["domain_schemas"], inputs.lexicon, store
    )
