"""Queries that extract entities and relations from posts and convert triples to claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators import mentions, triples
from claimloom.operators.domain_schemas import active_documents
from claimloom.operators.embeddings import embed_names
from claimloom.operators.sampling import teacher_draws
from claimloom.plans import discovery, extraction, gold
from claimloom.plans.training import OpinionModels
from claimloom.queries.inputs import CLEANING_RULES, Inputs
from claimloom.schemas import POST_KEY, RUN_INPUT_SCHEMAS, create_empty_df
from claimloom.sources.scratch import run_concurrently, materialise
from claimloom.sources.store import Store


def _sentences_and_mentions(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    sentences = materialise(mentions.split_sentences(inputs.silver()), "sentences")
    return sentences, mentions.find_mentions(sentences, inputs["entities"])


def teacher_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 5,000 silver posts for the expensive teacher model; student models handle the rest."""
    store = Store.temporary(spark, "extraction")
    extraction.split_for_extractors(
        Inputs(spark, data_dir).stored_silver("lang", "body"), store
    )
    return store.read(extraction.TEACHER_POSTS).select(
        *POST_KEY, "draw", "lang", F.length("body").alias("n_chars")
    )


def teacher_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract triples allowed by the active schemas from the teacher sample, using patterns only.

    ``plans.extraction.extract_with_teacher`` processes the same sample with a language model.
    """
    inputs = Inputs(spark, data_dir)
    store = Store.temporary(spark, "extraction")
    silver = inputs.stored_silver("body")
    sample = silver.join(teacher_draws(silver), POST_KEY, "left_semi")
    schemas = inputs["domain_schemas"]
    empty_entities = create_empty_df(spark, RUN_INPUT_SCHEMAS["entities"])
    extraction.extract_with_patterns(
        sample, schemas, empty_entities, inputs.lexicon, store
    )
    return store.read(extraction.TEACHER_TRIPLES)


def student_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the three student models, then extract and label triples in all of silver."""
    inputs = Inputs(spark, data_dir)
    store = Store.temporary(spark, "extraction")
    opinion_models = OpinionModels(spark, f"{store.root}/opinions")
    training_triples = inputs["raw_triples"]

    def build_pairs_and_train() -> DataFrame:
        mention_pairs = materialise(
            mentions.pair_mentions(*_sentences_and_mentions(inputs)), "pairs"
        )
        extraction.train_relation_model(mention_pairs, training_triples, store)
        return mention_pairs

    pairs, _ = run_concurrently(
        spark,
        build_pairs_and_train,
        lambda: opinion_models.train(inputs.spread("claims")),
    )
    extraction.write_model_triples(
        pairs, inputs["domain_schemas"], training_triples, opinion_models, store
    )
    return store.read(extraction.MODEL_TRIPLES)


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every mention of a known entity in the silver posts, with its type and position."""
    inputs = Inputs(spark, data_dir)
    return mentions.find_mentions(
        mentions.split_sentences(inputs.silver()), inputs["entities"]
    )


def schema_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions of each schema's examples and aliases, and flag the grounded entity types."""
    inputs = Inputs(spark, data_dir)
    store = Store.temporary(spark, "discovery")
    schemas = inputs["domain_schemas"]
    silver, *_ = run_concurrently(
        spark,
        lambda: inputs.stored_silver("body"),
        lambda: discovery.write_schema_tables(schemas, store),
        lambda: discovery.file_schemas(schemas, store),
    )
    return discovery.ground_schemas(silver, store)


def cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate relations: entity pairs in the same sentence and the words between them."""
    pairs = mentions.pair_mentions(*_sentences_and_mentions(Inputs(spark, data_dir)))
    return pairs.drop(
        "head_type", "tail_type", "head_name", "tail_name", "is_next", "sentence"
    )


def relation_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine relation patterns: phrases that connect two entity types in at least three posts."""
    return mentions.mine_patterns(*_sentences_and_mentions(Inputs(spark, data_dir)))


def heuristic_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rule-based triples from nearby mentions connected by a declared relation's phrase."""
    inputs = Inputs(spark, data_dir)
    active_schemas = active_documents(inputs["domain_schemas"])
    return mentions.guess_triples(*_sentences_and_mentions(inputs), active_schemas)


def entity_post_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extracted entity, known or new, with the posts that mention it."""
    inputs = Inputs(spark, data_dir)
    return triples.collect_extracted_entities(inputs["raw_triples"], inputs["entities"])


def new_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extracted names not yet in the entities table, with stable ids and name embeddings."""
    inputs = Inputs(spark, data_dir)
    unmatched_entities = triples.find_new_entities(
        inputs["raw_triples"], inputs["entities"]
    )
    return embed_names(unmatched_entities, "entity_name")


def triples_schema_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each extracted triple against its domain schema and return it with its verdict."""
    inputs = Inputs(spark, data_dir)
    store = Store.temporary(spark, "extraction")
    extraction.filter_triples(inputs["raw_triples"], inputs["domain_schemas"], store)
    validated = store.read(extraction.ACCEPTED_TRIPLES).union(
        store.read(extraction.REJECTED_TRIPLES)
    )
    return validated.select(
        "subreddit",
        "post_id",
        "extractor",
        "schema_version",
        *triples.TRIPLE_COLUMNS,
        "verdict",
    )


def triples_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge teacher and student triples per post; the teacher gets priority and a confidence boost."""
    return triples.merge_triples(Inputs(spark, data_dir)["raw_triples"])


def claims_reify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert merged triples of silver posts to claims with a stable key, asserter and evidence."""
    inputs = Inputs(spark, data_dir)
    merged = triples.merge_triples(inputs["raw_triples"])
    return triples.reify_claims(
        merged, inputs.silver(), inputs["entities"], CLEANING_RULES.salt
    )


def _build_gold_store(inputs: Inputs) -> Store:
    silver, canonical = run_concurrently(
        inputs.spark,
        lambda: inputs.stored_silver("author_hash", "score"),
        inputs.canonical,
    )
    store = Store.temporary(inputs.spark, "gold")
    gold.build_gold(
        raw_triples=inputs["raw_triples"],
        schemas=inputs["domain_schemas"],
        silver=silver,
        entities=inputs["entities"],
        canonical=canonical,
        catalogue=inputs["catalogue_labels"],
        opinions=inputs.lexicon,
        rules=CLEANING_RULES,
        gold=store,
    )
    return store


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold and return its claims, with sentiment, stance and canonical entities."""
    return _build_gold_store(Inputs(spark, data_dir)).read(gold.CLAIMS)


def gold_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold and return its entities, with alias group, catalogue id and source posts."""
    return gold.read_entities(_build_gold_store(Inputs(spark, data_dir))).select(
        "entity_id",
        "subreddit",
        "entity_type",
        "entity_name",
        "canonical_id",
        "qid",
        "post_ids",
    )
