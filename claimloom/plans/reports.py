"""Graph quality reports and scorecards for human review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom import targets
from claimloom.operators.catalogue import compare_with_lists, coverage
from claimloom.operators.claims import with_entity_names
from claimloom.operators.entities import canonicalise, group_purity
from claimloom.operators.frames import union_by_name
from claimloom.operators.graph import build_entity_nodes
from claimloom.operators.metrics import (
    POOLED_STUDENTS,
    Ratio,
    adherence_to_schema,
    agreement_with_teacher,
    precision_by_verdicts,
    ratio_report,
)
from claimloom.operators.pictures import compute_dedup_reduction
from claimloom.operators.sampling import review_draws
from claimloom.operators.triples import validate_triples
from claimloom.plans.scorecards import VERDICT_COLUMNS, export_scorecards
from claimloom.sources.scratch import run_concurrently, materialise
from claimloom.sources.store import Replace, Store

SCORECARDS = "scorecards"


def publish_report(name: str, report: DataFrame, store: Store) -> DataFrame:
    """Commit a report, rebalanced to avoid small files, and return the stored table."""
    version = store.commit({name: Replace(report.hint("rebalance"))})
    return store.read(name, version.number)


def graph_quality(
    *,
    raw_triples: DataFrame,
    schemas: DataFrame,
    entities: DataFrame,
    claims: DataFrame,
    catalogue: DataFrame,
    fetches: DataFrame,
) -> DataFrame:
    """Compute seven graph quality metrics and compare each with its acceptance target, if any."""
    canonical, dedup_stats = run_concurrently(
        entities.sparkSession,
        lambda: materialise(canonicalise(entities, claims), "canonical-entities"),
        lambda: compute_dedup_reduction(fetches),
    )
    labelled = canonical.join(entities.select("entity_id", "review_label"), "entity_id")
    return ratio_report(
        {
            "agreement_f1": Ratio(
                agreement_with_teacher(raw_triples).filter(
                    F.col("student") == POOLED_STUDENTS
                ),
                2 * F.col("n_both"),
                F.col("n_teacher") + F.col("n_student"),
                targets.AGREEMENT_F1,
            ),
            "schema_adherence": Ratio(
                adherence_to_schema(validate_triples(raw_triples, schemas)),
                "n_accepted",
                "n_triples",
                targets.SCHEMA_ADHERENCE,
            ),
            "catalogue_coverage": Ratio(
                coverage(build_entity_nodes(canonical, entities, catalogue)),
                "n_linked",
                "n_entities",
                targets.CATALOGUE_COVERAGE,
            ),
            "entity_precision": Ratio(
                compare_with_lists(entities, catalogue),
                "n_correct",
                "n_names",
                targets.ENTITY_PRECISION,
            ),
            "image_reduction": Ratio(
                dedup_stats,
                F.col("n_images") - F.col("n_groups"),
                "n_images",
                targets.IMAGE_REDUCTION,
            ),
            "cluster_purity": Ratio(group_purity(labelled), "n_majority", "n_reviewed"),
            "human_precision": Ratio(
                precision_by_verdicts(claims), "n_true", "n_verdicts"
            ),
        }
    )


def write_scorecards(
    claims: DataFrame,
    entities: DataFrame,
    canonical: DataFrame,
    image_matches: DataFrame,
    store: Store,
    seed: str = "review",
) -> DataFrame:
    """Sample claims, image links and alias groups for review, and return the sample.

    The committed scorecards have one evidence row per claim, link or group member, and empty
    verdict columns for two annotators. Evidence is gathered only for sampled items. The scorecards
    are also exported as CSV to ``cards-<version>`` under the store's root.
    """

    def with_item_key(kind: str, df: DataFrame, *id_columns: str) -> DataFrame:
        return df.withColumns(
            {"item_kind": F.lit(kind), "item_id": F.concat_ws(":", *id_columns)}
        )

    item_key = ["item_kind", "item_id"]
    claim_items = with_item_key("claim", claims, "claim_id")
    link_items = with_item_key("link", image_matches, "entity_id", "fetch_id")
    members = with_item_key(
        "cluster", canonical.filter(F.col("group_size") > 1), "canonical_id"
    )
    groups = members.filter(F.col("entity_id") == F.col("canonical_id"))
    item_dfs = (claim_items, link_items, groups)
    population = union_by_name(df.select(*item_key, "subreddit") for df in item_dfs)
    sample = materialise(review_draws(population, seed=seed), "review-draws")

    def join_sample(df: DataFrame) -> DataFrame:
        return df.drop("subreddit").join(sample, item_key)

    def build_scorecard(df: DataFrame, *evidence_columns: str) -> DataFrame:
        return df.select(
            *sample.columns, F.concat_ws(" | ", *evidence_columns).alias("evidence")
        )

    names = entities.select("entity_id", "entity_name")
    named_claims = with_entity_names(join_sample(claim_items), entities)
    scorecards = [
        build_scorecard(
            named_claims, "head_name", "rel_type", "tail_name", "evidence_snippet"
        ),
        build_scorecard(
            join_sample(link_items).join(names, "entity_id"), "entity_name", "url"
        ),
        build_scorecard(
            join_sample(members).join(names, "entity_id"),
            "canonical_name",
            "entity_name",
        ),
    ]
    null_verdicts = dict.fromkeys(VERDICT_COLUMNS, F.lit(None).cast("boolean"))
    published = publish_report(
        SCORECARDS, union_by_name(scorecards).withColumns(null_verdicts), store
    )
    export_scorecards(published, f"{store.root}/cards-{store.version().number}")
    return sample.select("item_kind", "draw", "item_id", "subreddit")
