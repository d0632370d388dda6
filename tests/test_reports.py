"""Tests for reports and quality metrics against hand-computed results."""

from datetime import timedelta

from claimloom.operators import pictures
from claimloom.operators.bronze import summarise_lineage, summarise_source_overlap
from claimloom.operators.entities import group_purity, tune_alias_threshold
from claimloom.operators.silver import check_expectations
from claimloom.schemas import IMAGE_DIMENSIONS
from tests.support.rows import (
    NOON,
    RULES,
    make_vector_at_angle,
    create_df,
    collect_as_dict,
    table,
    make_thumbnail,
    collect_sorted_rows,
)

_OBSERVATIONS = [
    {
        "id": "a",
        "ingest_source": "pushshift",
        "ingest_ts": NOON - timedelta(days=1),
        "score": 1,
    },
    {"id": "a"},
    {"id": "b"},
    {"id": "b"},
    {"id": "c", "ingest_source": None},
    {"id": None},
]


def _make_clip_embedding(degrees: float) -> list[float]:
    return make_vector_at_angle(degrees, IMAGE_DIMENSIONS)


def test_lineage_counts_current_superseded_and_invalid_rows():
    report_df = summarise_lineage(table("bronze_posts", _OBSERVATIONS))
    assert collect_sorted_rows(
        report_df, "ingest_source", "n_rows", "n_invalid", "n_current", "n_superseded"
    ) == [
        (None, 1, 0, 1, 0),
        ("praw", 4, 1, 2, 1),
        ("pushshift", 1, 0, 0, 1),
    ]


def test_overlap_counts_posts_by_ingest_source():
    report_df = summarise_source_overlap(table("bronze_posts", _OBSERVATIONS))
    assert collect_sorted_rows(report_df) == [
        ("baking", 5, 3, 0, 1, 1, 1, 1, 0.6, True)
    ]


def test_expectations_fail_just_past_boundary_values(lexicon):
    rows = [{"body": "the oven's"}, {"body": "the ovens"}, {"body": "**", "id": None}]
    rows += [
        {"created_utc": int(NOON.timestamp()) + offset_seconds}
        for offset_seconds in (0, 1)
    ]
    report_df = check_expectations(table("bronze_posts", rows), lexicon, RULES)
    assert collect_as_dict(report_df, "expectation", "n_failed") == {
        "id_present": 1,
        "body_not_empty": 1,
        "min_length": 2,
        "timestamp_valid": 1,
        "language_allowed": 1,
    }


def test_purity_counts_majorities_mixed_groups_and_split_labels():
    rows = [("s", 1, "a"), ("s", 1, "a"), ("s", 1, "b"), ("s", 2, "b"), ("s", 3, None)]
    labelled_df = create_df(
        "subreddit string, canonical_id long, review_label string", rows
    )
    assert collect_sorted_rows(group_purity(labelled_df)) == [
        ("s", 4, 2, 3, 0.75, 1, 1)
    ]


def test_alias_tuning_selects_highest_threshold_with_best_f1():
    labelled_angles = [(0, "a"), (30, "a"), (80, "b")]
    entities_df = table(
        "entities",
        [
            {"embedding": make_vector_at_angle(angle), "entity_name": label}
            for angle, label in labelled_angles
        ],
    )
    thresholds_df = tune_alias_threshold(
        entities_df.withColumnRenamed("entity_name", "review_label"), [60, 70, 85, 90]
    )
    assert collect_sorted_rows(
        thresholds_df, "threshold_pct", "n_predicted", "f1", "chosen"
    ) == [
        (60, 2, 2 / 3, False),
        (70, 1, 1.0, False),
        (85, 1, 1.0, True),
        (90, 0, 0.0, False),
    ]


def test_match_tuning_selects_lowest_threshold_meeting_precision_target():
    schema = (
        "review_entity_id long, review_correct boolean, clip_embedding array<float>"
    )
    reviews = [
        (1, True, _make_clip_embedding(60)),
        (1, True, _make_clip_embedding(70)),
        (1, False, _make_clip_embedding(80)),
        (1, None, _make_clip_embedding(0)),
    ]
    entities_df = table("entities", [{"clip_embedding": _make_clip_embedding(0)}])
    thresholds_df = pictures.tune_match_threshold(
        create_df(schema, reviews), entities_df, [10, 20, 50]
    )
    assert collect_sorted_rows(
        thresholds_df, "threshold_pct", "link_precision", "link_recall", "chosen"
    ) == [
        (10, 2 / 3, 1.0, False),
        (20, 1.0, 1.0, True),
        (50, 1.0, 0.5, False),
    ]


def test_images_are_ranked_by_similarity_to_canonical_name():
    entities_df = table(
        "entities",
        [
            {"clip_embedding": _make_clip_embedding(90)},
            {"clip_embedding": _make_clip_embedding(0)},
        ],
    )
    canonical_df = create_df(
        "entity_id long, canonical_id long, name_entity_id long", [(1, 1, 2), (2, 1, 2)]
    )
    image_angles = [
        ("baking", 9, 60),
        ("baking", 8, -60),
        ("baking", 7, 73),
        ("baking", 6, 74),
        ("chess", 5, 0),
    ]
    schema = "subreddit string, image_id long, embedding array<float>, phash string"
    images_df = create_df(
        schema,
        [
            (subreddit, image_id, _make_clip_embedding(degrees), "")
            for subreddit, image_id, degrees in image_angles
        ],
    )
    edges_df = pictures.match_canonical_entities_to_images(
        canonical_df, entities_df, images_df
    )
    assert collect_sorted_rows(edges_df, "canonical_id", "image_rank", "image_id") == [
        (1, 1, 8),
        (1, 2, 9),
        (1, 3, 7),
    ]


def test_image_urls_are_deduplicated_and_stripped_of_trailing_punctuation():
    url = "https://pichost.example/a.png"
    row = (
        "s",
        "p",
        url,
        f"See {url}, [this](https://pichost.example/b.png) or https://news.example/a.",
    )
    urls_df = pictures.extract_image_urls(
        create_df("subreddit string, id string, url string, body_raw string", [row])
    )
    assert collect_sorted_rows(urls_df, "url") == [
        (url,),
        ("https://pichost.example/b.png",),
    ]


def test_dedup_reduction_counts_urls_files_hashes_and_groups():
    fetches = [("u", 1, 0), ("u", 1, 0), ("v", 1, 0), ("w", 1, 5), ("x", 2, 0)]
    rows = [
        {"url": url, "image_bytes": make_thumbnail(seed, brightness)}
        for url, seed, brightness in fetches
    ]
    reduction_df = pictures.compute_dedup_reduction(table("image_fetches", rows))
    assert collect_sorted_rows(reduction_df) == [("baking", 5, 4, 3, 2, 2, 0.6, True)]
