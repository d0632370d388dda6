"""Tests for importing annotator verdicts. All scorecards, including invalid ones, are synthetic."""

from claimloom.plans import scorecards
from claimloom.plans.reports import SCORECARDS, write_scorecards
from tests.support.rows import create_df, table, collect_sorted_rows

_SCORECARDS_CSV = """item_kind,item_id,subreddit,draw,evidence,first_verdict,second_verdict
claim,1,s,1,"said ""no"",
twice\\",TRUE, no
claim,2,"",2,,yes,
claim,3,s,3,unread,,
claim,4,s,4,,maybe,true
cluster,7,s,1,Rye | Ryes,true,
cluster,7,s,1,Rye | Oven,false,
link,1:9,s,1,,1,y
,,s,1,,true,
"""


def test_import_is_idempotent_and_quarantines_invalid_scorecards(store, tmp_path):
    (tmp_path / "cards.csv").write_text(_SCORECARDS_CSV)
    scorecards.import_scorecards(str(tmp_path / "cards.csv"), store)
    second_import = scorecards.import_scorecards(str(tmp_path / "cards.csv"), store)
    assert set(second_import.written.values()) == {0}
    assert collect_sorted_rows(scorecards.read_review_outcomes(store)) == [
        ("claim", "1", "s", True, False, "disputed", 2 / 3),
        ("claim", "2", "", True, None, "confirmed", 2 / 3),
        ("cluster", "7", "s", False, None, "rejected", 0.0),
        ("link", "1:9", "s", True, True, "confirmed", 1.0),
    ]
    quarantined_rows = collect_sorted_rows(
        store.read(scorecards.QUARANTINED_CARDS), "item_id", "reasons"
    )
    assert quarantined_rows == [(None, ["no_item"]), ("4", ["bad_first_verdict"])]
    precision_rows = collect_sorted_rows(
        store.read(scorecards.PRECISION_REPORT), "item_kind", "passed"
    )
    assert precision_rows == [("claim", None), ("cluster", None), ("link", True)]


def test_blank_scorecards_include_evidence_and_import_no_verdicts(store):
    entities_df = table("entities", [{"entity_name": "Rye"}, {"entity_name": "Ryes"}])
    base_schema = "subreddit string, entity_id long, canonical_id long, group_size long"
    canonical_df = create_df(
        f"{base_schema}, canonical_name string",
        [("s", entity_id, 1, 2, "Rye") for entity_id in (1, 2)],
    )
    matches_df = create_df(
        "subreddit string, entity_id long, fetch_id long, url string",
        [("s", 2, 9, "u")],
    )
    claims_df = table("claims", [{"evidence_snippet": 'a "b",\nc'}])
    write_scorecards(claims_df, entities_df, canonical_df, matches_df, store)
    assert collect_sorted_rows(
        store.read(SCORECARDS), "item_kind", "item_id", "evidence", "first_verdict"
    ) == [
        ("claim", "1", 'Rye | NEEDS | Ryes | a "b",\nc', None),
        ("cluster", "1", "Rye | Rye", None),
        ("cluster", "1", "Rye | Ryes", None),
        ("link", "2:9", "Ryes | u", None),
    ]
    assert set(
        scorecards.import_scorecards(f"{store.root}/cards-1", store).written.values()
    ) == {0}
