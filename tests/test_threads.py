"""Test discussion thread resolution."""

from claimloom.operators.threads import resolve_threads
from tests.support.rows import table, collect_sorted_rows


def test_resolves_roots_orphans_cycles_and_deep_reply_chains():
    parent_ids = {"c1": "t3_root", **{f"c{n + 1}": f"t1_c{n}" for n in range(1, 70)}}
    parent_ids |= {
        "lost": "t1_gone",
        "under": "lost",
        "x": "y",
        "y": "t1_x",
        "z": "x",
        "me": "me",
    }
    rows = [
        {"id": post_id, "parent_id": parent_id}
        for post_id, parent_id in parent_ids.items()
    ]
    rows += [{"id": "root", "kind": None, "parent_id": "c1"}]
    rows += [{"id": "far", "parent_id": "t3_root", "subreddit": "chess"}]
    threads_df = resolve_threads(table("bronze_posts", rows)).drop("subreddit")
    assert collect_sorted_rows(threads_df.filter("id NOT LIKE 'c%' OR id = 'c70'")) == [
        ("c70", "root", 70, "rooted", 71, 0),
        ("far", "far", 0, "orphaned", 1, 0),
        ("lost", "lost", 0, "orphaned", 2, 1),
        ("me", None, None, "cyclic", None, 1),
        ("root", "root", 0, "rooted", 71, 1),
        ("under", "lost", 1, "orphaned", 2, 0),
        ("x", None, None, "cyclic", None, 2),
        ("y", None, None, "cyclic", None, 1),
        ("z", None, None, "cyclic", None, 0),
    ]
