"""Reconstruct discussion threads from the links between comments and their parents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.frames import count_by, join_lookup, union_by_name
from claimloom.schemas import POST_KEY
from claimloom.sources.scratch import materialise, materialise_with_metric

_ANCESTOR_KEY = ["subreddit", "ancestor"]


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve each ``ancestor`` to its root by pointer jumping, doubling the distance each pass.

    A resolved post has a ``thread_state`` and is not rewritten. If a pass resolves no posts, the
    remaining ones lead into cycles.
    """
    is_resolved = F.isnotnull("thread_state")
    resolved = []
    n_resolved = 1
    while n_resolved:
        resolved.append(links.filter(is_resolved))
        unresolved = links.filter(~is_resolved)
        ancestors = union_by_name([*resolved, unresolved]).toDF(
            *_ANCESTOR_KEY, "next", "more", "state"
        )
        next_links = join_lookup(unresolved, ancestors, _ANCESTOR_KEY, "inner")
        next_links = next_links.select(
            *POST_KEY, "next", F.expr("least(depth + more, 2147483647)"), "state"
        )
        progress = F.struct(F.count_if(is_resolved), F.count_if(~is_resolved))
        links, (n_resolved, n_unresolved) = materialise_with_metric(
            next_links.toDF(*links.columns), "climb", progress
        )
        n_resolved = n_resolved if n_unresolved else 0
    return union_by_name([*resolved, links])


def resolve_threads(posts: DataFrame) -> DataFrame:
    """Compute ``root_id``, ``depth``, ``thread_state``, ``thread_size`` and ``n_replies`` per post.

    ``posts`` must have one row per post. A thread is ``orphaned`` if its root is a comment (whose
    parent is missing), and ``rooted`` otherwise. A post whose parent chain leads into a cycle is
    ``cyclic``, with a null root, depth and thread size.
    """
    is_comment = F.col("kind").eqNullSafe("comment")
    parent = F.when(is_comment, F.regexp_replace("parent_id", "^t[13]_", "")).alias(
        "ancestor"
    )
    posts = materialise(
        posts.select(*POST_KEY, parent, is_comment.alias("is_comment")), "parents"
    )
    parent_lookup = posts.select(*POST_KEY, F.lit(True)).toDF(
        *_ANCESTOR_KEY, "has_parent"
    )
    is_root = F.isnull("has_parent")
    root_state = F.when(F.col("is_comment"), "orphaned").otherwise("rooted")
    links = join_lookup(posts, parent_lookup, _ANCESTOR_KEY).select(
        *POST_KEY,
        F.when(is_root, F.col("id")).otherwise(F.col("ancestor")).alias("ancestor"),
        (~is_root).cast("long").alias("depth"),
        F.when(is_root, root_state).alias("thread_state"),
    )
    links = materialise(links, "thread-links")
    reply_counts = count_by(links.filter("depth = 1"), _ANCESTOR_KEY, "n").toDF(
        *POST_KEY, "n_replies"
    )

    has_root = F.isnotnull("thread_state")
    threaded = _resolve_roots(links).select(
        *POST_KEY,
        F.when(has_root, F.col("ancestor")).alias("root_id"),
        F.when(has_root, F.col("depth").cast("int")).alias("depth"),
        F.coalesce("thread_state", F.lit("cyclic")).alias("thread_state"),
    )
    thread_key = ["subreddit", "root_id"]
    with_sizes = join_lookup(
        threaded, count_by(threaded, thread_key, "thread_size"), thread_key
    )
    n_replies = F.zeroifnull("n_replies").alias("n_replies")
    return with_sizes.join(reply_counts, POST_KEY, "left").select(
        *threaded.columns, "thread_size", n_replies
    )
