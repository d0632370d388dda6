"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

WHITESPACE_CHARS = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
TRIPLE_KEY_SQL = "subreddit, head_entity_id, rel_type, tail_entity_id"
STOPWORDS = "(SELECT term FROM lexicon WHERE kind = 'stopword')"


def tokenize(text: str) -> str:
    """Return SQL that splits text into lowercase alphanumeric tokens."""
    tokens = rf"regexp_extract_all(coalesce({text}, ''), '[\p{{L}}\p{{N}}]+')"
    return f"[lower(run) FOR run IN {tokens}]"


def count_where(condition: str) -> str:
    """Return SQL that counts the rows in a group that match the condition."""
    return f"count(*) FILTER ({condition})"


def share(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio that is null when the denominator is 0."""
    return f"({numerator})::DOUBLE / nullif({denominator}, 0)"


def sorted_distinct(expr: str) -> str:
    """Return SQL that collects a group's distinct values in ascending order."""
    return f"list_sort(list(DISTINCT {expr}))"


def matching_condition_names(**conditions: str) -> str:
    """Return SQL that lists the names of the true conditions in ascending order."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"list_sort([held FOR held IN [{cases}] IF held IS NOT NULL])"


def parse_json_object(text: str) -> str:
    """Return SQL that parses text as JSON, yielding null unless it is a single valid object."""
    valid_json = f"CASE WHEN json_valid({text}) THEN {text} END"
    return f"CASE WHEN json_type({valid_json}) = 'OBJECT' THEN ({valid_json})::JSON END"


def is_valid_vector(vector: str, dimensions: int) -> str:
    """Return SQL that checks a vector is finite, non-zero and of length ``dimensions``."""
    all_finite = f"len([x FOR x IN {vector} IF isfinite(x)]) = {dimensions}"
    any_nonzero = f"len([x FOR x IN {vector} IF x <> 0]) > 0"
    return f"coalesce(len({vector}) = {dimensions} AND {all_finite} AND {any_nonzero}, false)"


def cosine_similarity(left: str, right: str) -> str:
    """Return SQL for double-precision cosine similarity, rounded to six decimal places."""
    return f"round(list_cosine_similarity({left}::DOUBLE[], {right}::DOUBLE[]), 6)"


def components(nodes: str, edges: str) -> str:
    """Return SQL that computes connected components as ``(id, component)`` rows.

    ``nodes`` must have an ``id`` column, and ``edges`` must list ``(a, b)`` in both directions.
    """
    return f"""
    WITH RECURSIVE reach(id, member) AS (
        SELECT id, id FROM {nodes}
        UNION
        SELECT link.b, reach.member FROM reach JOIN {edges} link ON link.a = reach.id
        WHERE reach.member < link.b
    )
    SELECT id, min(member) AS component FROM reach GROUP BY id
    """
