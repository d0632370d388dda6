"""Small expression builders used across the library."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*col_names: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(F.isnotnull(name) for name in col_names)


def null_rules(col_names: Iterable[str]) -> dict[str, Column]:
    """Build one ``null_<name>`` rule per column, for use with :func:`matching_rules`."""
    return {f"null_{name}": F.isnull(name) for name in col_names}


def matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return the sorted names of all matching rules. A null condition does not match."""
    return F.array_compact(
        F.array(*[F.when(rules[name], name) for name in sorted(rules)])
    )


def first_matching_rule(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first matching rule in the order given, or ``otherwise``."""
    return F.coalesce(
        *[F.when(cond, name) for name, cond in rules.items()], F.lit(otherwise)
    )


def is_at_least(value: Column, minimum: Column | float) -> Column:
    """Check that ``value`` is at least ``minimum``. A null value gives false, not null."""
    return F.coalesce(value >= minimum, F.lit(False))


def is_not_blank(col_name: str) -> Column:
    """Check that a string contains a non-space character. Never returns null."""
    return F.coalesce(F.trim(col_name) != "", F.lit(False))


def name_key(name: Column | str) -> Column:
    """Normalise a name for comparison by trimming spaces and lower-casing it."""
    return F.lower(F.trim(name))


def stable_key(*parts: Column | str) -> Column:
    """Return the hex SHA-256 of the ``|``-joined parts, for keys or reproducible random order."""
    return F.sha2(F.concat_ws("|", *parts), 256)


def array_or_empty(values: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def sorted_set(value: Column | str) -> Column:
    """Aggregate the distinct non-null values into an array in ascending order."""
    return F.sort_array(F.collect_set(value))


def filter_allowed_values(values: Column, allowed: Iterable[str]) -> Column:
    """Filter a string array to the elements in ``allowed``, keeping duplicates."""
    # Use a single SQL expression, because ``isin`` makes several JVM calls per value.
    literals = [
        f"'{v}'" if v.isalnum() else f"string(X'{v.encode().hex()}')" for v in allowed
    ]
    is_allowed = F.expr(f"element -> element IN ({', '.join(literals) or 'NULL'})")
    return F.call_function("filter", values, is_allowed)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
