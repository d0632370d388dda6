"""Strict parsing of untrusted JSON and lenient type conversion of its values."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.basics import bind, first_matching_rule

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Sentinels are generated randomly at import time so they cannot collide with input text.
_ITEMS, _END, _NUMBER_MARK = (f"x{secrets.token_hex(8)}" for _ in range(3))

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_HAS_FRACTION = r"\d[.eE][-+\deE]++\s*+[,}\]]"
_UP_TO_NEXT_FRACTION = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)
_DECIMAL = r"^([+-]?\d+)(?:\.\d*)?\z"
_SCIENTIFIC = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"

_STANDARD_TIMESTAMP = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
_ISO_TIMESTAMP = (
    r"^(\d{4})-?(?:(\d\d)-?(\d\d)|(\d{3})|W(\d\d)-?([1-7]))"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
_TIMESTAMP_PARTS = (
    "year month day ordinal week weekday hour minute second fraction offset".split()
)


def _parse_strict_object(text: Column, object_type: str) -> Column:
    """Parse ``text`` as ``object_type``; return null unless it is exactly one complete JSON object.

    ``from_json`` alone stops at the object's closing brace and ignores trailing content. The text
    is therefore wrapped in an array before a sentinel, and is valid only if the sentinel is parsed.
    """
    wrapped = F.concat(F.lit(f'{{"{_ITEMS}":['), text, F.lit(f',{{"{_END}":""}}]}}'))
    parsed = F.from_json(wrapped, f"{_ITEMS} array<{object_type}>", _STANDARD_JSON)[
        _ITEMS
    ]
    return bind(
        parsed,
        lambda items: F.when(
            (F.size(items) == 2) & F.get(items, 1)[_END].isNotNull(), F.get(items, 0)
        ),
    )


def parse_json_object(text: Column, fields: dict[str, str]) -> Column:
    """Parse the given top-level ``fields`` (name to SQL type) of a JSON object into a struct.

    A missing or mistyped field is null without affecting the others; a string field accepts any
    value as its JSON text. The struct is null if ``text`` is truncated, has trailing content or
    is not an object.
    """
    fields_ddl = ", ".join(f"{name}: {sql_type}" for name, sql_type in fields.items())
    return _parse_strict_object(text, f"struct<{fields_ddl}, {_END}: string>")


def parse_json_record(text: Column, fields: dict[str, str]) -> Column:
    """Parse like :func:`parse_json_object`, but preserve fractional numbers exactly as written.

    Supports string, integer and boolean fields. The parser would convert fractional numbers to
    doubles, so each is quoted with a marker before parsing and unwrapped afterwards.
    """
    quoted = F.regexp_replace(text, _UP_TO_NEXT_FRACTION, f'$1"{_NUMBER_MARK}$2"')
    marker_pattern = f'"?{_NUMBER_MARK}([^"]*+)"?'
    field_exprs = [
        (
            f"regexp_replace(r.{name}, '{marker_pattern}', '$1') AS {name}"
            if sql_type == "string"
            else f"r.{name} AS {name}"
        )
        for name, sql_type in {**fields, _END: "string"}.items()
    ]
    # Use a single SQL expression, because building it column by column takes hundreds of JVM calls.
    strip_markers = F.expr(
        f"r -> if(r IS NULL, NULL, struct({', '.join(field_exprs)}))"
    )
    exact = F.call_function(
        "transform", F.array(parse_json_object(quoted, fields)), strip_markers
    )[0]
    return F.when(text.rlike(_HAS_FRACTION), exact).otherwise(
        parse_json_object(text, fields)
    )


def json_field_types(text: Column) -> Column:
    """Return ``(field_name, json_type)`` for each top-level field, or null if not a JSON object.

    For duplicate keys, only the last occurrence is kept.
    """
    # Prefix each string with a marker, because "true" and true are identical once parsed as text.
    prefixed = F.regexp_replace(text, _STRING_LITERAL, '"s$1"')

    def infer_json_type(value: Column) -> Column:
        rules = {
            "null": value.isNull(),
            "string": value.startswith("s"),
            "object": value.startswith("{"),
            "array": value.startswith("["),
            "boolean": value.isin("true", "false"),
            "integer": value.rlike(r"^-?\d+\z"),
        }
        return first_matching_rule(rules, otherwise="fraction")

    def deduplicate_fields(names: Column, values: Column) -> Column:
        fields = F.transform(
            names,
            lambda name, i: F.when(
                ~F.array_contains(F.slice(names, i + 2, F.size(names)), name),
                F.struct(
                    F.substr(name, F.lit(2)).alias("field_name"),
                    infer_json_type(F.get(values, i)).alias("json_type"),
                ),
            ),
        )
        return F.array_compact(fields)

    return bind(
        _parse_strict_object(prefixed, "map<string, string>"),
        lambda fields: deduplicate_fields(F.map_keys(fields), F.map_values(fields)),
    )


def parse_truncated_integer(text: Column, sql_type: str) -> Column:
    """Parse a number and truncate it toward zero; return null on invalid input or overflow."""
    exact = F.regexp_extract(text, _DECIMAL, 1).try_cast(sql_type)
    approx = text.try_cast("double")
    scaled = F.when(F.abs(approx).between(0.5, 1e19), text.try_cast("decimal(38, 18)"))
    scaled = F.coalesce(scaled, approx.try_cast("decimal(38, 18)")).try_cast(sql_type)
    return F.when(text.rlike(_DECIMAL), exact).when(text.rlike(_SCIENTIFIC), scaled)


def parse_boolean(text: Column) -> Column:
    """Parse exactly ``true`` or ``false`` as a boolean; return null for anything else."""
    return F.when(text.isin("true", "false"), text == "true")


def _format_standard_timestamp(values: Column) -> Column:
    parts = {
        name: F.nullif(F.get(values, i), F.lit(""))
        for i, name in enumerate(_TIMESTAMP_PARTS)
    }
    year, ordinal, week, weekday = (
        parts[n].cast("int") for n in ("year", "ordinal", "week", "weekday")
    )
    fourth_of_january = F.make_date(year, F.lit(1), F.lit(4))
    ordinal_date = fourth_of_january + (ordinal - 4)
    week_date = fourth_of_january + (
        7 * week + weekday - 8 - F.weekday(fourth_of_january)
    )
    date = F.coalesce(
        F.concat(parts["year"], F.lit("-"), parts["month"], F.lit("-"), parts["day"]),
        F.when(F.year(ordinal_date) == year, ordinal_date).cast("string"),
        F.when(F.weekofyear(week_date) == week, week_date).cast("string"),
    )
    time_parts = [
        F.coalesce(parts[name], F.lit("00")) for name in _TIMESTAMP_PARTS[-5:-1]
    ]
    offset = F.coalesce(parts["offset"], F.lit("Z"))
    return F.concat(date, F.format_string("T%s:%s:%s.%s", *time_parts), offset)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; return null if invalid.

    Supports calendar, ordinal and week dates, with or without separators.
    """
    group_refs = "|".join(f"${i + 1}" for i in range(len(_TIMESTAMP_PARTS)))
    parts = F.regexp_replace(
        F.regexp_extract(text, _ISO_TIMESTAMP, 0), _ISO_TIMESTAMP, group_refs
    )
    normalised = bind(F.split(parts, r"\|"), _format_standard_timestamp)
    return (
        F.when(text.rlike(_STANDARD_TIMESTAMP), text)
        .otherwise(normalised)
        .try_cast("timestamp")
    )
