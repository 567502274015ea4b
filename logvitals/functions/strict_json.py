"""Strict JSON parsing using built-in expressions.

Spark's JSON functions are lenient: they accept single quotes, duplicate keys and trailing content after the first
value. A log pipeline has to detect such malformed records, so these helpers add the checks while parsing only once.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    concat,
    from_json,
    get,
    left,
    length,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    right,
    schema_of_variant,
    size,
    substr,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from logvitals.functions.projection import pushdown_barrier

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'
_PLAIN_DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_EXPONENT_FORM = r"\A-?[0-9]+(?:\.[0-9]+)?[eE][+-]?[0-9]{1,3}\z"
_WALL_CLOCK = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_STANDARD_UTC_OFFSET = r"(?:Z|[+-](?:0[0-9]|1[0-7]):[0-5][0-9])"
_EXTENDED_UTC_OFFSET = r"[+-](?:1[89]|2[0-3]):[0-5][0-9]"

# Spark parses numbers as doubles. Numbers too long for a double are parsed as strings wrapped in Unicode noncharacters.
_TOO_LONG = r"(?:[0-9.]{17}|[0-9.]++[eE][+-]?[0-9]{3})"
_LONG_NUMBER = rf"-?(?={_TOO_LONG})(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*[,\]}}])"
_UP_TO_LONG_NUMBER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!{_LONG_NUMBER})[-0-9][-+.eE0-9]*+)*+)({_LONG_NUMBER})'
_OPEN, _CLOSE = chr(0xFDD0), chr(0xFDD1)
_NUMBER_ESCAPE_REPLACEMENT = f'$1"{_OPEN}$2{_CLOSE}"'
_ESCAPED_NUMBER = f'"?{_OPEN}([-+.eE0-9]+){_CLOSE}"?'


def with_values(
    df: DataFrame, output_col: str, text: str, keys: tuple[str, ...]
) -> DataFrame:
    """Add an array of the values of ``keys`` in JSON column ``text``; null unless it is one object with unique keys.

    Strings are unquoted, missing keys and JSON nulls become null, and other values remain JSON text at full precision.
    """
    escape_cols, unescaped = _long_number_escape_exprs(output_col, text)
    parsed = df.withColumns(escape_cols).withColumn(
        output_col, _parse_with_sentinel("_guarded")
    )
    return (
        parsed.withColumn(output_col, _extract_values(output_col, "_guarded", keys))
        .withColumn(output_col, unescaped)
        .drop(*escape_cols)
    )


def with_unchecked_values(
    df: DataFrame, output_col: str, text: str, keys: tuple[str, ...]
) -> DataFrame:
    """Add the same values as :func:`with_values` at lower cost, but malformed JSON may also yield values."""
    escape_cols, unescaped = _long_number_escape_exprs(output_col, text)
    fields = from_json(
        "_guarded", ", ".join(f"`{key}` string" for key in keys), _STANDARD_JSON
    )
    parsed = df.withColumns(escape_cols).withColumn(output_col, fields)
    values = array(*[col(output_col)[key] for key in keys])
    return (
        parsed.withColumn(output_col, values)
        .withColumn(output_col, unescaped)
        .drop(*escape_cols)
    )


def with_tagged_object(df: DataFrame, output_col: str, text: str) -> DataFrame:
    """Add a map of all fields in JSON column ``text``; null unless it is one object with unique keys.

    Keys and strings are tagged with a leading apostrophe to distinguish ``"1"`` from ``1``.
    """
    tagged = df.withColumn("_tagged", regexp_replace(text, _STRING_TOKEN, "\"'$1"))
    fields = get(output_col, 0)
    validated = when(
        _has_valid_sentinel(output_col, "_tagged") & _has_distinct_keys(fields), fields
    ).alias(output_col)
    return tagged.withColumn(output_col, _parse_with_sentinel("_tagged")).select(
        *df.columns, pushdown_barrier(validated)
    )


def tag(key: Column) -> Column:
    """Prefix ``key`` with the tag so it can be looked up in a tagged object."""
    return concat(lit("'"), key)


def untag(tagged: Column) -> Column:
    """Strip the tag from a tagged object's key or string value."""
    return substr(tagged, lit(2))


def json_type(value: Column) -> Column:
    """Return the JSON type of a tagged object's value."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith("'"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def to_int(value: Column, text: Column, key: str) -> Column:
    """Cast a number or quoted plain decimal to int, rounding half away from zero; null if invalid or beyond 32 bits.

    ``value`` is field ``key`` of the JSON ``text``. Only values with an exponent, which are rare, require reparsing
    the text to determine whether they were quoted.
    """
    original_type = schema_of_variant(
        try_variant_get(try_parse_json(text), f"$.{key}", "variant")
    )
    is_unquoted = ~original_type.eqNullSafe("STRING")
    number = (
        when(value.rlike(_PLAIN_DECIMAL), value)
        .when(F.abs(value.try_cast("double")) < 0.25, when(is_unquoted, "0"))
        .when(value.rlike(_EXPONENT_FORM), when(is_unquoted, value))
    )
    return number.try_cast("decimal(11,0)").try_cast("int")


def parse_timestamp(value: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z``, an offset or no zone (UTC); null if the format or datetime is invalid."""

    def matches_format(zone_pattern: str) -> Column:
        return value.rlike(rf"\A{_WALL_CLOCK}{zone_pattern}\z")

    def parse_as_utc(wall_clock: Column) -> Column:
        return concat(wall_clock, lit("Z")).try_cast("timestamp")

    # Spark's cast only supports offsets up to 18 hours, so apply larger ones manually.
    extended_offset = right(value, lit(6)).try_cast("interval hour to minute")
    return (
        when(matches_format(_STANDARD_UTC_OFFSET), value.try_cast("timestamp"))
        .when(matches_format(""), parse_as_utc(value))
        .when(
            matches_format(_EXTENDED_UTC_OFFSET),
            parse_as_utc(left(value, length(value) - 6)) - extended_offset,
        )
    )


@cache
def _long_number_escape_exprs(
    values: str, text: str
) -> tuple[dict[str, Column], Column]:
    """Build expressions that escape long numbers in ``text`` (rarely needed) and unescape them in ``values``."""
    needs_escaping = col("_is_guarded")
    escape_cols = {
        "_is_guarded": col(text).rlike(rf"[:,\[]\s*+-?{_TOO_LONG}"),
        "_guarded": when(
            needs_escaping,
            regexp_replace(text, _UP_TO_LONG_NUMBER, _NUMBER_ESCAPE_REPLACEMENT),
        ).otherwise(col(text)),
    }
    unescaped = transform(
        values, lambda value: regexp_replace(value, _ESCAPED_NUMBER, "$1")
    )
    return escape_cols, when(needs_escaping, unescaped).otherwise(col(values))


def _sentinel(text: str) -> Column:
    return xxhash64(text).cast("string")


@cache
def _parse_with_sentinel(text: str) -> Column:
    """Parse ``text`` as the first element of a JSON array that ends with a sentinel.

    The sentinel is the second element only if the input is exactly one complete value, which detects trailing content.
    It is a hash of the input, so the input cannot forge it.
    """
    wrapped = concat(lit("["), text, lit(',{"seal":"'), _sentinel(text), lit('"}]'))
    return from_json(wrapped, "array<map<string,string>>", _STANDARD_JSON)


def _has_valid_sentinel(parsed: str, text: str) -> Column:
    return (size(parsed) == 2) & (get(parsed, 1)["seal"] == _sentinel(text))


def _has_distinct_keys(fields: Column) -> Column:
    return array_size(array_distinct(map_keys(fields))) == size(fields)


@cache
def _extract_values(parsed: str, text: str, keys: tuple[str, ...]) -> Column:
    fields = get(parsed, 0)
    # Fast path: loggers almost always write exactly these keys in this order, so skip the duplicate check and lookups.
    values = when(map_keys(fields) == lit(list(keys)), map_values(fields)).when(
        _has_distinct_keys(fields), array(*[fields[key] for key in keys])
    )
    return when(_has_valid_sentinel(parsed, text), values)
