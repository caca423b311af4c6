"""Strict parsing of JSON objects against a declared schema.

``from_json`` is lenient: it coerces the number 5 to the string "5" and ignores anything after the first value.
A variant preserves each field's JSON type, so types can be validated. Most records contain exactly the declared
fields, in order and without escapes. These take a *fast path* that splits on quotes, at a third of the cost.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from sievehouse.operators.columns import evaluate_once

EMPTY = "empty"
INVALID_JSON = "invalid_json"
NOT_AN_OBJECT = "not_an_object"

_VARIANT_TYPES = {
    LongType(): "BIGINT",
    StringType(): "STRING",
    BooleanType(): "BOOLEAN",
}
_FAST_PATH_VALUE_PATTERNS = {
    LongType(): r"-?(?:0|[1-9][0-9]{0,17})",
    StringType(): r'"[^"\\\x00-\x1f]*+"',
    BooleanType(): r"(?:true|false)",
}
_JSON_NULL = "VOID"
_JSON_WHITESPACE = " \t\r\n"


def may_contain_string(text: Column, value: str) -> Column:
    """Return a cheap prefilter that is false only if the JSON lacks the string ``value``, which must be alphanumeric."""
    return text.contains(f'"{value}"') | text.contains("\\u")


def parse_objects(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse a JSON column, adding ``well_formed``, ``fault`` and the schema's fields (bigint, string or boolean).

    A record is well-formed if it is exactly one standard JSON object in which each declared field has the expected
    type, is null or is absent. Undeclared fields are ignored. Malformed records get null fields and a ``fault``:
    ``empty``, ``invalid_json``, ``not_an_object``, or ``bad_<field>`` for the first field with a type mismatch.
    """
    text = F.col(column)
    is_fast_path = F.col("pieces").isNotNull()
    well_formed = F.col("fault").isNull()
    field_exprs = {
        field.name: F.when(is_fast_path, fast_path_value).when(
            well_formed, _get_member(field.name, field.dataType.simpleString())
        )
        for field, fast_path_value in zip(schema, _extract_fast_path_values(schema))
    }
    parsed = evaluate_once(
        df,
        pieces=F.when(text.rlike(_build_fast_path_pattern(schema)), F.split(text, '"')),
    )
    parsed = evaluate_once(
        parsed, document=F.when(~is_fast_path, _parse_with_sentinel(text))
    )
    parsed = evaluate_once(
        parsed, fault=F.when(~is_fast_path, _detect_parse_error(text, schema))
    )
    return evaluate_once(parsed, **field_exprs).select(
        *df.columns, well_formed.alias("well_formed"), "fault", *field_exprs
    )


def _build_fast_path_pattern(schema: StructType) -> str:
    field_patterns = (
        f'"{re.escape(field.name)}": ?{_FAST_PATH_VALUE_PATTERNS[field.dataType]}'
        for field in schema
    )
    return r"^\{" + ", ?".join(field_patterns) + r"\}\z"


def _extract_fast_path_values(schema: StructType) -> Iterator[Column]:
    """Yield each field's value from ``pieces``, a fast-path record split on quotes."""
    index_after_name = 2
    for field in schema:
        if isinstance(field.dataType, StringType):
            yield F.get("pieces", index_after_name + 1)
            index_after_name += 4
        else:
            yield F.btrim(F.get("pieces", index_after_name), F.lit(": ,}")).cast(
                field.dataType
            )
            index_after_name += 2


def _parse_with_sentinel(text: Column) -> Column:
    """Parse ``[text, sentinel]`` as a variant.

    The parser stops after the first value, so finding the sentinel as the second element proves there is no
    trailing content. The sentinel is the hash of the text itself, so the input can't forge it.
    """
    return F.try_parse_json(
        F.concat(
            F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
        )
    )


def _get_member(name: str, type_name: str) -> Column:
    return F.try_variant_get("document", f'$[0]["{name}"]', type_name)


def _detect_parse_error(text: Column, schema: StructType) -> Column:
    trimmed = F.ltrim(text, F.lit(_JSON_WHITESPACE))
    error = (
        F.when(text.isNull() | (trimmed == ""), EMPTY)
        .when(
            ~F.try_variant_get("document", "$[1]", "bigint").eqNullSafe(
                F.xxhash64(text)
            ),
            INVALID_JSON,
        )
        .when(~trimmed.startswith("{"), NOT_AN_OBJECT)
    )
    for field in schema:
        actual_type = F.schema_of_variant(_get_member(field.name, "variant"))
        error = error.when(
            ~actual_type.isin(_VARIANT_TYPES[field.dataType], _JSON_NULL),
            f"bad_{field.name}",
        )
    return error
