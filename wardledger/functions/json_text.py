"""JSON parsing with strict syntax and lenient types, built on `from_json`.

This module works around three limitations of `from_json`:

* It ignores content after the first value. Each line is parsed as the first element of an array,
  followed by a random sentinel. The sentinel is at index 1 only if the line was a single value.
* It doesn't distinguish the number 5 from the string "5". Where the type matters, every string is
  first *tagged* with a leading space, which no other JSON value can start with.
* It drops the siblings of a value that doesn't match the schema. Such lines are parsed again, one
  nesting level at a time.

The parser is generated as SQL so that it can also be used in catalog views. Its functions
therefore take column names.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from wardledger.functions.text import lookup, sql_string_literal

_TEXT = StringType()
_STRING_TAG = " "
_TYPE_BY_FIRST_CHAR = {
    _STRING_TAG: "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
}
_SENTINEL_FIELD = StructField(f"_{secrets.token_hex(8)}", _TEXT)
_CORRUPT_RECORD_FIELD = StructField(f"{_SENTINEL_FIELD.name}_misfit", _TEXT)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    f" 'columnNameOfCorruptRecord', '{_CORRUPT_RECORD_FIELD.name}')"
)
_TAGS = rf'(?s)\A{_STRING_TAG}(.*)|("){_STRING_TAG}((?:[^"\\]++|\\.)*+")'
_WITHOUT_TAGS = "$1$2$3"


def is_json_object(column_name: str) -> Column:
    """Check whether the value is exactly one RFC 8259 object, ignoring surrounding whitespace."""
    return F.expr(_is_json_object_sql(column_name))


def parse_json_object(column_name: str, schema: StructType) -> Column:
    """Parse JSON into a struct; null unless `is_json_object`. Duplicate keys take the last value.

    Leaf fields in `schema` must be strings; non-string values become compact JSON. If an array or
    object is expected but another type is found, only that field or element becomes null.
    """
    return F.expr(parse_json_object_sql(column_name, schema))


def parse_json_object_sql(column_name: str, schema: StructType) -> str:
    """Return the SQL equivalent of `parse_json_object`."""
    without_sentinel = _named_struct_sql(
        {name: f"sole.{name}" for name in schema.names}
    )
    single_pass_sql = _parse_single_object_sql(
        column_name, StructType([*schema, _SENTINEL_FIELD]), without_sentinel
    )

    def strip_tags(tagged: str) -> str:
        return f"regexp_replace({tagged}, {sql_string_literal(_TAGS)}, {sql_string_literal(_WITHOUT_TAGS)})"

    fallback_sql = _read_object_sql(_tag_strings_sql(column_name), schema, strip_tags)
    return f"coalesce({single_pass_sql}, if({_is_json_object_sql(column_name)}, {fallback_sql}, NULL))"


def parse_tagged_leaves(column_name: str, schema: StructType) -> Column:
    """Parse JSON that passes `is_json_object` into a struct with leaves tagged for `json_type`."""
    return F.expr(
        _read_object_sql(_tag_strings_sql(column_name), schema, lambda tagged: tagged)
    )


def json_type(tagged: Column) -> Column:
    """Classify a `parse_tagged_leaves` leaf as string, number, boolean, null, array or object."""
    mapped_type = lookup(F.substring(tagged, 1, 1), _TYPE_BY_FIRST_CHAR)
    return F.coalesce(mapped_type, F.nvl2(tagged, F.lit("number"), F.lit("null")))


def object_signature(column_name: str) -> Column:
    """Return a compact signature of the top-level keys and types; null unless `is_json_object`.

    Signatures have low cardinality, so aggregate them before calling `parse_signature_fields`.
    """
    first_chars = "transform(map_values(sole), member -> substring(member, 1, 1))"
    signature = _named_struct_sql({"names": "map_keys(sole)", "initials": first_chars})
    return F.expr(
        _parse_single_object_sql(
            _tag_strings_sql(column_name), MapType(_TEXT, _TEXT), signature
        )
    )


def parse_signature_fields(signature: Column) -> Column:
    """Return each distinct `json_key` of an `object_signature` and its last value's `json_type`."""

    def parse_field(name: Column) -> Column:
        position_from_end = F.array_position(F.reverse(signature.names), name).cast(
            "int"
        )
        value_type = json_type(F.element_at(signature.initials, -position_from_end))
        key = F.regexp_replace(name, _TAGS, _WITHOUT_TAGS)
        return F.struct(key.alias("json_key"), value_type.alias("json_type"))

    return F.transform(F.array_distinct(signature.names), parse_field)


def json_line(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, including nulls and leaving non-ASCII unescaped."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _evaluate_once_sql(name: str, value: str, body: str) -> str:
    """Evaluate `value` once, no matter how often `body` references it by `name`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _named_struct_sql(fields: dict[str, str]) -> str:
    return "named_struct({})".format(
        ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
    )


def _is_json_object_sql(json_expr: str) -> str:
    return f"isnotnull({_parse_single_object_sql(json_expr, StructType([_SENTINEL_FIELD]), 'true')})"


def _parse_single_object_sql(json_expr: str, data_type: DataType, body: str) -> str:
    """Evaluate `body` if the JSON is a single object matching `data_type`, bound to `sole`."""
    prefix = f'{{"{_SENTINEL_FIELD.name}":['
    suffix = f',{{"{_SENTINEL_FIELD.name}":""}}]}}'
    wrapped_json = f"concat({sql_string_literal(prefix)}, {json_expr}, {sql_string_literal(suffix)})"
    wrapper_schema = StructType(
        [StructField(_SENTINEL_FIELD.name, ArrayType(data_type)), _CORRUPT_RECORD_FIELD]
    )
    value, sentinel = (
        f"get(parsed.{_SENTINEL_FIELD.name}, {index})" for index in (0, 1)
    )
    is_valid = f"isnotnull({sentinel}.{_SENTINEL_FIELD.name}) AND isnull(parsed.{_CORRUPT_RECORD_FIELD.name})"
    result_sql = f"if({is_valid} AND isnotnull({value}), {_evaluate_once_sql('sole', value, body)}, NULL)"
    return _evaluate_once_sql(
        "parsed",
        f"from_json({wrapped_json}, {sql_string_literal(wrapper_schema.json())}, {_STRICT_JSON_OPTIONS})",
        result_sql,
    )


def _tag_strings_sql(json_expr: str) -> str:
    """Insert the tag after every opening and closing quote. It has no effect outside a string."""
    unicode_escaped = json_expr
    backslash = "\\"
    quote = '"'
    for escape, unicode_escape in ((r"\\", r"\u005c"), (r"\"", r"\u0022")):
        unicode_escaped = f"replace({unicode_escaped}, {sql_string_literal(escape)}, {sql_string_literal(unicode_escape)})"
    without_inner_quotes = f"if(contains({json_expr}, {sql_string_literal(backslash)}), {unicode_escaped}, {json_expr})"
    return f"replace({without_inner_quotes}, '{quote}', '{quote}{_STRING_TAG}')"


def _read_object_sql(
    tagged: str, schema: StructType, parse_leaf: Callable[[str], str]
) -> str:
    flat_schema = StructType(
        [StructField(_STRING_TAG + name, _TEXT) for name in schema.names]
    )
    fields = {
        field.name: _read_value_sql(
            f"members.`{_STRING_TAG}{field.name}`", field.dataType, parse_leaf
        )
        for field in schema
    }
    return _evaluate_once_sql(
        "members",
        f"from_json({tagged}, {sql_string_literal(flat_schema.json())})",
        _named_struct_sql(fields),
    )


def _read_value_sql(
    tagged: str, data_type: DataType, parse_leaf: Callable[[str], str]
) -> str:
    if isinstance(data_type, StructType):
        return f"if(startswith({tagged}, '{{'), {_read_object_sql(tagged, data_type, parse_leaf)}, NULL)"
    if isinstance(data_type, ArrayType):
        elements = (
            f"if(startswith({tagged}, '['), from_json({tagged}, 'array<string>'), NULL)"
        )
        return f"transform({elements}, element -> {_read_value_sql('element', data_type.elementType, parse_leaf)})"
    return parse_leaf(tagged)
