"""Recover JSON objects from malformed lines without guessing values or keeping partial ones."""

import ast
import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

EXTRACTED = "extracted"
REQUOTED = "requoted"
CLOSED = "closed"

# Matches a quoted string, a structural character, an unquoted literal or an unterminated quote.
_TOKEN_PATTERN = re.compile(
    r""""(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+'|[][{}:,]|[^][{}:,"'\s]+|["']"""
)
_LITERAL_REPLACEMENTS = {
    "None": "null",
    "True": "true",
    "False": "false",
    "NaN": "null",
}
_CLOSING_BRACKETS = {"{": "}", "[": "]"}

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def repair_json_objects(text: Column, first_key: str) -> Column:
    """Apply `repair_json_line` to a column, returning `array<struct<method, json_text>>`."""
    return_type = pa.list_(
        pa.struct([("method", pa.string()), ("json_text", pa.string())])
    )

    @F.arrow_udf("array<struct<method: string, json_text: string>>")
    def repair_lines(lines: pa.Array) -> pa.Array:
        return pa.array(
            [list(repair_json_line(line, first_key)) for line in lines.to_pylist()],
            return_type,
        )

    return repair_lines(text)


def repair_json_line(line: str, first_key: str) -> Iterator[tuple[str, str]]:
    """Yield the repair method and JSON string for each object on the line.

    `extracted` objects were intact beside other text, `requoted` ones complete but invalid JSON, and
    `closed` ones truncated. A malformed object ends at the next object starting with `first_key`.
    """
    record_start_pattern = re.compile(rf"""\{{\s*["']{re.escape(first_key)}["']\s*:""")
    decoder = json.JSONDecoder(parse_constant=int)
    end = 0
    while (start := line.find("{", end)) >= 0:
        try:
            end = decoder.raw_decode(line, start)[1]
            yield EXTRACTED, line[start:end]
        except (ValueError, RecursionError):
            next_match = record_start_pattern.search(line, start + 1)
            end = next_match.start() if next_match else len(line)
            yield _repair_fragment(line[start:end])


def _repair_fragment(fragment: str) -> tuple[str, str]:
    """Normalize an object to JSON and close it after its last complete field or array element."""
    tokens: list[str] = []
    bracket_stack: list[str] = []
    complete_token_count, closing_brackets = 1, "}"
    for token in _TOKEN_PATTERN.findall(fragment):
        if token in ("'", '"'):
            break
        if token in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[token])
        elif token in ("}", "]"):
            bracket_stack.pop()
            if tokens[-1] == ",":
                tokens.pop()
        follows_key = tokens[-1:] == [":"]
        tokens.append(_normalize_token(token))
        if not bracket_stack:
            return REQUOTED, "".join(tokens)
        in_top_level_array = bracket_stack == ["}", "]"]
        if in_top_level_array or bracket_stack == ["}"]:
            is_string_value = token[0] in "\"'" and (follows_key or in_top_level_array)
            if is_string_value or token in (",", "}", "]"):
                complete_token_count = len(tokens) - (token == ",")
                closing_brackets = "".join(reversed(bracket_stack))
    return CLOSED, "".join(tokens[:complete_token_count]) + closing_brackets


def _normalize_token(token: str) -> str:
    if token.startswith("'"):
        try:
            return json.dumps(ast.literal_eval(token))
        except (ValueError, SyntaxError):
            return token
    # The trailing space keeps adjacent unquoted tokens from merging into one valid number.
    is_unquoted_literal = token[0] not in '"{}[]:,'
    return (
        _LITERAL_REPLACEMENTS.get(token, token) + " " if is_unquoted_literal else token
    )
