"""Tests for strict JSON parsing, compared with Python's parser. Malformed lines are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tests.support import evaluate, make_json_line
from wardledger.facilities.schema import RECORD_FIELDS
from wardledger.functions import json_text
from wardledger.sources.bronze import text_schema

pytestmark = pytest.mark.usefixtures("spark")

SCHEMA = text_schema(RECORD_FIELDS)
TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}
EDGE_CASE_JSON = [
    "",
    " ",
    "null",
    "5",
    '"{}"',
    "[]",
    "[{}]",
    "{}",
    " {}\t",
    "{}{}",
    "{},{}",
    "{},",
    "{}]",
]
EDGE_CASE_JSON += [
    "{}]}",
    '{}],"a":[{}',
    '{},"a":1',
    '{},null],"a":[1',
    '{"a":1,}',
    '{"a":NaN}',
    "{a:1}",
]
EDGE_CASE_JSON += [
    '{"a":01}',
    "{'a':1}",
    '{"a":1}/**/',
    '{"a":"\t"}',
    r'{"a":"\x"}',
    "\xa0{}",
]
EDGE_CASE_JSON += [
    '{"facility_id": "a", "facility_id": null, "FACILITY_NAME": "b", "": 1, " ": 2}',
    '{"location": {"state": "MI"}, "location": 5}',
    '{"location": 5, "location": {"state": "MI", "state": "OH"}}',
    r'{"location": "{\"state\": \"MI\"}", "services": "[1]", "facility_name": " \\\" \n"}',
    r'{"labs": [1, {"lab_name": {"b": " x", "a": ["\"", ""]}, "certifications": {}}, [], null]}',
    '{"accreditations": ["", {"valid_until": 20251115}], "facility_name": true, "location": ""}',
]


@pytest.fixture(scope="module")
def texts(odd_rows) -> list[str]:
    rng = random.Random(7)
    valid_line = make_json_line()

    def mutate_line() -> str:
        pos = rng.randrange(len(valid_line))
        return (
            valid_line[:pos]
            + rng.choice([*'{}[],:"\\ 1', ""])
            + valid_line[pos + rng.randint(0, 3) :]
        )

    edge_case_lines = [row["line_text"] for row in odd_rows["facility_lines"]]
    return [*EDGE_CASE_JSON, *edge_case_lines, *(mutate_line() for _ in range(2000))]


def parse_object_or_none(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def coerce_to_type(value, data_type):
    if isinstance(data_type, StructType):
        matches_type = isinstance(value, dict)
        return (
            {f.name: coerce_to_type(value.get(f.name), f.dataType) for f in data_type}
            if matches_type
            else None
        )
    if isinstance(data_type, ArrayType):
        matches_type = isinstance(value, list)
        return (
            [coerce_to_type(item, data_type.elementType) for item in value]
            if matches_type
            else None
        )
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def test_object_detection_accepts_only_a_single_valid_json_object(texts):
    expected = [parse_object_or_none(text) is not None for text in texts]
    assert evaluate(lambda _: json_text.is_json_object("value"), texts) == expected
    assert (
        evaluate(lambda _: json_text.object_signature("value").isNotNull(), texts)
        == expected
    )


def test_type_mismatch_nulls_only_affected_field(texts):
    actual = evaluate(lambda _: json_text.parse_json_object("value", SCHEMA), texts)
    for text, value in zip(texts, actual, strict=True):
        assert value == coerce_to_type(parse_object_or_none(text), SCHEMA), text


def test_object_signature_maps_each_key_to_type_of_last_value(texts):
    def get_field_types_json(_):
        signature = json_text.object_signature("value")
        return F.to_json(
            F.map_from_entries(json_text.parse_signature_fields(signature))
        )

    for text, actual in zip(texts, evaluate(get_field_types_json, texts), strict=True):
        parsed = parse_object_or_none(text)
        expected = parsed and {
            key: TYPE_NAMES.get(type(item), "number") for key, item in parsed.items()
        }
        assert (actual and json.loads(actual)) == expected, text


def test_json_line_preserves_nulls_and_non_ascii_characters():
    actual = evaluate(json_text.json_line, [None, "caf\xe9\n"])
    assert actual == ['{"value":null}', '{"value":"caf\xe9\\n"}']
