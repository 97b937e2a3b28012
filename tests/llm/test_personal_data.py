"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from tests.llm.support import create_docs_df
from tests.support import evaluate, create_df, plan, values
from wardledger.llm.personal_data import (
    find_personal_data,
    passes_luhn,
    passes_mod_97,
    redact_personal_data,
)
from wardledger.llm.queries import personal_data_spans

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def luhn(digits: str) -> bool:
    products = (
        int(digit) * (index % 2 + 1) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(product, 10)) for product in products) % 10 == 0


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_baseline_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def spans(spark, *texts) -> list[list]:
    result_df = find_personal_data(create_docs_df(spark, texts).repartition(4))
    return [row.spans for row in sorted(result_df.select("doc_id", "spans").collect())]


def redact_texts(spark, *texts) -> list:
    return [
        text
        for _, text in sorted(
            redact_personal_data(create_docs_df(spark, texts)).collect()
        )
    ]


def test_base_spans_match_regex_baseline(spark):
    parts = [
        CARD,
        "4111111111111111",
        "a@b.c",
        "_x@y-z.org",
        "10.0.0.255",
        "1.2.3.256",
        "007.",
    ]
    parts += ["+1 (555) 010-9999", "+12345678", *"0159 .-+@_a\n\xe9\U0001f600٣"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "0" * 40 + "1.2.3.4",
        " ".join(["a@b.c 12 x"] * 200),
    ]
    for text, actual in zip(texts, spans(spark, *texts), strict=True):
        assert [
            span[:3] for span in actual if span.kind in BASELINE_DETECTORS
        ] == find_baseline_spans(text), text


def test_query_reports_counts_and_digests(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")
        .text
    )
    rows = personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        expected = find_baseline_spans(texts[row.doc_id])
        serialized = ",".join("{}:{}:{}".format(*span) for span in expected)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected) for kind in BASELINE_DETECTORS
        )
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized)


def test_checksums(spark):
    numbers = [str(random.Random(seed).getrandbits(60)) for seed in range(200)]
    assert evaluate(passes_luhn, numbers) == list(map(luhn, numbers))
    accounts = [
        "GB82WEST12345698765432",
        "GB82WEST12345698765433",
        "DE89370400440532013000",
    ]
    assert evaluate(passes_mod_97, accounts) == [True, False, True]


def test_context_adjusts_scores_and_filters_only_low_confidence_kinds(spark):
    cases = {
        "reach 10.1.2.3 today": [("ip", 0.7)],
        "The SERVER 10.1.2.3": [("ip", 1.0)],
        "version 10.1.2.3": [("ip", 0.5)],
        f"pay {IBAN} now": [("iban", 0.85)],
        f"pay {IBAN[:-1]}3 now": [],
        "lot 078-05-1120": [],
        "SSN: 078-05-1120": [("ssn", 0.75)],
        "SSN: 666-05-1120": [],
        "(555) 010-9999 is my phone": [("local_phone", 0.65)],
        "call about order 555-010-9999": [],
        "call +1 (555) 010-9999": [("phone", 1.0)],
        "amex 3782 822463 10005": [("short_card", 0.75)],
        "amex 3782 822463 10006": [],
    }
    actual = [
        [(span.kind, span.score) for span in doc_spans]
        for doc_spans in spans(spark, *cases)
    ]
    assert dict(zip(cases, actual)) == cases


def test_redaction_replaces_only_detected_spans(spark):
    cases = {
        None: None,
        "": "",
        "clean 12 text": "clean 12 text",
        f"\U0001f600 a@b.org, {CARD}.": "\U0001f600 <EMAIL>, <CARD>.",
        "a@b.org\N{BYTE ORDER MARK}": "<EMAIL>\N{BYTE ORDER MARK}",
        "me@1.2.3.4": "<EMAIL>",
        "10.0.0.7 4111111111111111": "<IP> <CARD>",
    }
    assert dict(zip(cases, redact_texts(spark, *cases))) == cases


def test_handles_long_tokens_and_many_spans(spark):
    many_emails = "\xe9 a@b.c " * 30_000
    texts = (
        "1" * 300_000,
        "a" * 300_000 + " @",
        "x@" + "a." * 100_000 + "b",
        many_emails,
    )
    assert [len(doc_spans) for doc_spans in spans(spark, *texts)] == [0, 0, 1, 30_000]
    assert redact_texts(spark, many_emails) == ["\xe9 <EMAIL> " * 30_000]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    docs_df = create_df(
        spark,
        "doc_id int, text string, spans int, kind int",
        [(None, "a@b.c", 1, 2)] * 2,
    )
    result_df = find_personal_data(docs_df)
    assert values(result_df, "doc_id", "kind", "spans.end") == [(None, 2, [5])] * 2
    assert redact_personal_data(docs_df).collect() == [(None, "<EMAIL>", 1, 2)] * 2
    assert spans(spark) == redact_texts(spark) == []


def test_plan_has_no_python_udfs_or_shuffles(spark, sample_dir):
    assert not re.search(
        "Python|Arrow|Exchange", plan(personal_data_spans(spark, sample_dir))
    )
