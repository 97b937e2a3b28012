"""Detect and redact personal data (PII) using only built-in Spark functions.

Regular expressions find candidate spans, validators check them, and context words adjust their
score. Everything runs as a single projection with no shuffle, in time linear in the text length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.functions.arrays import evaluate_once

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
MIN_SCORE = 0.5

# Scores are summed as integer hundredths so rounding errors can't push a span across the threshold.
_SUPPORT_POINTS, _DOUBT_POINTS = 35, 20
_CHARACTERS_BEFORE, _CHARACTERS_AFTER = 40, 20
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "release",
    "section",
    "order",
    "invoice",
    "serial",
    "isbn",
)
_SCAN_BLOCK_SIZE = 64


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of personal data.

    `pattern` is a Java regex that must not match the empty string. `trigger` is a cheap prefilter
    regex that must match every text `pattern` does. A match that passes the `confirm` validator
    gets a base score of `points` / 100, boosted if one of the `context` words appears nearby.
    """

    kind: str
    trigger: str
    pattern: str
    confirm: Callable[[Column], Column]
    points: int
    context: tuple[str, ...]


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def luhn_term(char: Column, index: Column) -> Column:
        product = (F.ascii(char) - ord("0")) * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check whether an uppercase alphanumeric IBAN has valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _always_valid(_: Column) -> Column:
    return F.lit(True)


def _make_digit_validator(
    min_digits: int, max_digits: int, check: Callable[[Column], Column] = _always_valid
) -> Callable[[Column], Column]:
    def validate(match: Column) -> Column:
        digits = F.regexp_replace(match, "[^0-9]", "")
        return F.when(
            F.length(digits).between(min_digits, max_digits), check(digits)
        ).otherwise(False)

    return validate


def _is_ip_address(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_iban(match: Column) -> Column:
    account = F.replace(match, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


# The possessive quantifiers and lookbehinds don't change what these four patterns match.
# They prevent stack overflows and repeated rescanning on long runs of characters.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        90,
        ("email", "e-mail", "mail", "contact"),
    ),
    Recognizer(
        "ip",
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        70,
        ("ip", "address", "host", "server", "client"),
    ),
    Recognizer(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        _make_digit_validator(16, 19, passes_luhn),
        80,
        ("card", "credit", "debit", "visa", "mastercard", "payment"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_validator(8, 15),
        70,
        ("phone", "telephone", "tel", "mobile", "call", "fax"),
    ),
)

# Except for the IBAN, these are prone to false positives and only count with a context word.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        "[0-9][0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        85,
        ("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "short_card",
        "[0-9]{4}",
        r"(?<![0-9+]|[0-9][ -])[3-6](?:[ -]?[0-9]){12,14}+(?![ -]?[0-9])",
        _make_digit_validator(13, 15, passes_luhn),
        40,
        ("card", "credit", "debit", "amex", "visa", "diners"),
    ),
    Recognizer(
        "local_phone",
        "[0-9]{4}",
        r"(?<![0-9+(]|[0-9][ .-])"
        r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        _always_valid,
        30,
        ("phone", "telephone", "tel", "mobile", "call", "fax"),
    ),
    Recognizer(
        "ssn",
        "-[0-9]{4}",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        _is_issued_ssn,
        40,
        ("ssn", "social security", "taxpayer"),
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start`, `end` and `score` of each PII match.

    Spans are ordered by recognizer, then by start. Offsets are zero-based code points with an
    exclusive end. Within a kind, spans are the leftmost non-overlapping matches, minus those that
    fail validation; different kinds may overlap. Negative context never lowers a base kind below
    the default `min_score`.

    Null or empty texts have no spans, and long texts are never truncated. All rows are preserved,
    including duplicates, and no other column is read. An existing `spans` column is overwritten.
    """
    return docs.withColumn("spans", _detect_spans(F.col(text), recognizers, min_score))


def redact_personal_data(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in the `text` column with a placeholder such as `<EMAIL>`.

    Overlapping spans are merged and use the first span's placeholder. Redacted texts get a second
    pass, because one of two adjacent numbers can be missed on the first. Texts without spans,
    including null and empty ones, are unchanged. All rows and other columns are preserved.
    """

    def run_redaction_pass(state: Column, _: Column) -> Column:
        def redact_spans(spans: Column) -> Column:
            has_spans = F.size(spans) > 0
            redacted = F.when(has_spans, _replace(state["text"], spans)).otherwise(
                state["text"]
            )
            return F.struct(redacted.alias("text"), has_spans.alias("search"))

        next_state = evaluate_once(
            _detect_spans(state["text"], recognizers, min_score), redact_spans
        )
        return F.when(state["search"], next_state).otherwise(state)

    initial = F.struct(
        F.col(text).cast("string").alias("text"), F.lit(True).alias("search")
    )
    return docs.withColumn(
        text,
        F.aggregate(F.array_repeat(F.lit(0), 2), initial, run_redaction_pass)["text"],
    )


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    empty = F.array().cast(SPANS_SCHEMA)
    spans = F.concat(
        empty, *(F.coalesce(_find_validated_spans(text, r), empty) for r in recognizers)
    )
    return F.filter(spans, lambda span: span["score"] >= min_score)


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return an array with one span per match (null if invalid), or null if no match is valid."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(ends: Column, match: Column, index: Column) -> Column:
            return F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (ends[index + 1] - F.length(match)).alias("start"),
                ends[index + 1].alias("end"),
                _score_match(recognizer, gaps[index], gaps[index + 1]).alias("score"),
            )

        lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return evaluate_once(
            _prefix_scan(lengths, add),
            lambda ends: F.transform(
                matches,
                lambda match, index: F.when(
                    recognizer.confirm(match), build_span(ends, match, index)
                ),
            ),
        )

    def build_spans_if_any_valid(matches: Column) -> Column:
        # Spark returns matches without offsets, so derive them from the gaps between matches.
        spans = evaluate_once(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.exists(matches, recognizer.confirm), spans)

    candidates = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.when(
        text.rlike(recognizer.trigger),
        evaluate_once(candidates, build_spans_if_any_valid),
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context_window = F.concat_ws(
        " ",
        F.right(before, F.lit(_CHARACTERS_BEFORE)),
        F.left(after, F.lit(_CHARACTERS_AFTER)),
    )

    def contains_any(words: Sequence[str]) -> Column:
        alternation = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
        return context_window.rlike(rf"(?iU)\b(?:{alternation})\b").cast("int")

    points = (
        recognizer.points
        + _SUPPORT_POINTS * contains_any(recognizer.context)
        - _DOUBT_POINTS * contains_any(_NEGATIVE_CONTEXT_WORDS)
    )
    return F.least(points, F.lit(100)) / 100


def _replace(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder. `spans` must not be empty."""

    def build_redacted_text(
        utf32: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte-order mark so the decoder doesn't strip one that belongs to the text.
            segment = F.substr(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), segment), "UTF-32")

        def redact_segment(span: Column, index: Column) -> Column:
            placeholder = F.format_string("<%s>", F.upper(span["kind"]))
            no_overlap = span["start"] >= max_ends[index]
            return F.when(
                no_overlap,
                F.concat(slice_text(max_ends[index], span["start"]), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, redact_segment), ""), suffix
        )

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width, so code points can be indexed without scanning from the start.
        return evaluate_once(
            F.encode(text, "UTF-32"),
            lambda utf32: evaluate_once(
                _prefix_scan(sorted_spans["end"], F.greatest),
                lambda max_ends: build_redacted_text(utf32, sorted_spans, max_ends),
            ),
        )

    return evaluate_once(
        F.array_sort(spans, lambda a, b: a["start"] - b["start"]), replace_sorted_spans
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sum or maximum of a non-empty array, with a leading 0.

    Each append copies the whole array, so long arrays are scanned in blocks.
    """

    def scan(numbers: Column) -> Column:
        def accumulate(acc: Column, x: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), x))

        return F.aggregate(numbers, F.array(F.lit(0)), accumulate)

    def scan_blocks(numbers: Column) -> Column:
        def scan_block(start: Column) -> Column:
            indices = F.sequence(
                start, F.least(start + _SCAN_BLOCK_SIZE, F.size(numbers)) - 1
            )
            return F.slice(
                scan(F.transform(indices, lambda index: numbers[index])),
                2,
                _SCAN_BLOCK_SIZE,
            )

        return F.transform(
            F.sequence(F.lit(0), F.size(numbers) - 1, F.lit(_SCAN_BLOCK_SIZE)),
            scan_block,
        )

    def merge_blocks(blocks: Column) -> Column:
        def apply_carries(carries: Column) -> Column:
            return F.transform(
                blocks,
                lambda block, index: F.transform(
                    block, lambda x: combine(carries[index], x)
                ),
            )

        carries = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.array_prepend(F.flatten(evaluate_once(carries, apply_carries)), 0)

    return evaluate_once(evaluate_once(values, scan_blocks), merge_blocks)
