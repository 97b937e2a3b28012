"""Row validation using ordered, named rules."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.functions.arrays import length_or_zero
from wardledger.functions.text import WHITESPACE, starts_with_visible_ascii


class Rule(NamedTuple):
    """A validation rule: a row passes if `passes` is true and is rejected if it is false.

    If `passes` is null, the row is not valid, but this rule does not reject it.
    """

    reason: str
    passes: Column


def has_prefix(text: Column, prefix: str) -> Column:
    """Check if the trimmed text starts with an ASCII prefix, ignoring case; null for null input."""
    return text.startswith(prefix) | text.rlike(rf"\A[{WHITESPACE}]*(?i)\Q{prefix}\E")


def is_not_blank(text: Column) -> Column:
    """Check if the text contains a non-whitespace character; false for null input."""
    return text.isNotNull() & (
        starts_with_visible_ascii(text) | text.rlike(f"[^{WHITESPACE}]")
    )


def is_non_negative(number: Column) -> Column:
    """Check if the number is at least 0; false for null input."""
    return number.isNotNull() & (number >= 0)


def is_non_empty(items: Column) -> Column:
    """Check if the array has any elements, including null ones; false for null input."""
    return length_or_zero(items) > 0


def all_pass(rules: Sequence[Rule]) -> Column:
    """Combine the rules with AND, using SQL three-valued logic."""
    return reduce(operator.and_, (rule.passes for rule in rules))


def first_failure_reason(rules: Sequence[Rule]) -> Column:
    """Return the reason of the first rule that rejects the row, or null if none does."""
    return F.coalesce(*(F.when(~rule.passes, rule.reason) for rule in rules))


def validation_status(rules: Sequence[Rule]) -> Column:
    """Classify each row as `accepted`, `rejected`, or `dropped` if the rules evaluate to null."""
    is_valid = all_pass(rules)
    return F.when(is_valid, "accepted").when(~is_valid, "rejected").otherwise("dropped")


def keep_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(all_pass(rules))


def reject_with_reason(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rejected rows, with the first failed rule as `reject_reason`."""
    return df.filter(~all_pass(rules)).withColumn(
        "reject_reason", first_failure_reason(rules)
    )


def flag_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the invalid rows, with a flag named after each rule and a `violations` count."""
    flags = {rule.reason: ~rule.passes for rule in rules}
    violation_count = sum(F.col(flag).eqNullSafe(True).cast("bigint") for flag in flags)
    invalid = df.filter(~all_pass(rules).eqNullSafe(True))
    return invalid.withColumns(flags).withColumn("violations", violation_count)
