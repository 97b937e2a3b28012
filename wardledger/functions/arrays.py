"""Array helpers that handle null arrays and null elements."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardledger.functions.text import strip


def length_or_null(items: Column | str) -> Column:
    """Return the array length, or null for a null array."""
    return F.array_size(items).cast("bigint")


def length_or_zero(items: Column | str) -> Column:
    """Return the array length, or 0 for a null array."""
    return F.coalesce(length_or_null(items), F.lit(0))


def first_element(items: Column | str) -> Column:
    """Return the first element, or null for a null or empty array."""
    return F.get(items, 0)


def sorted_set(
    texts: Column | str, clean: Callable[[Column], Column] = strip
) -> Column:
    """Clean, deduplicate and sort strings ascending, dropping nulls and blanks. Never null."""
    cleaned = F.transform(F.coalesce(texts, F.array()), lambda text: clean(text))
    return F.sort_array(F.array_distinct(F.filter(cleaned, lambda text: text != "")))


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive `value` once, no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]
