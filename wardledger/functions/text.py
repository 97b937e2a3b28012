"""Column helpers for trimming, key normalization, integer parsing and CSV formatting.

Most values are already clean, so expensive expressions are guarded by a cheap comparison that
short-circuits the common case.
"""

import json
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the separators U+001C to U+001F. Spark's built-in trim only removes U+0020.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_INTEGER_PATTERN = r"\A[+-]?\d+\z"


def sql_string_literal(text: str) -> str:
    """Escape `text` as a SQL string literal, for stored or non-parameterizable statements."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def starts_with_visible_ascii(text: Column) -> Column:
    """Check whether the text starts with an ASCII letter, digit or punctuation mark."""
    return (text >= "!") & (text < "\x7f")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    text = F.col(text) if isinstance(text, str) else text
    is_trimmed = starts_with_visible_ascii(text) & starts_with_visible_ascii(
        F.substring(text, -1, 1)
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def upper_key(text: Column | str) -> Column:
    """Normalize an ID or code for comparison by trimming and uppercasing it."""
    return F.upper(strip(text))


def blank_to_null(text: Column | str) -> Column:
    """Trim the text and convert empty strings to null."""
    return F.nullif(strip(text), F.lit(""))


def whole_number(text: Column) -> Column:
    """Parse digits with an optional sign as a bigint; return null for anything else."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def whole_number_sql(text: str) -> str:
    """Return the SQL equivalent of `whole_number` for a SQL expression."""
    return f"if({text} RLIKE {sql_string_literal(_INTEGER_PATTERN)}, try_cast({text} AS bigint), NULL)"


def format_padded_label(prefix: str, number: Column, width: int) -> Column:
    """Zero-pad `number` to `width` digits and prepend `prefix`. Longer numbers aren't truncated."""
    digits = number.cast("string")
    return F.concat(
        F.lit(prefix), F.repeat(F.lit("0"), width - F.length(digits)), digits
    )


def lookup(code: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up a code in a small static mapping; return null for unknown codes."""
    map_col = F.from_json(F.lit(json.dumps(dict(mapping))), "map<string, string>")
    return F.try_element_at(map_col, code)


def format_csv_record(*columns: str) -> Column:
    """Format columns as one RFC 4180 record, quoting only the fields that need it.

    Nulls and empty strings are both written as empty fields, and whitespace is preserved.
    """

    def quote_if_needed(text: Column) -> Column:
        needs_quoting = reduce(operator.or_, map(text.contains, ',"\r\n'))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(needs_quoting, quoted).otherwise(text)

    fields = F.array(*(F.col(name).cast("string") for name in columns))
    return F.array_join(F.transform(fields, quote_if_needed), ",", null_replacement="")
