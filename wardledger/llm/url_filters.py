"""Filter page captures against the URL blocklists and allowlists in effect at fetch time.

Each list is a timestamped change log. A change applies until the next change to the same entry,
which defines its validity interval. Captures are expanded to candidate entries and matched to those
intervals with a point-in-time join. Both steps are bucketed by time period, so a frequently updated
entry is neither sorted in a single task nor compared with all of its captures.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.operators.joins import skew_aware_join
from wardledger.session import materialize

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"
PERIOD_SECONDS = 24 * 60 * 60

_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#\\]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\\\s]*)(?::[0-9]*)?(/[^?#]*)?"
)
_DECISION_COLUMNS = ("blocked", "entry", "category", "valid_from", "valid_to")


def host_of(url: Column | str) -> Column:
    """Extract the lowercase host without userinfo, port, wildcard or outer dots; null if absent."""
    return F.nullif(
        F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("*.")), F.lit("")
    )


def build_validity_intervals(
    changes: DataFrame, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Return `entry`, `category`, `action`, `valid_from` and `valid_to` for each entry version.

    `changes` has the columns `entry`, `category`, `action` and `listed_at`. An entry is a host with
    an optional path prefix, and also matches subdomains and subpaths. Each category is a separate
    list. Intervals are half-open, `[valid_from, valid_to)`, with a null `valid_to` while current.
    For changes with the same timestamp, the precedence is block, then allow, then remove. Changes
    are deduplicated, and those without a host, a timestamp or a known action are ignored.
    """
    precedence = F.array_position(
        F.lit([REMOVE, ALLOW, BLOCK]), F.lower(F.trim("action"))
    )
    entry = F.concat(host_of("entry"), _join_path(_path_segments("entry")))
    deduplicated_changes = (
        changes.select(
            entry.alias("entry"),
            F.col("category").cast("string"),
            F.col("listed_at").cast("timestamp").alias("valid_from"),
            precedence.cast("int").alias("strength"),
        )
        .filter(
            F.isnotnull("entry") & F.isnotnull("valid_from") & (F.col("strength") > 0)
        )
        .groupBy(F.struct("entry", "category").alias("listing"), "valid_from")
        .agg(
            F.element_at(F.lit([REMOVE, ALLOW, BLOCK]), F.max("strength")).alias(
                "action"
            )
        )
        .withColumn("period", _period_index("valid_from", period_seconds))
    )
    listing_window = Window.partitionBy("listing").orderBy("period")
    next_period_starts = deduplicated_changes.groupBy("listing", "period").agg(
        F.lead(F.min("valid_from")).over(listing_window).alias("next_period_from")
    )
    period_window = Window.partitionBy("listing", "period").orderBy("valid_from")
    valid_to = F.coalesce(F.lead("valid_from").over(period_window), "next_period_from")
    return (
        deduplicated_changes.join(next_period_starts, ["listing", "period"])
        .withColumn("valid_to", valid_to)
        .filter(F.col("action") != REMOVE)
        .select("listing.*", "action", "valid_from", "valid_to")
    )


def filter_captures(
    captures: DataFrame,
    changes: DataFrame,
    url: str = "url",
    fetched_at: str = "fetched_at",
    period_seconds: int = PERIOD_SECONDS,
) -> DataFrame:
    """Add `blocked` and the `entry`, `category`, `valid_from` and `valid_to` of the best match.

    Among the entries that match a URL at its fetch time, the longest host takes precedence, then
    the longest path. Ties prefer block over allow, then the category that sorts last by name.
    Scheme, port, query and fragment are ignored, and IP addresses must match exactly.

    An unmatched capture is not blocked, and its other new columns are null. This also applies to a
    null timestamp, a URL that is null or has no host, and an empty list. URL length is not limited.
    All rows are preserved, including duplicates, and the new columns replace any of the same name.
    The rows may be shuffled, so pass only the columns you need.
    """
    intervals = materialize(build_validity_intervals(changes, period_seconds))
    capture_key = F.struct(
        F.col(url).cast("string").alias("url"),
        F.col(fetched_at).cast("timestamp").alias("at"),
    )
    keyed_rows = captures.select(
        capture_key.alias("capture"), F.struct("*").alias("row")
    )
    decisions = materialize(
        _resolve_filter_decisions(
            keyed_rows.select("capture"), intervals, period_seconds
        )
    )
    passthrough_names = (
        name for name in captures.columns if name.lower() not in _DECISION_COLUMNS
    )
    passthrough_columns = (F.col("row")[name].alias(name) for name in passthrough_names)
    return skew_aware_join(keyed_rows, decisions, ["capture"], "left").select(
        *passthrough_columns,
        F.coalesce("blocked", F.lit(False)).alias("blocked"),
        *_DECISION_COLUMNS[1:],
    )


def _resolve_filter_decisions(
    captures: DataFrame, intervals: DataFrame, period_seconds: int
) -> DataFrame:
    # An interval contained in one period is bucketed by that period. Intervals that extend past
    # their first period go in a null bucket; an entry has at most one per period and category.
    start_period, end_period = (
        _period_index(bound, period_seconds) for bound in ("valid_from", "valid_to")
    )
    bucketed = intervals.withColumn(
        "period",
        F.struct(F.when(start_period == end_period, start_period).alias("number")),
    )
    max_labels, max_depth = intervals.agg(
        F.max(F.size(_host_labels("entry"))), F.max(F.size(_path_segments("entry")))
    ).first()
    periods = _period_index("capture.at", period_seconds), F.lit(None)
    candidates = _expand_candidate_entries(
        captures, max_labels or 1, max_depth or 0
    ).withColumn(
        "period",
        F.explode(F.array(*(F.struct(period.alias("number")) for period in periods))),
    )
    fetched_at = F.col("capture.at")
    blocked = (F.col("action") == BLOCK).alias("blocked")
    ranking = F.struct("labels", "depth", blocked, *_DECISION_COLUMNS[1:])
    return (
        skew_aware_join(
            candidates, bucketed, ["entry", "period"], spread_by=["capture"]
        )
        .filter(
            (F.col("valid_from") <= fetched_at)
            & (F.isnull("valid_to") | (fetched_at < F.col("valid_to")))
        )
        .groupBy("capture")
        .agg(F.max(ranking).alias("best"))
        .select("capture", *(f"best.{name}" for name in _DECISION_COLUMNS))
    )


def _expand_candidate_entries(
    captures: DataFrame, max_labels: int, max_depth: int
) -> DataFrame:
    """Explode captures into all host suffix and path prefix pairs, up to the longest listed."""
    parsed = captures.select(
        "capture",
        _host_labels("capture.url").alias("host"),
        _path_segments("capture.url").alias("path"),
    ).filter(F.isnotnull("host"))
    label_counts = F.sequence(F.lit(1), F.least(F.size("host"), F.lit(max_labels)))
    depths = F.sequence(F.lit(0), F.least(F.size("path"), F.lit(max_depth)))
    host_suffix = F.array_join(F.slice("host", -F.col("labels"), "labels"), ".")
    return (
        parsed.withColumn("labels", F.explode(label_counts))
        .withColumn("depth", F.explode(depths))
        .withColumn(
            "entry", F.concat(host_suffix, _join_path(F.slice("path", 1, "depth")))
        )
        .drop("host", "path")
    )


def _host_labels(url: str) -> Column:
    host = host_of(url)
    return F.when(host.rlike(r"^[0-9.]+$|^\["), F.array(host)).otherwise(
        F.split(host, r"\.")
    )


def _path_segments(url: str) -> Column:
    """Return the non-empty path segments, percent-decoded so that encoding can't bypass a list."""
    path = F.rtrim(F.regexp_extract(url, _URL_PATTERN, 2))
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.array_remove(F.split(F.coalesce(decoded, path), "/"), "")


def _join_path(segments: Column) -> Column:
    return F.array_join(F.array_prepend(segments, ""), "/")


def _period_index(timestamp_column: str, period_seconds: int) -> Column:
    return F.floor(F.unix_seconds(timestamp_column) / period_seconds)
