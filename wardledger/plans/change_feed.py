"""Preview how corrected files would change the curated table, to notify consumers in advance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.facilities.records import filter_valid
from wardledger.operators.joins import skew_aware_join
from wardledger.plans.curation import VALUE_COLUMNS, curate, compute_metrics, trimmed
from wardledger.session import materialize

_KEY = ["snapshot_date", "facility_id"]
_SIDES = ("old", "new")


def build_correction_change_feed(
    records: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the curated rows that change when files in `corrections` replace their old records.

    `change` is `insert`, `update` or `delete`, and each value has an `old_` and a `new_` column.
    Only keys in replaced or corrected records can change, so only those are curated, once per side.
    """
    existing, incoming = (
        trimmed(filter_valid(compute_metrics(df, "source_key")))
        for df in (records, corrections)
    )
    corrected_files = materialize(
        corrections.select("source_key", F.lit(True).alias("replaced")).distinct()
    )
    existing = skew_aware_join(existing, corrected_files, ["source_key"], "left", _KEY)
    affected_keys = materialize(
        existing.filter("replaced").select(_KEY).union(incoming.select(_KEY)).distinct()
    )
    old_candidates = materialize(
        skew_aware_join(existing, affected_keys, _KEY, "left_semi")
    )
    new_candidates = (
        old_candidates.filter(F.isnull("replaced"))
        .drop("replaced")
        .unionByName(incoming)
    )

    old, new = (
        curate(df).select(*_KEY, F.struct(*VALUE_COLUMNS).alias(side))
        for side, df in zip(_SIDES, (old_candidates, new_candidates))
    )
    change = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    values = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in VALUE_COLUMNS
        for side in _SIDES
    )
    return (
        old.join(new, _KEY, "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(*_KEY, change.alias("change"), *values)
    )
