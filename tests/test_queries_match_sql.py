"""Tests that each named query returns the same rows as its reference SQL, where one exists."""

import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import wardledger
from tests.support import assert_matches_sql, plan
from wardledger.catalog import QUERIES
from wardledger.session import in_parallel
from wardledger.sql import statement

PACKAGES = {
    path.stem: path.parent.parent.name
    for path in sorted(Path(wardledger.__file__).parent.glob("*/sql/*.sql"))
    if path.stem in QUERIES
}


def replace_run_ts_with_wave(df):
    (first_run_ts,) = df.agg(F.min("run_ts")).first()
    wave_label = F.when(F.col("run_ts") == first_run_ts, "first wave").otherwise(
        "second wave"
    )
    return df.withColumn("run_ts", wave_label)


def compare(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan(result_df)
    )
    if name == "state_report_on_arrival":
        result_df = replace_run_ts_with_wave(result_df)
    assert_matches_sql(result_df, statement(PACKAGES[name], name), data_dir)


@pytest.mark.parametrize("name", PACKAGES)
def test_query_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, sample_dir, odd_dir, empty_dir, name
):
    data_dirs = sample_dir, odd_dir, empty_dir
    in_parallel(
        spark, *(partial(compare, spark, name, data_dir) for data_dir in data_dirs)
    )


@pytest.mark.parametrize(
    "names", [list(QUERIES)[offset::14] for offset in range(14)], ids="+".join
)
def test_queries_with_large_input_code_paths_forced(spark, odd_dir, large_sides, names):
    def check_query(name: str) -> None:
        if name in PACKAGES:
            compare(spark, name, odd_dir)
        else:
            assert QUERIES[name](spark, odd_dir).collect(), name

    in_parallel(spark, *(partial(check_query, name) for name in names))
