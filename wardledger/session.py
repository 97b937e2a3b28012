"""Spark session setup and helpers for scratch space, checkpointing, caching and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_COMMON_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even when an aggregation on the same key follows the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid listing the files in every partition when registering a table's partitions.
    "spark.sql.hive.gatherFastStats": "false",
}
CLUSTER_CONFIG = {
    # Streaming state without a watermark is unbounded, so keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LOCAL_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    # Listing or opening a local file is much cheaper than launching a task.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The jobs also run on any other session.

    SQL settings passed here or to `spark-submit` take precedence.
    """
    builder = SparkSession.builder.appName("wardledger")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=_STARTUP_CONFIG | dict(settings or {})).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    recommended = _COMMON_CONFIG | (
        _LOCAL_CONFIG if _is_local(spark) else CLUSTER_CONFIG
    )
    for name, value in recommended.items():
        if not spark_conf.contains(name) and name not in (settings or {}):
            spark.conf.set(name, value)
    return spark


@contextmanager
def changed_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session's SQL settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def active_session(spark: SparkSession) -> Iterator[None]:
    """Temporarily make `spark` this thread's active session, the only one some lookups use."""
    session_class = spark._jvm.org.apache.spark.sql.classic.SparkSession
    previous_session = session_class.active()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        session_class.setActiveSession(previous_session)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`, which outlives any executor.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="wardledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, freezing the content and truncating lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def in_parallel(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all before raising any failure."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
