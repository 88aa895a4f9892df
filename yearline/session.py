"""Helpers for Spark sessions, shared working directories, caching and checkpointing."""

import sys
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 16

# Spark's defaults suit gigabytes per task. These settings let small inputs use every core and
# reduce per-task overhead: small memory pages, a small young generation and codegen cache reuse.
_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-Xmn512m -XX:MetaspaceSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Without its native library, Hadoop spawns a process for each checksum file and each rename.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def local_session(
    num_cores: int, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for tests and experiments. On a cluster, use your own."""
    parallelism_conf = {
        "spark.sql.shuffle.partitions": str(num_cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores),
    }
    builder = SparkSession.builder.master(f"local[{num_cores}]").appName("yearline")
    return builder.config(
        map=_LOCAL_SETTINGS | parallelism_conf | (extra_conf or {})
    ).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, set by `spark.checkpoint.dir`.

    It may be unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="yearline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path in shared storage for one job's tables and streaming checkpoints."""
    return f"{get_checkpoint_dir(spark)}/yearline-{uuid.uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and return the checkpointed result.

    Use this when recomputation is nondeterministic, or to truncate a growing lineage. The result
    survives executor loss.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def folder_writer(rows: DataFrame, column: str) -> Iterator[DataFrameWriter]:
    """Yield a writer partitioned by `column`, for use within the `with` block.

    By default, each task first sorts its rows by the partition column. This enables concurrent
    writers, so a task keeps one file open per partition and only sorts once it reaches the limit.
    A limit already set on the session takes precedence.
    """
    conf = rows.sparkSession.conf
    writer = rows.write.partitionBy(column)
    if int(conf.get(_MAX_OPEN_FILES_SETTING)):
        yield writer
        return
    conf.set(_MAX_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    try:
        yield writer
    finally:
        conf.unset(_MAX_OPEN_FILES_SETTING)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a local relation from a few driver-side rows, such as a log entry."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
