"""Spark session setup, shared scratch storage, and package distribution to executors."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Narrow key tables of up to this many rows take a few tens of megabytes as a hash table.
MAX_BROADCAST_ROWS = 1_000_000

# A summary of up to this many rows is cheaper to collect to the driver than to checkpoint.
_SMALL_TABLE_ROWS = 10_000

# Spark's default split size. A table with less than one split per core may leave cores idle.
_SPLIT_BYTES = 128 << 20

_ARCHIVE_NAME = "tallyframe-package.zip"
_ship_package_lock = threading.Lock()
_registered_sources: WeakKeyDictionary[SparkSession, set[type]] = WeakKeyDictionary()

# Paths of the tables that ``store`` has written during the current ``materialize_with_cleanup`` call.
_intermediate_tables: ContextVar[list[str]] = ContextVar("intermediate_tables")

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows can hold entire images, so use a smaller Parquet reader batch size.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Python workers retain freed blocks of up to these sizes, to avoid allocating new memory pages for each image.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(30 << 20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(60 << 20),
    # Iterative jobs plan the same stages repeatedly, and capturing each column's call site slows that down.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this package's jobs. The jobs also run on any existing session."""
    builder = SparkSession.builder.appName("tallyframe").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    tune_local_shuffle_partitions(spark)
    return spark


def tune_local_shuffle_partitions(spark: SparkSession) -> bool:
    """In local mode, use one shuffle partition per core unless already configured. Return whether it was set."""
    should_tune = (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    )
    if should_tune:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return should_tune


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tallyframe-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for output with no caller-specified location."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so that it is computed once and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table, which is smaller than a checkpoint and supports column pruning.

    The upstream shuffle files are no longer needed after the write, so Spark is told to clean them up immediately.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    _intermediate_tables.get([]).append(path)
    with session_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    build_df: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Write the result of ``build_df`` with ``store``, then delete the intermediate tables that it stored."""
    token = _intermediate_tables.set(intermediate_paths := [])
    try:
        df = build_df()
    finally:
        _intermediate_tables.reset(token)
    result_df = store(df, purpose)
    for path in intermediate_paths:
        file_system, table_path = hadoop_path(df.sparkSession, path)
        file_system.delete(table_path, True)
    return result_df


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value for the actions inside the block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with this many rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow table if ``row_count`` is within the limit; otherwise leave it to a shuffle join."""
    return F.broadcast(keys) if fits_broadcast(row_count) else keys


def materialize_summary(summary_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a narrow table for reuse and return it with its row count. The usual small case takes one job."""
    head = summary_df.limit(_SMALL_TABLE_ROWS + 1).toArrow()
    if len(head) <= _SMALL_TABLE_ROWS:
        return summary_df.sparkSession.createDataFrame(head, summary_df.schema), len(
            head
        )
    materialized_df = materialize(summary_df)
    return materialized_df, materialized_df.count()


def repartition_by_keys(df: DataFrame, *keys: str, total_bytes: int = 0) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for every core, and for ``total_bytes`` if known.

    Adaptive execution sizes partitions by bytes, which leaves too little parallelism for stages that spend
    milliseconds per row. A join or aggregation on the same keys reuses this shuffle.
    """
    spark = df.sparkSession
    configured_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS, None) or 0)
    num_partitions = max(
        configured_partitions,
        spark.sparkContext.defaultParallelism,
        total_bytes // _SPLIT_BYTES,
    )
    return df.repartition(num_partitions, *keys)


def join_aggregates(
    df: DataFrame, aggregates_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` with an aggregate on the same key, so that adaptive execution can split skewed partitions.

    Skew join optimization needs both sides to come directly from a shuffle, so the aggregate gets its own stage.
    """
    return df.join(aggregates_df.hint("rebalance"), key, how)


def join_large_payloads(
    payload_df: DataFrame, metadata_df: DataFrame, key: str = "image_id"
) -> DataFrame:
    """Inner-join large payloads (images or maps) with their metadata, repartitioned for the expensive next step.

    These rows compress so well that Spark, estimating from file sizes, would otherwise broadcast them.
    """
    return repartition_by_keys(payload_df, key).join(metadata_df.hint("merge"), key)


def select_large_payloads(
    payload_df: DataFrame, lookup_df: DataFrame, key: str = "image_id"
) -> DataFrame:
    """Like ``join_large_payloads``, but count the narrow ``lookup_df`` and broadcast it if small, avoiding a shuffle."""
    lookup_df = materialize(lookup_df)
    return (
        payload_df.join(F.broadcast(lookup_df), key)
        if fits_broadcast(lookup_df.count())
        else join_large_payloads(payload_df, lookup_df, key)
    )


def repartition_if_small(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small table of expensive rows across all cores. A large table already has enough splits."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    reference_df = df if sized_like is None else sized_like
    estimated_bytes = int(
        reference_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        df.repartition(num_cores) if estimated_bytes < num_cores * _SPLIT_BYTES else df
    )


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, which resolves to the same file on every node."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a single small file."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a temporary file and rename it to ``path``, so readers never see a partial write, even after a crash."""
    file_system, jvm_path = hadoop_path(spark, path)
    _, temp_path = hadoop_path(
        spark, f"{jvm_path.getParent().toString()}/.{uuid.uuid4().hex}.draft"
    )
    write_file(spark, temp_path.toString(), content)
    if not file_system.rename(temp_path, jvm_path):
        # HDFS only replaces an existing file when the OVERWRITE option is set.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        ).rename(temp_path, jvm_path, options)


def register_source(spark: SparkSession, source: type[DataSource]) -> str:
    """Register one of this package's data sources with the session and return its ``format`` name."""
    ship_package(spark)
    if source not in (registered := _registered_sources.setdefault(spark, set())):
        spark.dataSource.register(source)
        registered.add(source)
    return source.name()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, unless it was submitted as an archive."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_package_lock:
        if package_dir.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            archive_path = f"{scratch_folder(spark, 'package')}/{_ARCHIVE_NAME}"
            write_file(spark, archive_path, _zip_package(package_dir))
            sc.addPyFile(archive_path)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
