"""Utilities for checkpointing, caching, task sizing, code distribution and concurrent Spark jobs."""

import gc
import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import CancelledError, ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any, TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tablelearn.session import DEFAULT_SPARK_CONF

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"

_TASKS_PER_CORE = 4
# An autoscaling cluster may still be small when a job is planned.
_MIN_TASKS = 1_000

_BROADCAST_BLOCK_SIZE_CONF = "spark.broadcast.blockSize"
_SMALL_BLOCK_SIZE = "128k"

_PACKAGE_DIR = Path(__file__).resolve().parent
_contexts_with_library: weakref.WeakSet = weakref.WeakSet()
_ship_library_lock = threading.Lock()
_small_block_ref_counts: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()
_block_size_lock = threading.Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    If none is configured, local mode falls back to a temporary directory. On a cluster this raises ``ValueError``,
    because a node-local directory is not visible to other nodes and is lost if its node fails.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if path is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="tablelearn-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``. PySpark has no file API of its own."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per Spark context.

    This is a no-op if the library was loaded from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _ship_library_lock:
        if sc in _contexts_with_library or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{get_shared_dir(spark)}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
        write_file(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _contexts_with_library.add(sc)


@cache
def settle_worker() -> None:
    """Exclude a Python worker's imports from garbage collection. Call from tasks when running many short jobs.

    Spark runs GC after every task, and traversing pandas and PySpark objects takes longer than a short task.
    """
    gc.freeze()


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. An already cached DataFrame is not unpersisted."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def coalesce_scan(df: DataFrame) -> DataFrame:
    """Coalesce a large scan to a few partitions per core, without a shuffle.

    Use this for stages with per-task output, such as sketches that a single reducer has to
    merge, or small files.
    """
    return df.coalesce(
        max(
            _MIN_TASKS,
            _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism,
        )
    )


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Set the codegen method size limit, if unset, so that Spark splits stages too large to JIT-compile.

    A stage that validates dozens of columns generates one huge method, which would be interpreted for every row.
    """
    if spark.conf.get(HUGE_METHOD_LIMIT_CONF, None) is None:
        spark.conf.set(
            HUGE_METHOD_LIMIT_CONF, DEFAULT_SPARK_CONF[HUGE_METHOD_LIMIT_CONF]
        )


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the broadcast block size for many short jobs, unless the caller configured a size.

    Spark allocates a full block (4 MB by default) for each stage it broadcasts. Uses of this context may overlap.
    """
    sc = spark.sparkContext
    conf = sc._jsc.sc().conf()
    with _block_size_lock:
        should_override = sc in _small_block_ref_counts or not conf.contains(
            _BROADCAST_BLOCK_SIZE_CONF
        )
        if should_override:
            conf.set(_BROADCAST_BLOCK_SIZE_CONF, _SMALL_BLOCK_SIZE)
            _small_block_ref_counts[sc] = _small_block_ref_counts.get(sc, 0) + 1
    try:
        yield
    finally:
        if should_override:
            with _block_size_lock:
                _small_block_ref_counts[sc] -= 1
                if not _small_block_ref_counts[sc]:
                    del _small_block_ref_counts[sc]
                    conf.remove(_BROADCAST_BLOCK_SIZE_CONF)


class ConcurrencyLimiter:
    """A concurrency limit that can be shared across thread pools. Each ``with`` block holds one slot."""

    def __init__(self, at_once: int) -> None:
        self._free = threading.Semaphore(at_once)
        self._is_closed = False

    def close(self) -> None:
        """Cancel any work that has not yet acquired a slot."""
        self._is_closed = True

    def __enter__(self) -> None:
        self._free.acquire()
        if self._is_closed:
            self._free.release()
            raise CancelledError

    def __exit__(self, *_: object) -> None:
        self._free.release()


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
    on_failure: Callable[[], None] = lambda: None,
) -> list[Result]:
    """Apply ``func`` to each item on up to ``at_once`` threads and return the results in input order.

    An iterative fit leaves executors idle between iterations, so concurrent fits improve utilisation. Spark jobs
    inherit the caller's job group and scheduler pool. A failure or interrupt calls ``on_failure``, cancels
    pending items and then waits for the running ones.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            for future in as_completed(futures):
                future.result()
        except BaseException:
            on_failure()
            raise
        finally:
            pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]
