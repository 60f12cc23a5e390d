"""Runtime utilities for jobs: shared scratch storage and concurrent Spark actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from funnelworks.sources.files import STRICT_READ_OPTIONS, resolve_hadoop_path

T = TypeVar("T")

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The daily run builds thousands of expressions and compiles hundreds of stages.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Directories created by materialize() inside the innermost temporary_intermediates() block.
_intermediates: ContextVar[list[str]] = ContextVar("intermediates")


def session_builder() -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The settings do not affect results."""
    return SparkSession.Builder().appName("funnelworks").config(map=_SESSION_SETTINGS)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="funnelworks-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregate to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a large or iterative result to the checkpoint directory as Parquet and read it back.

    Unlike a checkpoint, the copy is columnar and has accurate size statistics, so later steps can
    prune columns and size estimates do not compound across iterations. It is deleted when the
    enclosing :func:`temporary_intermediates` block exits, or otherwise on application exit.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "intermediate")
    _intermediates.get([]).append(path)
    rows.write.parquet(path)
    if _intermediates.get(None) is None:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).options(**STRICT_READ_OPTIONS).parquet(path)


@contextmanager
def temporary_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories created by :func:`materialize` inside the block.

    DataFrames built inside the block must be written or collected before it exits.
    """
    created_dirs: list[str] = []
    token = _intermediates.set(created_dirs)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for directory in created_dirs:
            file_system, path = resolve_hadoop_path(spark, directory)
            file_system.delete(path, True)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently; once all finish, raise the first error if any."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}


def once(job: Callable[[], T]) -> Callable[[], T]:
    """Memoize ``job`` across threads: the first caller computes the result while others block."""
    lock, cached_job = threading.Lock(), cache(job)

    def get_result() -> T:
        with lock:
            return cached_job()

    return get_result
