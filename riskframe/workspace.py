"""Shared storage for intermediate results, and concurrent execution of independent steps."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import RiskframeError
from riskframe.sources.folders import scratch_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_STEPS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and use it as Spark's checkpoint directory if none is set.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only a local session may omit the setting,
    in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if folder is None:
            if not sc.master.startswith("local"):
                raise RiskframeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            folder = tempfile.mkdtemp(prefix="riskframe-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent``."""
    return f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this run under the shared folder."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else new_folder_path(get_shared_folder(spark), job_name)
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so downstream steps tolerate executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_table(df: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize ``df`` as compressed Parquet, deleted on exit. An alternative to ``checkpoint`` for large tables."""
    spark = df.sparkSession
    with scratch_folder(spark, get_shared_folder(spark)) as folder:
        df.write.parquet(folder, partitionBy=list(partition_by), compression="zstd")
        yield spark.read.schema(df.schema).parquet(folder)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to each item in a thread pool so the resulting Spark jobs run concurrently.

    Threads inherit the caller's job group and tags. All calls finish before the first exception
    is re-raised, so one failure does not interrupt the other calls' work.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in input order."""
    return list(
        map_concurrently(
            spark, lambda index: steps[index](), range(len(steps))
        ).values()
    )
