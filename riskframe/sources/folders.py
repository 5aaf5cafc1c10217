"""Crash-safe writes to shared storage. This module only deletes scratch files that it created.

There are two write patterns. ``write_atomically`` writes to a temporary sibling path and renames it to the
requested path. ``write_attempt`` is for steps that may be retried after a restart: each attempt gets its own
folder, and readers use the completed one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import MissingInputError, OutputExistsError, RiskframeError

_TOKEN_DIGITS = 12


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_exists(
    spark: SparkSession, path: str, description: str, hint: str = ""
) -> None:
    """Raise ``MissingInputError`` if the input path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"No {description} at {path}. {hint}".strip())


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``OutputExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise OutputExistsError(
            f"{path} already exists. Choose another path, or move it away first."
        )


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def write_atomically(
    spark: SparkSession, path: str, write: Callable[[str], None], replace: bool = False
) -> None:
    """Call ``write`` on a temporary sibling path, then rename it so ``path`` never holds partial output.

    With ``replace``, existing output at ``path`` is archived, but only after the new output is written.
    """
    if not replace:
        require_path_absent(spark, path)
    temp_path = f"{path.rstrip('/')}.partial-{_generate_token()}"
    write(temp_path)
    if replace:
        archive_path(spark, path)
    _rename(spark, temp_path, path)


def archive_path(spark: SparkSession, path: str) -> None:
    """Rename ``path``, if it exists, to ``_replaced-<time>-<name>`` in the same parent folder."""
    if exists(spark, path):
        parent, separator, name = path.rstrip("/").rpartition("/")
        _rename(
            spark,
            path,
            f"{parent}{separator}_replaced-{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{name}",
        )


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet atomically and return a DataFrame that reads the written files."""
    write_atomically(df.sparkSession, path, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parquet_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Like ``write_parquet``, but reuse an existing table, such as one written before a restart."""
    spark = df.sparkSession
    return spark.read.parquet(path) if exists(spark, path) else write_parquet(df, path)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically write a small JSON document, such as fitted state or settings."""

    def write(temp_path: str) -> None:
        fs, hadoop_path = _get_fs_and_path(spark, temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()

    write_atomically(spark, path, write)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by ``write_json``."""
    require_path_exists(spark, path, "saved document")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_attempt(df: DataFrame, folder: str, step: str, step_number: int) -> None:
    """Write the output of a numbered step as Parquet to a folder unique to this attempt."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(new_attempt_path(folder, step, step_number))


def new_attempt_path(folder: str, step: str, step_number: int) -> str:
    """Return a unique path for one attempt of a numbered step. Callers may append dot-separated suffixes."""
    return f"{folder}/{step}-{step_number}.{_generate_token()}"


def list_completed_attempts(
    spark: SparkSession, folder: str, step: str
) -> dict[int, str]:
    """Map each step number to a completed attempt's folder. Attempts without a ``_SUCCESS`` marker are ignored."""
    fs, pattern = _get_fs_and_path(
        spark, f"{folder}/{step}-[0-9]*.{'[0-9a-f]' * _TOKEN_DIGITS}*/_SUCCESS"
    )
    names = sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or ()
    )
    return {
        int(name.removeprefix(f"{step}-").split(".")[0]): f"{folder}/{name}"
        for name in names
    }


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary path under ``parent`` and delete it recursively on exit."""
    path = f"{parent}/scratch-{_generate_token()}"
    require_path_absent(spark, path)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def _generate_token() -> str:
    return uuid.uuid4().hex[:_TOKEN_DIGITS]


def _rename(spark: SparkSession, source: str, target: str) -> None:
    require_path_absent(spark, target)
    fs, hadoop_path = _get_fs_and_path(spark, target)
    if not fs.rename(_get_fs_and_path(spark, source)[1], hadoop_path):
        raise RiskframeError(f"Could not rename {source} to {target}.")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects, which PySpark does not wrap."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
