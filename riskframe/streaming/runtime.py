"""Streaming sources and sinks with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskframe.operators.cleaning import nan_to_null
from riskframe.sources.folders import require_path_exists
from riskframe.sources.keyed_table import KeyedTable

FILES_PER_BATCH = 1_000


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its output.

    The checkpoint is stored under ``folder``. Restarting a job with the same folder resumes from that checkpoint.
    """

    writer: DataStreamWriter
    folder: str
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background, passing options such as ``processingTime`` to Spark's ``trigger``."""
        writer = self.writer.option("checkpointLocation", f"{self.folder}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read ``<name>.parquet`` as a file stream and convert NaN values to NULL."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    require_path_exists(spark, path, "table")
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a folder or a glob. Using a glob also supports single-file tables.
    return nan_to_null(reader.parquet(f"{data_dir.rstrip('/')}/{{{name}}}.parquet"))


def append_to_table(
    stream: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append a stream to a Parquet table using Spark's exactly-once file sink."""
    path = f"{folder}/table"
    writer = stream.writeStream.format("parquet").option("path", path)
    return StreamJob(
        writer.partitionBy(*partition_by) if partition_by else writer,
        folder,
        lambda: stream.sparkSession.read.schema(stream.schema).parquet(path),
    )


def upsert_into_table(stream: DataFrame, key: str, folder: str) -> StreamJob:
    """Upsert a streaming aggregation into a keyed table, writing only the keys changed by each micro-batch."""
    table = KeyedTable(stream.sparkSession, f"{folder}/table", [key], stream.schema)
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: commit_batch(table, batch_df, batch_id)
    )
    return StreamJob(writer, folder, table.read)


def commit_batch(table: KeyedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch idempotently. A replayed batch is still fully consumed, as Spark's state store requires."""
    if batch_id in table.versions():
        batch_df.write.format("noop").mode("append").save()
    else:
        table.upsert(batch_df, batch_id)
