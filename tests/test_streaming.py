"""Tests for streaming jobs across micro-batches, restarts and batch replay after a crash."""

import random

import pyarrow.parquet as pq
import pytest

from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.schemas import (
    BALANCES,
    RAW_BUREAU_CSV,
    PAYMENTS,
    PREVIOUS,
    TEST,
    TRAIN,
)
from riskframe.statements import render_statement
from riskframe.streaming import jobs
from riskframe.streaming.histories import maintain_decisions, maintain_payment_block
from riskframe.streaming.runtime import stream_table
from tests.support import (
    assert_same_rows,
    load_tables,
    measure_row_io,
    run_sql,
    save_tables,
)

STREAMED_TABLE = {
    "stream_bureau_csv_ingest": RAW_BUREAU_CSV,
    "stream_installment_features": PAYMENTS,
    "stream_balance_rollup": BALANCES,
    "stream_previous_decisions": PREVIOUS,
    "stream_application_features": TEST,
    "stream_score_applications": TEST,
    "stream_model_monitor": TRAIN,
}


class StreamSimulator:
    """Simulate a file stream by writing one table to a data directory in randomly ordered chunks."""

    def __init__(self, source_dir, table_name, target_dir, pieces):
        tables = load_tables(source_dir)
        table = tables.pop(table_name)
        shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
        self.waiting = [
            table.take(shuffled_indices[start::pieces]) for start in range(pieces)
        ]
        self.data_dir = save_tables(tables, target_dir)
        self.inbox = target_dir / f"{table_name}.parquet"
        self.inbox.mkdir()

    def deliver(self):
        chunk = self.waiting.pop()
        pq.write_table(chunk, self.inbox / "_arriving")
        (self.inbox / "_arriving").rename(
            self.inbox / f"piece-{len(self.waiting)}.parquet"
        )
        return chunk


@pytest.mark.parametrize("name", STREAMED_TABLE)
def test_stream_restart_does_not_drop_or_duplicate_rows(
    spark, rough_dir, tmp_path, name
):
    source = StreamSimulator(
        rough_dir, STREAMED_TABLE[name], tmp_path / "data", pieces=2
    )
    job = getattr(jobs, name)
    source.deliver()
    job(spark, source.data_dir, str(tmp_path / "out"))

    # Simulate a crash after the first batch is written but before Spark commits it to the checkpoint.
    for commit_file in (tmp_path / "out" / "progress" / "commits").iterdir():
        commit_file.unlink()
    source.deliver()
    assert_same_rows(
        job(spark, source.data_dir, str(tmp_path / "out")),
        run_sql(render_statement(name), rough_dir),
    )


def test_each_batch_upserts_only_changed_applicants(spark, rough_dir, tmp_path):
    source = StreamSimulator(rough_dir, PREVIOUS, tmp_path / "data", pieces=40)
    delivered_ids = [set(source.deliver()["sk_id_curr"].to_pylist()) for _ in range(3)]
    stream_df = stream_table(spark, source.data_dir, PREVIOUS, files_per_batch=1)
    result_df = maintain_decisions(stream_df, str(tmp_path / "out")).catch_up()
    table = KeyedTable(
        spark, str(tmp_path / "out" / "table"), ["sk_id_curr"], result_df.schema
    )
    upserted_ids = [
        {row.sk_id_curr for row in table.changed_by(version).collect()}
        for version in table.versions()
    ]
    assert sorted(map(sorted, upserted_ids)) == sorted(map(sorted, delivered_ids))


def test_running_stream_processes_new_files(spark, rough_dir, tmp_path):
    source = StreamSimulator(rough_dir, PAYMENTS, tmp_path / "data", pieces=2)
    first_chunk = source.deliver()
    job = maintain_payment_block(
        stream_table(spark, source.data_dir, PAYMENTS), str(tmp_path / "out")
    )
    query = job.start(processingTime="1 second")
    try:
        query.processAllAvailable()
        assert job.result().selectExpr("sum(instal_count)").first()[0] == len(
            first_chunk
        )
        source.deliver()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.result(), run_sql(render_statement("installment_features"), rough_dir)
    )


@pytest.mark.parametrize("name", list(STREAMED_TABLE)[1:5])
def test_single_row_batch_avoids_full_scan_and_rewrite(
    spark, large_dir, tmp_path, name
):
    source = StreamSimulator(
        large_dir, STREAMED_TABLE[name], tmp_path / "data", pieces=1
    )
    job = getattr(jobs, name)
    (full_table,) = source.waiting
    source.waiting = [full_table[:1], full_table[1:]]

    def process_next_chunk():
        source.deliver()
        job(spark, source.data_dir, str(tmp_path / "out"))

    _, initial_rows_written = measure_row_io(spark, process_next_chunk)
    rows_read, rows_written = measure_row_io(spark, process_next_chunk)
    assert 0 < rows_read < initial_rows_written / 15 and 0 < rows_written <= 2
