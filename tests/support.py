"""Shared test helpers: table comparison, test data directories and brute-force reference metrics."""

from __future__ import annotations

import csv
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from riskframe.sources.schemas import RAW_BUREAU_CSV, SAVED_MODELS, SOURCE_TABLES

TABLES = (*SOURCE_TABLES, RAW_BUREAU_CSV, SAVED_MODELS)


def run_sql(sql: str, data_dir: str | Path, tables: Iterable[str] = TABLES) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats get a tolerance for summation order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_rows(actual).columns, _sort_rows(expected).columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} is missing in other rows"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def measure_row_io(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` and return its input and output record counts from Spark's stage metrics."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    # Spark quickly evicts skipped stages from the status store.
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, context.dagScheduler().nextStageId()),
    )
    stages = list(map(context.statusStore().lastStageAttempt, stage_ids))
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.outputRecords() for stage in stages
    )


def load_tables(data_dir: str | Path) -> dict[str, pa.Table]:
    """Load all tables in a data directory so tests can modify them and save a copy."""
    return {name: pq.read_table(Path(data_dir) / f"{name}.parquet") for name in TABLES}


def save_tables(tables: Mapping[str, pa.Table], data_dir: Path) -> str:
    """Write tables to a data directory as Parquet and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def replace_column(table: pa.Table, name: str, values: Iterable) -> pa.Table:
    """Replace a column's values, keeping its type."""
    field = table.schema.field(name)
    return table.set_column(
        table.schema.get_field_index(name), field, pa.array(values, field.type)
    )


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a folder."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def read_csv_folder(folder: str | Path) -> list[list[str]]:
    """Read CSV part files that each have a header, returning one header and then all records in file order."""
    parts = []
    for path in sorted(Path(folder).glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    return [parts[0][0], *(record for part in parts for record in part[1:])]


def pairwise_roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute ROC-AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    positives = scores[labels == 1, None]
    negatives = scores[labels == 0]
    if not (positives.size and negatives.size):
        return None
    return float(np.mean((positives > negatives) + 0.5 * (positives == negatives)))


def trapezoid_pr_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute PR-AUC with the trapezoidal rule, using every distinct score as a threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores, dtype=float)
    if not labels.any():
        return None
    flagged_labels = [
        labels[scores >= threshold] for threshold in np.unique(scores)[::-1]
    ]
    recall = [0.0, *(flagged.sum() / labels.sum() for flagged in flagged_labels)]
    return float(
        np.trapezoid([1.0, *(flagged.mean() for flagged in flagged_labels)], recall)
    )


def sigmoid(margin: float) -> float:
    """Convert a margin (log-odds) to a probability."""
    return 1 / (1 + math.exp(-margin))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    columns = [
        (
            pa.array(map(repr, column.to_pylist()), pa.string())
            if pa.types.is_list(column.type)
            else column
        )
        for column in table.columns
    ]
    exact_keys = [column for column in columns if not pa.types.is_floating(column.type)]
    float32_keys = [
        column.cast(pa.float32(), safe=False)
        for column in columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(position): column
            for position, column in enumerate(exact_keys + float32_keys)
        }
    )
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns, names=table.column_names).take(indices)
