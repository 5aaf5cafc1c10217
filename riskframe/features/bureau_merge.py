"""Incrementally upsert corrections and new credits into a stored copy of the bureau table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number

from riskframe.sources.keyed_table import KeyedTable, get_or_create_table
from riskframe.sources.schemas import BUREAU_TYPES, CREDIT_KEY
from riskframe.workspace import checkpoint

# NULL sorts lowest, so dated records take precedence over undated ones. On equal dates, an incoming record
# takes precedence over an original row, whose line_id is NULL.
_RECENCY = "struct(days_credit_update, line_id)"


def open_credit_table(bureau: DataFrame, table_dir: str) -> KeyedTable:
    """Open the table in ``table_dir``, or create it from ``bureau`` deduplicated by credit key.

    In addition to the bureau columns, it stores the ``line_id`` of the last applied record and the last
    ``action`` on the credit: kept, updated or inserted.
    """
    initial_records = bureau.dropDuplicates([CREDIT_KEY]).selectExpr(
        *BUREAU_TYPES, "CAST(NULL AS BIGINT) AS line_id", "'kept' AS action"
    )
    return get_or_create_table(initial_records, table_dir, [CREDIT_KEY])


def upsert_credit_records(table: KeyedTable, records: DataFrame) -> None:
    """Upsert each credit's latest record if it is new or newer than the stored one. Skip the write if none qualify.

    Spark also applies the rank filter before the shuffle, so a heavily duplicated credit key shuffles only one
    row per task.
    """
    rank = row_number().over(
        Window.partitionBy(CREDIT_KEY).orderBy(expr(_RECENCY).desc())
    )
    latest_records = checkpoint(records.withColumn("_rank", rank).filter("_rank = 1"))
    stored_recency = table.read(latest_records).selectExpr(
        CREDIT_KEY, f"{_RECENCY} AS _stored"
    )
    newer_records = latest_records.join(stored_recency, CREDIT_KEY, "left").filter(
        f"_stored IS NULL OR {_RECENCY} > _stored"
    )
    action_expr = "if(_stored IS NULL, 'inserted', 'updated') AS action"
    changes = checkpoint(
        newer_records.selectExpr(*BUREAU_TYPES, "line_id", action_expr)
    )
    if not changes.isEmpty():
        table.upsert(changes, table.versions()[-1] + 1)
