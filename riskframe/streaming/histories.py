"""Incrementally update history features from streaming input.

Spark runs a partial aggregation in each task before updating state, so a skewed applicant or
credit key contributes only one row per task. State is one fixed-size row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskframe.features import previous
from riskframe.features.payment_refresh import PaymentFeatureStore
from riskframe.operators.columns import aggregate
from riskframe.operators.encoding import category_equals_expr
from riskframe.operators.rollups import (
    count_links,
    weighted_mean_expr,
    share_expr,
    build_aggs,
)
from riskframe.sources.keyed_table import KeyedTable, get_or_create_table
from riskframe.sources.schemas import APPLICANT_KEY, CREDIT_KEY
from riskframe.streaming.runtime import StreamJob, upsert_into_table
from riskframe.workspace import checkpoint

# Per-credit aggregations. Status C means closed, and 1 to 5 are increasing levels of arrears.
_CREDIT_AGGS = build_aggs({"months_balance": ("size", "max")}) | {
    "closed_share": share_expr("status = 'C'"),
    "arrears_share": share_expr("status IN ('1', '2', '3', '4', '5')"),
}


def maintain_payment_block(stream: DataFrame, folder: str) -> StreamJob:
    """Maintain repayment features that match a batch computation over all payments received so far.

    Streaming aggregations do not support distinct counts, and streaming deduplication would shuffle all rows of
    a skewed applicant to one task. Each micro-batch is instead merged into the feature store, which holds the state.
    """
    store = PaymentFeatureStore(stream.sparkSession, f"{folder}/table")
    return StreamJob(
        stream.writeStream.foreachBatch(store.apply),
        folder,
        lambda: store.read().drop("last_batch"),
    )


def maintain_decisions(stream: DataFrame, folder: str) -> StreamJob:
    """Maintain approved and refused credit statistics per applicant."""
    aggs = {
        "n_applications": "count(1)",
        "days_decision_max": "max(days_decision)",
        "approved_share": share_expr(
            category_equals_expr(previous.STATUS_COL, previous.APPROVED)
        ),
        "refused_share": share_expr(
            category_equals_expr(previous.STATUS_COL, previous.REFUSED)
        ),
    }
    return upsert_into_table(
        aggregate(stream, [APPLICANT_KEY], aggs | previous.DECISION_STATISTICS),
        APPLICANT_KEY,
        folder,
    )


def maintain_balance_rollup(
    stream: DataFrame, credits_df: DataFrame, folder: str
) -> StreamJob:
    """Maintain each applicant's unweighted means of per-credit monthly balance statistics.

    Spark's state store holds the per-credit aggregates. Each micro-batch upserts the changed credits by
    applicant, then recomputes the rollup for only the affected applicants. The credit-to-applicant mapping
    is stored before the stream first starts, so no micro-batch scans ``credits_df``.
    """
    link_table = get_or_create_table(
        count_links(credits_df, APPLICANT_KEY, CREDIT_KEY),
        f"{folder}/links",
        [CREDIT_KEY, APPLICANT_KEY],
    )
    applicant_aggs = {"n_credits": "sum(n_links)"} | {
        f"{name}_mean": weighted_mean_expr(name) for name in _CREDIT_AGGS
    }
    per_credit_df = aggregate(stream, [CREDIT_KEY], _CREDIT_AGGS)

    spark = stream.sparkSession
    credit_table = KeyedTable(
        spark,
        f"{folder}/credits",
        [APPLICANT_KEY, CREDIT_KEY],
        per_credit_df.join(link_table.read(), CREDIT_KEY).schema,
    )
    rollup_table = KeyedTable(
        spark,
        f"{folder}/table",
        [APPLICANT_KEY],
        aggregate(credit_table.read(), [APPLICANT_KEY], applicant_aggs).schema,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = checkpoint(batch_df)
        credit_table.upsert(
            changed_df.join(link_table.read(changed_df), CREDIT_KEY), batch_id
        )
        rollup_table.upsert(
            aggregate(
                credit_table.read(credit_table.changed_by(batch_id)),
                [APPLICANT_KEY],
                applicant_aggs,
            ),
            batch_id,
        )

    return StreamJob(
        per_credit_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
        rollup_table.read,
    )
