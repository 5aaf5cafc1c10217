"""Incrementally update stored payment features from new batches, without rereading earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from riskframe.features.payments import (
    PAYMENT_COUNT_COL,
    PAYMENT_AGG_SPEC,
    PREFIX,
    VERSION_COL,
    VERSION_COUNT,
    with_measures,
)
from riskframe.operators.columns import aggregate, project
from riskframe.operators.joins import join_feature_blocks
from riskframe.operators.moments import (
    build_moment_merge_aggs,
    build_moment_aggs,
    build_stats_from_moments,
)
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.schemas import APPLICANT_KEY
from riskframe.workspace import checkpoint, run_concurrently

_MOMENTS = build_moment_aggs(PAYMENT_AGG_SPEC)
_COUNTER_TYPES = {"last_batch": "INT", PAYMENT_COUNT_COL: "BIGINT"}


def summarise_payments(payments: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the feature store's partial aggregates in one scan, separately for each ``group_cols`` group.

    Rows where ``per_applicant`` is true contain an applicant's moments. The others list the schedule versions.

    Each task keeps aggregation state in memory for every applicant it reads, and any partition of a date-ordered
    table contains most applicants. Payments are therefore repartitioned by applicant first. The rebalance hint
    lets Spark split skewed partitions.
    """
    applicant_keys = [*group_cols, APPLICANT_KEY]
    aggregates = {
        "per_applicant": f"grouping({VERSION_COL}) = 1",
        PAYMENT_COUNT_COL: "count(1)",
    } | _MOMENTS
    rebalanced = payments.hint("rebalance", APPLICANT_KEY)
    grouped = with_measures(rebalanced).groupingSets(
        [applicant_keys, [*applicant_keys, VERSION_COL]], *applicant_keys, VERSION_COL
    )
    return grouped.agg(*(expr(sql).alias(name) for name, sql in aggregates.items()))


class PaymentFeatureStore:
    """Payment feature state, stored as two tables in ``store_dir``.

    ``moments`` contains each applicant's moments. ``schedules`` has one row per applicant and schedule version,
    which keeps the distinct count exact without storing a set per applicant.
    """

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        column_types = (
            {APPLICANT_KEY: "BIGINT"}
            | _COUNTER_TYPES
            | dict.fromkeys(_MOMENTS, "DOUBLE")
        )
        moments_schema = StructType.fromDDL(
            ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())
        )
        schedules_schema = StructType.fromDDL(
            f"{APPLICANT_KEY} BIGINT, {VERSION_COL} DOUBLE"
        )
        self.moments = KeyedTable(
            spark, f"{store_dir}/moments", [APPLICANT_KEY], moments_schema
        )
        self.schedules = KeyedTable(
            spark, f"{store_dir}/schedules", schedules_schema.names, schedules_schema
        )

    def apply(self, payments: DataFrame, batch_id: int) -> None:
        """Merge a batch of payments, updating existing applicants and inserting new ones.

        Batches must arrive in increasing ID order. Writes are idempotent per table, so replaying a batch is a
        no-op, and a retry after a crash updates only the tables that have not committed it.
        """
        if (
            batch_id not in self.moments.versions()
            or batch_id not in self.schedules.versions()
        ):
            self.apply_summary(checkpoint(summarise_payments(payments)), batch_id)

    def apply_summary(self, summary: DataFrame, batch_id: int) -> None:
        """Merge a batch already aggregated by ``summarise_payments``, with the same semantics as ``apply``."""
        schedule_versions = (
            summary.filter("NOT per_applicant")
            .select(APPLICANT_KEY, VERSION_COL)
            .dropna()
        )
        run_concurrently(
            summary.sparkSession,
            lambda: self._add_moments(summary.filter("per_applicant"), batch_id),
            lambda: self.schedules.upsert(schedule_versions, batch_id),
        )

    def read(self) -> DataFrame:
        """Return features matching a full recompute over all applied rows, plus each applicant's ``last_batch``."""
        version_counts = aggregate(
            self.schedules.read(), [APPLICANT_KEY], {VERSION_COUNT: "count(1)"}
        )
        columns = {
            APPLICANT_KEY: APPLICANT_KEY,
            "last_batch": "last_batch",
            VERSION_COUNT: f"coalesce({VERSION_COUNT}, 0)",
        }
        columns |= build_stats_from_moments(PAYMENT_AGG_SPEC, PREFIX) | {
            PAYMENT_COUNT_COL: PAYMENT_COUNT_COL
        }
        return project(
            join_feature_blocks(self.moments.read(), [version_counts], APPLICANT_KEY),
            columns,
        )

    def _add_moments(self, summary: DataFrame, batch_id: int) -> None:
        applied_batches = self.moments.versions()
        if batch_id in applied_batches:
            return
        moments = summary.selectExpr(
            APPLICANT_KEY, f"{batch_id} AS last_batch", PAYMENT_COUNT_COL, *_MOMENTS
        )
        if applied_batches:
            combined = self.moments.read(moments).unionByName(moments)
            counter_aggs = {
                "last_batch": "max(last_batch)",
                PAYMENT_COUNT_COL: f"sum({PAYMENT_COUNT_COL})",
            }
            moments = aggregate(
                combined,
                [APPLICANT_KEY],
                counter_aggs | build_moment_merge_aggs(PAYMENT_AGG_SPEC),
            )
        self.moments.upsert(moments, batch_id)
