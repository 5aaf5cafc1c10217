"""Streaming feature generation for new applications and model monitoring on loan outcomes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from riskframe.features.applications import build_application_features
from riskframe.features.matrix import (
    FeatureEncoding,
    fit_encoding,
    build_history_features,
)
from riskframe.models.in_service import score_labelled
from riskframe.models.nodes import ModelSet
from riskframe.operators.columns import aggregate
from riskframe.operators.joins import join_feature_blocks
from riskframe.operators.ordering import small_running_totals
from riskframe.operators.reshape import create_small_df
from riskframe.sources.folders import (
    exists,
    list_completed_attempts,
    read_json,
    write_attempt,
    write_json,
)
from riskframe.sources.keyed_table import KeyedTable, get_or_create_table
from riskframe.sources.schemas import APPLICANT_KEY, APPLICATION, LABEL
from riskframe.sources.tables import Sources
from riskframe.streaming.runtime import StreamJob, commit_batch
from riskframe.workspace import map_concurrently

SCORE_BANDS = 100


def maintain_feature_rows(
    stream: DataFrame, train_df: DataFrame, histories: Sources, folder: str
) -> StreamJob:
    """Append a full feature row per incoming application, with ``n_unseen`` counting its unseen categories.

    The encoding is fitted on ``train_df`` and the histories are aggregated once, before the stream first starts.
    History features are stored by applicant key, so each micro-batch reads only the buckets for its applicants.
    """
    spark = stream.sparkSession
    encoding = _load_or_fit_encoding(train_df, histories, f"{folder}/encoding.json")
    history_features = build_history_features(histories, encoding)
    feature_tables = map_concurrently(
        spark,
        lambda name: get_or_create_table(
            history_features[name], f"{folder}/{name}", [APPLICANT_KEY]
        ),
        history_features,
    )

    vocabulary = encoding.vocabularies[APPLICATION]
    table_path = f"{folder}/table"

    def build_feature_rows(
        applications_df: DataFrame, history_blocks: Iterable[DataFrame]
    ) -> DataFrame:
        extra_columns = {"n_unseen": vocabulary.unseen_count()}
        return join_feature_blocks(
            build_application_features(
                applications_df, vocabulary, encoding.deviation_mean, extra_columns
            ),
            history_blocks,
            APPLICANT_KEY,
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id not in list_completed_attempts(spark, table_path, "batch"):
            batch_history = map_concurrently(
                spark, lambda name: feature_tables[name].read(batch_df), feature_tables
            )
            write_attempt(
                build_feature_rows(batch_df, batch_history.values()),
                table_path,
                "batch",
                batch_id,
            )

    def read_result() -> DataFrame:
        batch_paths = list_completed_attempts(spark, table_path, "batch").values()
        return (
            spark.read.parquet(*batch_paths)
            if batch_paths
            else build_feature_rows(train_df.limit(0), history_features.values())
        )

    return StreamJob(stream.writeStream.foreachBatch(append_batch), folder, read_result)


def maintain_band_report(
    outcomes_df: DataFrame, models: ModelSet, folder: str
) -> StreamJob:
    """Maintain predicted and actual default rates per 1% score band, with precision and recall at each threshold."""
    banded_df = score_labelled(outcomes_df, models).selectExpr(
        LABEL, "score", f"CAST(score * {SCORE_BANDS} AS INT) AS band"
    )
    aggs = {
        "n_rows": "count(1)",
        "n_positive": f"count_if({LABEL} = 1)",
        "mean_score": "avg(score)",
    }
    band_stats_df = aggregate(banded_df, ["band"], aggs)

    spark = outcomes_df.sparkSession
    report_table = KeyedTable(
        spark,
        f"{folder}/table",
        ["band"],
        _build_band_report(create_small_df(spark, [], band_stats_df.schema)).schema,
    )
    writer = band_stats_df.writeStream.outputMode("complete")
    return StreamJob(
        writer.foreachBatch(
            lambda batch_df, batch_id: commit_batch(
                report_table, _build_band_report(batch_df), batch_id
            )
        ),
        folder,
        report_table.read,
    )


def _build_band_report(band_stats_df: DataFrame) -> DataFrame:
    return small_running_totals(
        band_stats_df, [desc("band")], ["n_rows", "n_positive"]
    ).selectExpr(
        *band_stats_df.columns,
        "n_positive / n_rows AS default_rate",
        "n_positive_so_far / n_rows_so_far AS precision",
        "try_divide(n_positive_so_far, n_positive_total) AS recall",
    )


def _load_or_fit_encoding(
    train_df: DataFrame, histories: Sources, path: str
) -> FeatureEncoding:
    spark = train_df.sparkSession
    if not exists(spark, path):
        write_json(spark, path, fit_encoding(train_df, histories).to_document())
    return FeatureEncoding.from_document(read_json(spark, path))
