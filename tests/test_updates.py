"""Tests for incremental updates to stored tables from new batches and deliveries."""

from riskframe.features.payment_refresh import PaymentFeatureStore, summarise_payments
from riskframe.features.payments import with_measures
from riskframe.plans.updates import merge_bureau_deliveries
from riskframe.sources.deliveries import quarantined
from riskframe.sources.schemas import APPLICANT_KEY, BUREAU_TYPES, PAYMENTS
from riskframe.sources.tables import read_table
from riskframe.statements import render_statement
from tests.support import assert_same_rows, get_file_mtimes, rows, run_sql


def test_refresh_is_crash_safe_idempotent_and_updates_only_affected_applicants(
    spark, rough_dir, tmp_path
):
    history_df = read_table(spark, rough_dir, PAYMENTS)
    recent_df = history_df.filter("days_instalment >= -200")
    store = PaymentFeatureStore(spark, str(tmp_path))
    store.apply(
        history_df.filter("days_instalment < -200 OR days_instalment IS NULL"), 0
    )
    store.apply(recent_df, 1)

    # Simulate a crash between the two table commits.
    next(tmp_path.glob("moments/version-1.*/_SUCCESS")).unlink()
    store.apply(recent_df, 1)
    mtimes_before = get_file_mtimes(tmp_path)
    store.apply(recent_df, 1)
    assert get_file_mtimes(tmp_path) == mtimes_before

    expected = run_sql(render_statement("installment_features"), rough_dir)
    assert_same_rows(store.read().select(*expected.column_names), expected)
    assert rows(store.moments.changed_by(1).select(APPLICANT_KEY)) == rows(
        recent_df.select(APPLICANT_KEY).distinct()
    )


def test_summarise_payments_spreads_applicants_and_skewed_key_across_partitions(
    spark, monkeypatch
):
    session, partitions = spark.newSession(), []
    session.conf.set("spark.sql.shuffle.partitions", 12)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200b")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numeric_cols = (
        "num_instalment_version",
        "days_instalment",
        "days_entry_payment",
        "amt_instalment",
        "amt_payment",
    )
    payments_df = session.range(0, 12_000, numPartitions=12).selectExpr(
        f"if(id % 3 = 0, -1, id % 500) AS {APPLICANT_KEY}",
        *(f"double(id % 7) AS {name}" for name in numeric_cols),
    )

    def with_measures_spy(partitioned_df):
        partitions.extend(partitioned_df.select(APPLICANT_KEY).rdd.glom().collect())
        return with_measures(partitioned_df)

    monkeypatch.setattr(
        "riskframe.features.payment_refresh.with_measures", with_measures_spy
    )
    counts = (
        summarise_payments(payments_df)
        .filter("per_applicant")
        .select(APPLICANT_KEY, "instal_count")
        .collect()
    )
    assert dict(counts) == {-1: 4_000} | dict.fromkeys(range(500), 16)
    assert (
        max(map(len, partitions)) <= 2_000
        and max(len(set(partition)) for partition in partitions) < 100
    )


def test_merge_bureau_deliveries_is_idempotent(spark, rough_dir, tmp_path):
    first_result = merge_bureau_deliveries(spark, rough_dir, str(tmp_path)).toArrow()
    mtimes_before = get_file_mtimes(tmp_path / "credits")
    assert_same_rows(
        merge_bureau_deliveries(spark, rough_dir, str(tmp_path)), first_result
    )
    assert get_file_mtimes(tmp_path / "credits") == mtimes_before

    assert set(BUREAU_TYPES) <= set(
        spark.read.parquet(str(next(tmp_path.glob("credits/version-1.*")))).columns
    )
    quarantined_df = quarantined(
        spark.read.parquet(str(next(tmp_path.glob("deliveries-*/lines.parquet"))))
    )
    assert quarantined_df.filter("file_name = 'odd.csv'").count() == 10
