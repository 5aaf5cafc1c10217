"""Compare each deterministic job's output with its DuckDB reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from riskframe.plans import (
    audits,
    blocks,
    matrices,
    preparation,
    saved_models,
    signals,
    updates,
)
from riskframe.sources.schemas import RAW_BUREAU_CSV, HISTORY_TABLES, LABEL, TEST, TRAIN
from riskframe.statements import has_statement, render_statement
from riskframe.streaming import jobs as streams
from tests.support import (
    assert_same_rows,
    load_tables,
    run_sql,
    save_tables,
    replace_column,
)

JOBS = {
    name: job
    for module in (
        audits,
        blocks,
        matrices,
        preparation,
        saved_models,
        signals,
        updates,
        streams,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and has_statement(name)
}

EMPTY_INPUT_SENSITIVE_JOBS = (
    "application_feature_roc_auc",
    "best_iteration",
    "bureau_features",
    "cv_report",
    "default_rate_by_category",
    "external_score_metrics",
    "external_score_pr_curves",
    "history_coverage",
    "merge_bureau_deliveries",
    "out_of_fold_pr_curve",
    "recall_operating_points",
    "score_decile_lift",
    "score_new_applications",
    "source_link_audit",
    "stream_balance_rollup",
    "stream_bureau_csv_ingest",
    "stream_score_applications",
    "train_test_comparison",
)


@pytest.fixture(scope="module")
def bare_dir(small_dir, tmp_path_factory):
    """Write a dataset with empty history, delivery and test tables, all-zero labels and an all-null ext_source_1."""
    tables = load_tables(small_dir)
    tables |= {
        name: tables[name].slice(0, 0)
        for name in (TEST, RAW_BUREAU_CSV, *HISTORY_TABLES)
    }
    single_class_train = replace_column(tables[TRAIN], LABEL, [0] * len(tables[TRAIN]))
    tables[TRAIN] = replace_column(
        single_class_train, "ext_source_1", pa.nulls(len(single_class_train))
    )
    return save_tables(tables, tmp_path_factory.mktemp("bare"))


@pytest.fixture(scope="module")
def results(request, spark, rough_dir, bare_dir):
    """Yield futures for the selected tests' jobs, run concurrently because query planning dominates their runtime."""

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (
            item.callspec.params["name"],
            rough_dir if "odd_rows" in item.name else bare_dir,
        )
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql_on_odd_rows(results, rough_dir, name):
    assert_same_rows(
        results[name, rough_dir].result(), run_sql(render_statement(name), rough_dir)
    )


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_JOBS)
def test_job_matches_reference_sql_on_empty_tables_and_single_class(
    results, bare_dir, name
):
    assert_same_rows(
        results[name, bare_dir].result(), run_sql(render_statement(name), bare_dir)
    )
