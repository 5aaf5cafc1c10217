"""Tests for reports on a small synthetic portfolio, with hand-calculated expected values.

Applicants 1 to 10 are labelled, and 11 and 12 form the test set. In all five fold models, the first tree outputs
a margin of 1 for applicants 1 to 4 and 11, who have a low external score, and -1 for the others. The second tree
adds 0.5 to every margin. Applicants 1, 2, 3 and 10 defaulted.
"""

import math

import pyarrow as pa
import pytest
from pytest import approx

from riskframe.models.nodes import Node
from riskframe.plans import audits, blocks, saved_models, signals
from riskframe.sources.schemas import (
    BALANCES,
    BUREAU,
    PAYMENTS,
    PREVIOUS,
    SAVED_MODELS,
    TEST,
    TRAIN,
)
from riskframe.streaming import jobs as streams
from tests.support import load_tables, rows, save_tables, sigmoid

HIGH, LOW = sigmoid(1.5), sigmoid(-0.5)


def make_application(applicant_id):
    return {
        "sk_id_curr": applicant_id,
        "target": int(applicant_id in (1, 2, 3, 10)),
        "ext_source_2": 0.2 if applicant_id in (1, 2, 3, 4, 11) else 0.8,
        "name_contract_type": "Cash" if applicant_id % 2 else "Revolving",
        "code_gender": "F" if applicant_id <= 2 else None,
        "days_employed": {1: 365243, 2: 0, 3: -30, 11: -10, 12: -20}.get(applicant_id),
    }


def make_model_nodes(fold):
    split_node = Node(fold, 1, 0, False, "ext_source_2", 0.5, False, 1, 2)
    leaf_values = {(1, 1): 1.0, (1, 2): -1.0, (2, 0): 0.5}
    leaves = [
        Node(fold, *node_key, True, leaf_value=value)
        for node_key, value in leaf_values.items()
    ]
    return [node._asdict() for node in (split_node, *leaves)]


def make_credit(bureau_id, applicant_id, credit_type=None):
    return {
        "sk_id_bureau": bureau_id,
        "sk_id_curr": applicant_id,
        "credit_type": credit_type,
    }


PORTFOLIO = {
    TRAIN: [make_application(applicant_id) for applicant_id in range(1, 11)],
    TEST: [make_application(11), make_application(12)],
    BUREAU: [
        make_credit(100, 1),
        make_credit(100, 1),
        make_credit(101, 5),
        make_credit(102, 99),
    ],
    BALANCES: [
        {"sk_id_bureau": key, "status": status}
        for key, status in ((100, "C"), (100, "0"), (555, "C"))
    ],
    PREVIOUS: [{"sk_id_prev": 200, "sk_id_curr": 11}],
    PAYMENTS: [
        {"sk_id_prev": 201, "sk_id_curr": 1, "amt_payment": amount}
        for amount in (None, math.nan, 5.0)
    ],
    SAVED_MODELS: [node for fold in range(1, 6) for node in make_model_nodes(fold)],
}


def write_test_tables(records_by_table, schema_source_dir, output_dir):
    schemas = {
        name: table.schema for name, table in load_tables(schema_source_dir).items()
    }
    tables = {
        name: pa.Table.from_pylist(records, schemas[name])
        for name, records in records_by_table.items()
    }
    return save_tables(tables, output_dir)


@pytest.fixture(scope="module")
def report(spark, small_dir, tmp_path_factory):
    data_dir = write_test_tables(
        PORTFOLIO, small_dir, tmp_path_factory.mktemp("portfolio")
    )
    return lambda job, condition="true": [
        approx(row) for row in rows(job(spark, data_dir).filter(condition))
    ]


def test_decile_lift(report):
    assert report(saved_models.score_decile_lift, "decile IN (1, 4, 5, 10)") == [
        (1, 1, 1, HIGH, 1.0, 2.5, 0.25),
        (4, 1, 0, HIGH, 0.0, 0.0, 0.75),
        (5, 1, 0, LOW, 0.0, 0.0, 0.75),
        (10, 1, 1, LOW, 1.0, 2.5, 1.0),
    ]


def test_operating_points(report):
    high_threshold_rows = [
        (target_recall, HIGH, 3, 1, 1, 5, 0.75, 0.75)
        for target_recall in range(10, 80, 10)
    ]
    low_threshold_rows = [
        (target_recall, LOW, 4, 6, 0, 0, 0.4, 1.0) for target_recall in (80, 90, 100)
    ]
    assert (
        report(saved_models.recall_operating_points)
        == high_threshold_rows + low_threshold_rows
    )


def test_scores_at_best_iteration(report):
    # The second tree does not improve folds 1 to 4. Only fold 5 keeps it, because its applicants 4 and 9 both repaid.
    assert report(saved_models.score_at_best_iteration) == [
        (11, (4 * sigmoid(1) + HIGH) / 5, sigmoid(1), HIGH),
        (12, (4 * sigmoid(-1) + LOW) / 5, sigmoid(-1), LOW),
    ]


def test_metrics_by_segment(report):
    assert report(
        saved_models.model_metrics_by_segment, "column_name != 'organization_type'"
    ) == [
        ("name_contract_type", "Cash", 5, 0.4, 0.4 * HIGH + 0.6 * LOW, 1.0, 1.0),
        (
            "name_contract_type",
            "Revolving",
            5,
            0.4,
            0.4 * HIGH + 0.6 * LOW,
            3.5 / 6,
            0.5 * 0.75 + 0.5 * 0.45,
        ),
        (
            "name_income_type",
            "nan",
            10,
            0.4,
            0.4 * HIGH + 0.6 * LOW,
            19 / 24,
            0.75 * 0.875 + 0.25 * 0.575,
        ),
    ]


def test_model_monitor(report):
    expected_bands = [
        (37, 6, 1, LOW, 1 / 6, 0.4, 1.0),
        (81, 4, 3, HIGH, 0.75, 0.75, 0.75),
    ]
    assert report(streams.stream_model_monitor) == expected_bands


def test_explanations(report):
    # The expected value at the root is (4 - 6) / 10 for the first tree and 0.5 for the second.
    expected = [
        (11, "ext_source_2", 1.2, 0.3, 1.5),
        (12, "ext_source_2", -0.8, 0.3, -0.5),
    ]
    assert report(saved_models.explain_predictions) == expected


def test_link_audit(report):
    assert report(audits.source_link_audit) == [
        (BUREAU, "application", 4, 1, 3, 2, 1, 1, 10),
        (BALANCES, BUREAU, 3, 0, 2, 2, 1, 1, 2),
        (PAYMENTS, "application", 3, 1, 1, 3, 0, 0, 11),
        (PAYMENTS, PREVIOUS, 3, 1, 1, 3, 3, 1, 1),
        (PREVIOUS, "application", 1, 0, 1, 1, 0, 0, 11),
    ]


def test_column_profile(report):
    assert report(
        audits.source_column_profile,
        "column_name IN ('days_employed', 'amt_payment', 'days_credit')",
    ) == [
        (TEST, "days_employed", 2, 0, 0, 0, -20, -10, -15),
        (TRAIN, "days_employed", 10, 7, 1, 1, -30, 0, -15),
        (BUREAU, "days_credit", 4, 4, 0, 0, None, None, None),
        (PAYMENTS, "amt_payment", 3, 2, 0, 0, 5, 5, 5),
    ]


def test_history_coverage(report):
    assert report(audits.history_coverage) == [
        (False, False, False, False, 9, 8, 3, 3 / 8),
        (False, False, True, False, 1, 0, 0, None),
        (True, False, False, False, 1, 1, 0, 0.0),
        (True, True, False, True, 1, 1, 1, 1.0),
    ]


def test_train_test_comparison(report):
    assert report(
        audits.train_test_comparison,
        "feature IN ('days_employed', 'name_contract_type_Cash')",
    ) == [
        ("days_employed", 2, -15, 450, 2, -15, 50),
        ("name_contract_type_Cash", 10, 0.5, 2.5 / 9, 2, 0.5, 0.5),
    ]


def test_default_rates(report):
    assert report(
        signals.default_rate_by_category, "column_name IN ('all', 'code_gender')"
    ) == [
        ("all", "all", 10, 4, 0.4, 1.0),
        ("code_gender", "F", 2, 2, 1.0, 2.5),
        ("code_gender", "nan", 8, 2, 0.25, 0.625),
    ]


def test_long_format_reports_support_high_cardinality_categories(
    spark, small_dir, tmp_path
):
    ids = range(1_000, 11_500)
    records_by_table = PORTFOLIO | {
        TRAIN: [
            make_application(applicant_id)
            | {"organization_type": f"firm {applicant_id}"}
            for applicant_id in ids
        ],
        BUREAU: [
            make_credit(bureau_id, bureau_id % 2, f"kind {bureau_id}")
            for bureau_id in ids
        ],
        BALANCES: [
            {"sk_id_bureau": bureau_id, "status": f"state {bureau_id}"}
            for bureau_id in ids
        ],
    }
    data_dir = write_test_tables(records_by_table, small_dir, tmp_path)
    for job, num_columns in (
        (blocks.bureau_category_shares, 3),
        (blocks.bureau_balance_rollup, 1),
    ):
        shares = job(spark, data_dir).toPandas().groupby("sk_id_curr").value
        assert list(shares.size()) == [len(ids) + num_columns] * 2 and list(
            shares.sum()
        ) == approx([num_columns] * 2)
    ranked = (
        saved_models.mean_importance_report(spark, data_dir)
        .toPandas()
        .sort_values("feature_rank")
    )
    assert list(ranked.feature_rank) == list(range(1, len(ranked) + 1)) and len(
        ranked
    ) > len(ids)
    assert list(ranked.feature) == ["ext_source_2", *sorted(ranked.feature[1:])]
    assert saved_models.split_importance(spark, data_dir).count() == 5 * len(ranked)
