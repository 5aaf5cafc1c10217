"""End-to-end tests for the pipeline from sources to predictions, its output artifacts and restarts."""

import json
import shutil
from dataclasses import replace

import numpy as np
import pytest
from riskframe.__main__ import main
from riskframe.sources.schemas import APPLICANT_KEY, LABEL
from riskframe.sources.tables import read_table
from tests.support import (
    read_csv_folder,
)


@pytest.fixture(scope="module")
def run_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("run")


def predictions(output_dir):
    header, *records = read_csv_folder(output_dir / "predictions.csv")
    assert header == [APPLICANT_KEY, LABEL]
    return {int(applicant_id): float(score) for applicant_id, score in records}


@pytest.mark.parametrize(
    ("mode", "message"),
    [("all", "No data folder"), ("train", "No saved feature matrix")],
)
def test_cli_reports_missing_inputs(tmp_path, capsys, mode, message):
    path_args = [
        f"--{name}={tmp_path / name}"
        for name in ("data-dir", "matrix", "model-dir", "predictions")
    ]
    assert main(["--mode", mode, *path_args]) == 1
    assert message in capsys.readouterr().err
    assert not list(tmp_path.iterdir())
