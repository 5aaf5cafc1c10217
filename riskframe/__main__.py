"""Command line: from a folder of source tables to a feature matrix, fold models and predictions."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from riskframe import workflow
from riskframe.errors import RiskframeError
from riskframe.models.settings import BoostingSettings
from riskframe.session import open_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskframe",
        description=__doc__,
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    parser.add_argument(
        "--mode", choices=workflow.MODES, default="all", help="which stages to run"
    )

    paths = parser.add_argument_group("paths")
    paths.add_argument(
        "--data-dir",
        default="data",
        help="source tables, as <name>.parquet or <name>.csv",
    )
    paths.add_argument(
        "--matrix",
        default="matrix.parquet",
        help="feature matrix; CSV if it ends in .csv",
    )
    paths.add_argument(
        "--model-dir", default="models", help="fold models and their reports"
    )
    paths.add_argument(
        "--predictions",
        default="predictions.csv",
        help="scores of unlabelled applications",
    )
    paths.add_argument(
        "--replace",
        action="store_true",
        help="set an earlier run's outputs aside and start afresh",
    )

    preprocessing = parser.add_argument_group("preprocessing")
    preprocessing.add_argument(
        "--max-rows", type=int, help="cut every source to this many rows, for a trial"
    )
    preprocessing.add_argument(
        "--narrow", action="store_true", help="store the matrix in the narrowest types"
    )
    preprocessing.add_argument(
        "--infer-schema", action="store_true", help="infer all types of CSV sources"
    )

    training = parser.add_argument_group("training")
    defaults = workflow.FULL_TRAINING
    training.add_argument(
        "--max-rounds",
        type=int,
        default=defaults.max_rounds,
        help="most trees per model",
    )
    training.add_argument(
        "--patience",
        type=int,
        default=defaults.patience,
        help="trees without gain before a stop",
    )
    training.add_argument(
        "--max-depth",
        type=int,
        default=defaults.max_depth,
        help="most splits on a path",
    )
    training.add_argument(
        "--max-bins",
        type=int,
        default=defaults.max_bins,
        help="thresholds tried per feature",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the chosen stages and return the exit status."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    settings = BoostingSettings(
        max_rounds=options.max_rounds,
        patience=options.patience,
        max_depth=options.max_depth,
        max_bins=options.max_bins,
    )
    paths = options.data_dir, options.matrix, options.model_dir, options.predictions
    choices = {
        name: getattr(options, name)
        for name in ("mode", "max_rows", "narrow", "infer_schema", "replace")
    }
    try:
        workflow.run(open_session(), *paths, settings=settings, **choices)
    except RiskframeError as error:
        print(f"riskframe: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
