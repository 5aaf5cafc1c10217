"""Score rows with a set of models. Scoring needs no shuffle, so it also works on streaming DataFrames.

Thousands of splits written as CASE expressions would exceed the JVM's compilation limits. The trees are instead
evaluated over Arrow batches, which contain only ``keep_cols`` and the features the trees use.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.functions.arithmetic import probability
from riskframe.models.nodes import ModelSet
from riskframe.models.tree_walk import to_feature_columns, predict_margins
from riskframe.operators.columns import Expressions


def compute_per_model_scores(
    df: DataFrame, models: ModelSet, features: Expressions, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and each model's predicted probability as ``score_<fold>``."""
    broadcast_trees = models.trees

    def predict_all_models(
        batch: pa.RecordBatch, columns: np.ndarray
    ) -> list[np.ndarray]:
        return [
            predict_margins(trees, columns) for trees in broadcast_trees.value.values()
        ]

    margins_df = _add_margins(
        df,
        models,
        features,
        keep_cols,
        [f"margin_{fold}" for fold in models.rounds],
        predict_all_models,
    )
    return margins_df.selectExpr(
        *keep_cols,
        *(f"{probability(f'margin_{fold}')} AS score_{fold}" for fold in models.rounds),
    )


def compute_ensemble_scores(
    df: DataFrame, models: ModelSet, features: Expressions, keep_cols: Sequence[str]
) -> DataFrame:
    """Average the models' probabilities (not their margins) into ``score``, and add ``score_min`` and ``score_max``."""
    score_cols = [f"score_{fold}" for fold in models.rounds]
    return compute_per_model_scores(df, models, features, keep_cols).selectExpr(
        *keep_cols,
        f"({' + '.join(score_cols)}) / {len(score_cols)} AS score",
        f"array_min(array({', '.join(score_cols)})) AS score_min",
        f"array_max(array({', '.join(score_cols)})) AS score_max",
    )


def compute_out_of_fold_scores(
    df: DataFrame, models: ModelSet, features: Expressions, keep_cols: Sequence[str]
) -> DataFrame:
    """Compute each row's ``margin`` and ``score`` with the model that held its ``fold`` out of training."""
    broadcast_trees = models.trees

    def predict_out_of_fold(
        batch: pa.RecordBatch, columns: np.ndarray
    ) -> list[np.ndarray]:
        folds = batch["fold"].to_numpy()
        margins = np.empty(len(folds))
        for fold in np.unique(folds).tolist():
            if fold not in broadcast_trees.value:
                raise ValueError(f"There is no model for fold {fold}.")
            margins[folds == fold] = predict_margins(
                broadcast_trees.value[fold], columns.compress(folds == fold, axis=1)
            )
        return [margins]

    margins_df = _add_margins(
        df,
        models,
        features,
        list(dict.fromkeys([*keep_cols, "fold"])),
        ["margin"],
        predict_out_of_fold,
    )
    return margins_df.selectExpr("*", f"{probability('margin')} AS score")


def _add_margins(
    df: DataFrame,
    models: ModelSet,
    features: Expressions,
    keep_cols: Sequence[str],
    output_cols: Sequence[str],
    predict_fn: Callable[[pa.RecordBatch, np.ndarray], list[np.ndarray]],
) -> DataFrame:
    num_features = len(models.features)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough_arrays, feature_values = batch.columns
            margins = predict_fn(
                batch, to_feature_columns(feature_values, num_features)
            )
            yield pa.record_batch(
                [*passthrough_arrays, *map(pa.array, margins)],
                names=[*keep_cols, *output_cols],
            )

    schema = df.selectExpr(
        *keep_cols, *(f"CAST(NULL AS DOUBLE) AS {name}" for name in output_cols)
    ).schema
    return df.selectExpr(
        *keep_cols, f"{models.inputs(features)} AS _values"
    ).mapInArrow(score_batches, schema.toNullable())
