"""Parse the trees of a fitted MLlib classifier into plain Python objects."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel

from riskframe.errors import RiskframeError

# MLlib's probability is the sigmoid of twice its raw output.
_MARGIN_SCALE = 2
_DEBUG_STRING_NODE_PATTERN = re.compile(
    r"If \(feature (?P<slot>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<output>\S+)"
)


class SplitNode(NamedTuple):
    """A split that sends rows left when feature ``slot`` <= ``threshold``. Leaves are log-odds contributions."""

    slot: int
    threshold: float
    left: SplitNode | float
    right: SplitNode | float


def parse_trees(model: GBTClassificationModel) -> list[SplitNode | float]:
    """Parse the model's ``toDebugString``, which lists its nodes in pre-order at full precision.

    The format is not a stable API, so the parsed node count is validated against ``totalNumNodes``.
    """
    nodes = list(_DEBUG_STRING_NODE_PATTERN.finditer(model.toDebugString))
    if len(nodes) != model.totalNumNodes:
        raise RiskframeError(
            f"Only {len(nodes)} of the model's {model.totalNumNodes} tree nodes could be read."
        )
    node_iter = iter(nodes)

    def parse_subtree(scale: float) -> SplitNode | float:
        node = next(node_iter)
        if node["output"] is not None:
            return scale * float(node["output"])
        return SplitNode(
            int(node["slot"]),
            float(node["threshold"]),
            parse_subtree(scale),
            parse_subtree(scale),
        )

    return [parse_subtree(_MARGIN_SCALE * weight) for weight in model.treeWeights]
