"""Packs documents into training sequences of several allowed lengths, splitting only those too long for any.

Uses best-fit decreasing with variable bin sizes (Friesen and Langston, 1986; Ding et al., 2024). Pieces are
hash-partitioned into groups of a few thousand and packed independently, wasting about one sequence per group.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod

from riskframe.llm.documents import drop_null_ids
from riskframe.workspace import checkpoint

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
PIECES_PER_GROUP = 4096

_PLACEMENT_SCHEMA = "doc_id BIGINT, piece_start BIGINT, n_tokens INT, sequence_id BIGINT, sequence_length INT, offset INT"


def compute_training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 128,
    attention_parity: float = 32_768,
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length: fixed overhead plus token count plus attention cost.

    Attention cost is quadratic in the length and equals the linear term at ``attention_parity``, so neither the
    shortest nor the longest sequence is the cheapest per token.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_sequences(
    token_counts: DataFrame,
    costs: Mapping[int, float] | None = None,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Pack rows of ``doc_id`` and ``n_tokens`` into sequences. ``costs`` maps each allowed length to its cost.

    The result has one row per piece: ``doc_id``, ``piece_start`` and ``n_tokens`` within the document, and
    ``sequence_id``, ``sequence_length`` and ``offset`` within the sequence. Only documents over the maximum
    length are split, into full-length pieces and a remainder. Equal-length pieces are packed in ``doc_id`` order.

    A NULL, zero or negative length gives one unassigned piece of 0 tokens. Duplicate rows are each packed, rows
    with a NULL id are dropped, and other columns are ignored. An empty input gives an empty result.
    """
    costs = compute_training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError("Permit at least one sequence length, and only positive ones.")
    max_length = max(costs)
    doc_sizes = drop_null_ids(token_counts).selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "greatest(n_tokens, 0L) AS total"
    )
    # Number duplicate rows so that they can hash to different groups.
    numbered_docs = (
        doc_sizes.groupBy("doc_id", "total")
        .count()
        .withColumn("copy", expr("explode(sequence(1L, count))"))
    )
    split_docs = numbered_docs.withColumn(
        "piece_start",
        expr(f"explode(sequence(0L, greatest(total - 1, 0), {max_length}L))"),
    )
    size_expr = f"CAST(least(total - piece_start, {max_length}) AS INT)"
    hash_expr = "xxhash64(doc_id, piece_start, copy)"
    pieces = checkpoint(
        split_docs.selectExpr(
            "doc_id", "piece_start", f"{size_expr} AS n_tokens", f"{hash_expr} AS draw"
        )
    )
    num_groups = max(math.ceil(pieces.count() / group_pieces), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        sorted_pieces = group.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("piece_start", "ascending"),
            ]
        )
        bin_ids, offsets, capacities = pack_best_fit(
            sorted_pieces["n_tokens"].to_pylist(), costs
        )
        base_sequence_id = group["group"][0].as_py() << 32
        return (
            sorted_pieces.select(["doc_id", "piece_start", "n_tokens"])
            .append_column(
                "sequence_id",
                pa.array([base_sequence_id + bin_id for bin_id in bin_ids], pa.int64()),
            )
            .append_column(
                "sequence_length",
                pa.array([capacities[bin_id] for bin_id in bin_ids], pa.int32()),
            )
            .append_column("offset", pa.array(offsets, pa.int32()))
        )

    grouped_pieces = (
        pieces.filter("n_tokens > 0")
        .withColumn("group", pmod("draw", lit(num_groups)))
        .groupBy("group")
    )
    empty_pieces = pieces.filter("n_tokens = 0").drop("draw")
    return grouped_pieces.applyInArrow(pack_group, _PLACEMENT_SCHEMA).unionByName(
        empty_pieces, allowMissingColumns=True
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return the bin and offset of each piece, in input order, and the final capacity of each bin.

    Each piece goes into the open bin with the tightest fit. If none fits, a bin is opened with the lowest cost per
    token it could still receive. Finally, each bin is resized to the cheapest capacity that holds its contents.
    """
    bin_ids, offsets, bin_loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = _find_cheapest_capacity(costs, size, remaining_tokens)
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return (
        bin_ids,
        offsets,
        [_find_cheapest_capacity(costs, load, load) for load in bin_loads],
    )


def _find_cheapest_capacity(
    costs: Mapping[int, float], min_tokens: int, max_tokens: int
) -> int:
    """Return the cheapest capacity per token for a load of ``min_tokens`` to ``max_tokens``. Ties go to the smaller."""
    return min(
        (cost / min(capacity, max_tokens), capacity)
        for capacity, cost in costs.items()
        if capacity >= min_tokens
    )[1]
