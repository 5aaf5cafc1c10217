"""Near-duplicate detection with SimHash (Charikar, 2002) and a bit-sliced Hamming distance search."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, expr, lit, struct

from riskframe.functions.literals import numeric_array
from riskframe.llm.batches import flatten_lists, slice_by_size
from riskframe.llm.bit_planes import BITS, unpack_bits, find_pairs_within_radius
from riskframe.llm.components import find_connected_components
from riskframe.llm.documents import (
    drop_null_ids,
    get_unused_column_name,
    select_id_and_text,
)
from riskframe.llm.id_sets import with_membership_flag
from riskframe.llm.skew import salted_left_join
from riskframe.operators.joins import prepare_semi_join_keys
from riskframe.operators.reshape import union_all
from riskframe.workspace import checkpoint

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
BUCKET_SIZE = 1024

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_FINGERPRINTS_PER_BATCH = 1 << 14


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    Two fingerprints are connected if their Hamming distance is at most ``radius``. The search is exact:
    ``bucket_size`` only controls when a bucket is split further. Fingerprints are deduplicated before the
    search.

    NULL texts and texts with no words have fingerprint 0 and form one group. Duplicate rows are preserved, rows
    with a NULL id are dropped, and other columns are ignored. Empty input returns an empty result.
    """
    fingerprints = checkpoint(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = find_connected_components(
        build_spanning_edges(distinct_fingerprints, radius, bucket_size)
    )
    components = distinct_fingerprints.join(roots, "node", "left").selectExpr(
        "fingerprint", "coalesce(root, node) AS component_id"
    )
    return salted_left_join(fingerprints, components, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest ``doc_id``, with all its columns.

    The texts are shuffled only if the set of ids to drop is too large to broadcast.
    """
    row_counts = checkpoint(
        find_near_duplicate_groups(docs, shingle_words, radius)
        .groupBy("doc_id", "component_id")
        .count()
    )
    valid_docs = drop_null_ids(docs)
    drop_col = get_unused_column_name(docs)
    flagged = with_membership_flag(
        valid_docs, row_counts.filter("doc_id != component_id OR count > 1"), drop_col
    )
    duplicate_ids = prepare_semi_join_keys(
        row_counts.filter("doc_id = component_id AND count > 1").select("doc_id")
    )
    deduplicated = (
        valid_docs.join(duplicate_ids, "doc_id", "left_semi")
        .select(docs["*"])
        .dropDuplicates(["doc_id"])
    )
    return flagged.filter(f"NOT {drop_col}").drop(drop_col).union(deduplicated)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, whose bits are those set in over half of the text's shingle hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single shingle.
    """

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return select_id_and_text(docs).select(
        "doc_id", simhash_udf(col("text").cast("binary")).alias("fingerprint")
    )


def build_spanning_edges(
    distinct_fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return (``node``, ``other``) edges connecting all distinct (``fingerprint``, ``node``) rows within ``radius``.

    Each bucket emits a spanning forest, with fewer edges than members, rather than one edge per matching pair.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.list_value_length(batch["node"]).to_numpy(), _FINGERPRINTS_PER_BATCH
            ):
                fingerprints, offsets = flatten_lists(batch["fingerprint"][row_slice])
                nodes, _ = flatten_lists(batch["node"][row_slice])
                roots = nodes[
                    _find_local_components(
                        len(nodes),
                        *find_pairs_within_radius(
                            fingerprints.view(np.uint64), offsets, radius
                        ),
                    )
                ]
                yield pa.record_batch({"node": nodes, "other": roots}).filter(
                    nodes != roots
                )

    members = collect_list(struct("fingerprint", "node")).alias("members")
    buckets = (
        _assign_buckets(distinct_fingerprints, radius, bucket_size)
        .groupBy("mask", "key")
        .agg(members)
    )
    candidate_buckets = buckets.filter("size(members) > 1").select(
        "members.fingerprint", "members.node"
    )
    return candidate_buckets.mapInArrow(build_edges, "node BIGINT, other BIGINT")


def _assign_buckets(
    distinct_fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Replicate fingerprints into size-bounded buckets so that any two within ``radius`` share a bucket.

    A bucket holds the fingerprints where ``fingerprint & mask == key``. Oversized buckets are split by adding
    bits to the mask. This terminates because the number of free bits limits a bucket's distinct fingerprints.
    """
    max_bucket_size = max(bucket_size, 2 ** (radius + 1))
    finalized = []
    bucketed = _refine_buckets(
        distinct_fingerprints.withColumn("mask", lit(0)), [0], radius
    )
    while True:
        oversized = checkpoint(
            bucketed.groupBy("mask", "key")
            .count()
            .filter(col("count") > max_bucket_size)
            .drop("count")
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            return union_all([*finalized, bucketed])
        oversized = prepare_semi_join_keys(oversized)
        finalized.append(bucketed.join(oversized, ["mask", "key"], "left_anti"))
        bucketed = checkpoint(
            _refine_buckets(
                bucketed.join(oversized, ["mask", "key"], "left_semi"), masks, radius
            ).distinct()
        )


def _refine_buckets(df: DataFrame, masks: list[int], radius: int) -> DataFrame:
    cases = " ".join(
        f"WHEN {mask}L THEN {numeric_array(_refine_mask(mask, radius), 'BIGINT')}"
        for mask in masks
    )
    exploded = df.selectExpr(
        "fingerprint", "node", f"explode(CASE mask {cases} END) AS mask"
    )
    return exploded.withColumn("key", expr("fingerprint & mask"))


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Split the free bits into ``radius`` + 2 blocks and return ``mask`` extended with each pair of blocks.

    Fingerprints within ``radius`` match on at least two blocks (Manku et al., 2007).
    """
    signed_bits = [1 << bit for bit in range(BITS - 1)] + [-1 << BITS - 1]
    free_bits = [bit for bit in signed_bits if not mask & bit]
    blocks = [sum(free_bits[start :: radius + 2]) for start in range(radius + 2)]
    return [mask | block_a | block_b for block_a, block_b in combinations(blocks, 2)]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.int32
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _find_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges from ``left`` to ``right``."""
    parent = np.arange(n_nodes)
    while (is_unmerged := parent[left] != parent[right]).any():
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent
