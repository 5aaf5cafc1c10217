"""Test best-fit bin packing with multiple sequence lengths."""

import random

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from riskframe.llm import jobs
from riskframe.llm.packing import pack_best_fit, pack_sequences, compute_training_costs
from riskframe.operators.reshape import create_small_df
from tests.llm.corpus import EDGE_CASE_DOCS, write_corpus, drop_null_ids
from tests.support import rows

LENGTH_SCHEMA = "doc_id BIGINT, n_tokens BIGINT"


def reference_best_fit(sizes, costs):
    free_space, bins = [], []
    for index, size in enumerate(sizes):
        candidate_bins = [
            bin_id for bin_id, remaining in enumerate(free_space) if remaining >= size
        ]
        if not candidate_bins:
            capacities = sorted(capacity for capacity in costs if capacity >= size)
            free_space.append(
                min(
                    capacities,
                    key=lambda capacity: costs[capacity]
                    / min(capacity, sum(sizes[index:])),
                )
            )
        bins.append(
            min(candidate_bins, key=free_space.__getitem__, default=len(free_space) - 1)
        )
        free_space[bins[-1]] -= size
    return bins


def test_best_fit_opens_fills_and_downsizes_bins():
    # Capacity 10 has the lowest cost per token. The second bin opens at 10, holds only one item, and is downsized to 6.
    bins, offsets, capacities = pack_best_fit([7, 6, 5, 5, 3], {6: 7, 10: 10, 20: 30})
    assert (bins, offsets, capacities) == (
        [0, 1, 2, 2, 0],
        [0, 0, 0, 5, 7],
        [10, 6, 10],
    )


def test_best_fit_matches_linear_scan_reference():
    rng = random.Random(6)
    costs = compute_training_costs([16, 64, 256], overhead=8, attention_parity=512)
    sizes = sorted(
        (min(int(rng.paretovariate(0.7)) + 2, 256) for _ in range(600)), reverse=True
    )
    assert pack_best_fit(sizes, costs)[0] == reference_best_fit(sizes, costs)


def test_packs_each_token_once_and_costs_less_than_fixed_length(spark):
    rng = random.Random(7)
    lengths = {
        doc_id: int(rng.lognormvariate(6.5, 1.2)) + 1 for doc_id in range(3000)
    } | {-1: 8192, -2: 100_000}
    docs = create_small_df(spark, lengths.items(), LENGTH_SCHEMA).withColumns(
        {"group": lit("extra"), "count": lit(None)}
    )
    plan = pack_sequences(docs, group_pieces=1000).toPandas()

    for doc_id, pieces in plan.sort_values("piece_start").groupby("doc_id"):
        assert pieces.piece_start.tolist() == list(range(0, lengths[doc_id], 8192))
        assert pieces.n_tokens.sum() == lengths[doc_id]
    costs, total_cost = compute_training_costs(), 0
    for _, pieces in plan.sort_values("offset").groupby("sequence_id"):
        assert (
            pieces.offset.tolist()
            == (pieces.n_tokens.cumsum() - pieces.n_tokens).tolist()
        )
        assert set(pieces.sequence_length) == {
            min(size for size in costs if size >= pieces.n_tokens.sum())
        }
        total_cost += costs[pieces.sequence_length.iloc[0]]
    assert (
        plan.n_tokens.sum()
        > 0.98 * plan.groupby("sequence_id").sequence_length.first().sum()
    )
    assert total_cost < plan.n_tokens.sum() / 8192 * costs[8192]
    assert rows(pack_sequences(docs.repartition(5), group_pieces=1000)) == sorted(
        plan.itertuples(index=False)
    )


def test_handles_invalid_lengths_ties_and_duplicate_rows(spark):
    docs = create_small_df(
        spark,
        [(1, None), (2, 0), (3, -4), (None, 5), (5, 2), (4, 2), (4, 2)],
        LENGTH_SCHEMA,
    )
    unassigned = [(doc_id, 0, 0, None, None, None) for doc_id in (1, 2, 3)]
    assert rows(pack_sequences(docs, {8: 8})) == [
        *unassigned,
        (4, 0, 2, 0, 8, 0),
        (4, 0, 2, 0, 8, 2),
        (5, 0, 2, 0, 8, 4),
    ]
    assert pack_sequences(docs.limit(0)).collect() == []


def test_job_packs_all_tokens_of_edge_case_docs(spark, tmp_path):
    tokenizer = Tokenizer.from_file(
        jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER_FILE)
    )
    expected = dict.fromkeys(dict(drop_null_ids(EDGE_CASE_DOCS)), 0)
    for doc_id, text in drop_null_ids(EDGE_CASE_DOCS):
        expected[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    plan = jobs.sequence_packing(spark, write_corpus(spark, tmp_path, EDGE_CASE_DOCS))
    assert dict(plan.groupBy("doc_id").sum("n_tokens").collect()) == expected
