"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from riskframe.llm import jobs
from riskframe.llm.bit_planes import find_pairs_within_radius
from riskframe.llm.components import find_connected_components
from riskframe.llm.simhash import find_near_duplicate_groups, build_spanning_edges
from riskframe.llm.skew import salted_left_join
from riskframe.operators.reshape import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    write_corpus,
    make_random_text,
    make_documents_df,
    drop_null_ids,
    split_words,
)
from tests.support import rows


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def close_nodes(fingerprints, radius):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= radius
    ]


def make_clustered_fingerprints(size, max_flips, bits=range(64)):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips)))
        for _ in range(size)
    )
    return list({rng.choice(centres) ^ mask for mask in flip_masks})


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_pairs_within_radius_match_brute_force_per_bucket(radius):
    fingerprints = make_clustered_fingerprints(300, 5) * 2
    offsets = np.array([0, 1, 64, 65, 130, len(fingerprints)])
    buckets = np.searchsorted(offsets, range(len(fingerprints)), side="right")
    expected = [
        pair
        for pair in close_nodes(dict(enumerate(fingerprints)), radius)
        if buckets[pair[0]] == buckets[pair[1]]
    ]
    assert (
        expected
        and sorted(
            zip(
                *find_pairs_within_radius(
                    np.array(fingerprints, np.uint64), offsets, radius
                )
            )
        )
        == expected
    )


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    fingerprints = dict(
        enumerate(
            {
                *make_clustered_fingerprints(400, 4),
                *make_clustered_fingerprints(300, 7, range(3, 64, 4)),
            }
        )
    )
    signed = [
        (value - (value >> 63 << 64), node) for node, value in fingerprints.items()
    ]
    edges = rows(
        build_spanning_edges(
            create_small_df(spark, signed, "fingerprint BIGINT, node BIGINT"),
            bucket_size=8,
        )
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, close_nodes(fingerprints, 2))


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = rows(
        find_connected_components(
            create_small_df(spark, edges, "node BIGINT, other BIGINT")
        )
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_salted_left_join_matches_plain_left_join(spark):
    facts_df = spark.range(300).selectExpr("id", "if(id < 200, 7, id) AS key")
    lookup_df = create_small_df(
        spark, [(7, "hot"), (250, "rare"), (999, "unused")], "key BIGINT, name STRING"
    )
    assert rows(salted_left_join(facts_df, lookup_df, "key", "id")) == rows(
        facts_df.join(lookup_df, "key", "left")
    )


def test_job_groups_duplicates_near_duplicates_and_edge_case_docs(spark, tmp_path):
    base_text = make_random_text(1, 3000)
    docs = [
        (doc_id, f"{base_text} {make_random_text(doc_id, doc_id % 4)}")
        for doc_id in range(10, 30)
    ]
    docs += [
        (40, "Two WORDS"),
        (41, "two\nwords"),
        (42, "É a b"),
        (43, "é a b"),
        *EDGE_CASE_DOCS,
    ]
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in drop_null_ids(docs)
    }
    roots = reference_connected_components(fingerprints, close_nodes(fingerprints, 2))
    assert len({fingerprints[doc_id] for doc_id in roots if roots[doc_id] == 10}) > 1
    assert (roots[41], roots[43], roots[902]) == (40, 43, 900)

    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id, _ in drop_null_ids(docs)
    )
    assert (
        rows(jobs.simhash_groups(spark, write_corpus(spark, tmp_path, docs)))
        == expected
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
