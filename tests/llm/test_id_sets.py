"""Tests that compare packed ID set lookups with plain Python membership checks."""

import pytest

from riskframe.llm.id_sets import with_membership_flag
from riskframe.operators.reshape import create_small_df

IDS = [None, 0, 1, 1, 31, 32, 63, 64, 65, 127, -1, -64, -65, 2**32, 2**63 - 1, -(2**63)]


@pytest.mark.parametrize("max_blocks", [0, 100])
@pytest.mark.parametrize("chosen", [[], [*IDS[::2], 1, 999], IDS[1::2]])
def test_membership_flag_matches_python_reference(spark, chosen, max_blocks):
    docs_df = create_small_df(
        spark,
        [(doc_id, i, i) for i, doc_id in enumerate(IDS)],
        "doc_id BIGINT, _work INT, bits INT",
    )
    ids_df = create_small_df(spark, [(doc_id,) for doc_id in chosen], "doc_id BIGINT")
    expected = [
        (doc_id, i, i, doc_id is not None and doc_id in chosen)
        for i, doc_id in enumerate(IDS)
    ]
    assert (
        with_membership_flag(docs_df, ids_df, "listed", max_blocks)
        .orderBy("_work")
        .collect()
        == expected
    )
