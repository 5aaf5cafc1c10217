"""Test token files against direct tokenizer output."""

import json
import random
import string
from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from riskframe.errors import OutputExistsError
from riskframe.llm import jobs, stream_vbyte
from riskframe.llm.batches import lengths_to_offsets
from riskframe.llm.token_files import read_token_files
from riskframe.llm.tokenizing import TextEncoder
from riskframe.llm.unit_cache import TokenizationCache
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    write_corpus,
    make_random_text,
    drop_null_ids,
)
from tests.support import rows


def test_stream_vbyte_layout_matches_hand_computed_bytes():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 255]), np.array([0, 5])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [bytes([*range(1, 11), 255, 0, 0, 0])]
    with pytest.raises(ValueError, match="belong together"):
        stream_vbyte.decode(control, pa.array([b"cut short"]), np.array([5]))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 2**32 - 1)
            | st.sampled_from([255, 256, 65_535, 65_536, 2**24])
        ),
        min_size=1,
    )
)
def test_stream_vbyte_round_trip(lists):
    values = np.array(sum(lists, []), np.uint32)
    counts = np.array([len(row) for row in lists])
    control, data = stream_vbyte.encode(values, lengths_to_offsets(counts))
    assert stream_vbyte.decode(control, data, counts).tolist() == values.tolist()
    assert (
        stream_vbyte.decode(control[-1:], data[-1:], counts[-1:]).tolist() == lists[-1]
    )


@pytest.mark.parametrize(
    ("name", "splitter", "cuts_words"),
    [
        (jobs.WORD_TOKENIZER_FILE, None, True),
        ("byte_bpe_50k.json", None, True),
        ("byte_bpe_50k.json", pre_tokenizers.ByteLevel(add_prefix_space=True), False),
    ],
)
def test_per_word_encoding_matches_full_text_encoding(name, splitter, cuts_words):
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(name))
    tokenizer.pre_tokenizer = splitter or tokenizer.pre_tokenizer
    parts = [*string.printable, *"   aaeéßΣİ×\u0301\u0338\xa0\x85\x1c\u2003漢😀"]
    parts += ["'s", "'ll", "<|endoftext|>", "the "]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(3000)]

    encoder = TextEncoder(tokenizer.to_str().encode())
    assert encoder.cuts_words == cuts_words
    for batch in (texts[:2000], texts[1000:], [""]):
        ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_cache_returns_correct_ids_after_overflow():
    cache = TokenizationCache(
        lambda units: pa.array(map(list, units.to_pylist()), pa.list_(pa.int32())),
        max_bytes=30,
    )
    for text in (b"ab ab cd", b"cd ef ab", b"ef gh"):
        data = np.frombuffer(text, np.uint8)
        assert cache.encode(data, np.array([0, len(data)]), data[1:] == ord(" "))[
            0
        ].tolist() == list(text)


def test_token_files_contain_all_docs_in_id_order(spark, tmp_path):
    docs = [
        *((doc_id, make_random_text(doc_id, doc_id)) for doc_id in range(60, 0, -1)),
        *EDGE_CASE_DOCS,
    ]
    tokenizer = Tokenizer.from_file(
        jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER_FILE)
    )
    encoded = sorted(
        (
            doc_id,
            np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
            ).tobytes(),
        )
        for doc_id, text in drop_null_ids(docs)
    )
    offsets = lengths_to_offsets([len(ids) // 4 for _, ids in encoded])
    data_dir = write_corpus(spark, tmp_path, docs)
    output_dir = tmp_path / "out"

    report = rows(jobs.token_files(spark, data_dir, str(output_dir)))
    assert report == [
        (doc_id, offset, len(ids) // 4, crc32(ids))
        for (doc_id, ids), offset in zip(encoded, offsets)
    ]
    assert (
        rows(read_token_files(spark, str(output_dir)).select("doc_id", "ids"))
        == encoded
    )

    records = pa.concat_tables(
        map(pq.read_table, sorted(output_dir.glob("tokens/part-*")))
    )
    assert records["doc_id"].to_pylist() == [doc_id for doc_id, _ in encoded]
    counts = Counter(np.frombuffer(b"".join(ids for _, ids in encoded), "<u4").tolist())
    assert json.loads((output_dir / "ranks.json").read_text()) == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    assert sum(map(len, records["data"].to_pylist())) < 1.3 * offsets[-1]
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("scratch-*"))
    with pytest.raises(OutputExistsError):
        jobs.token_files(spark, data_dir, str(output_dir))


def test_empty_input(spark, tmp_path):
    assert jobs.token_files(spark, write_corpus(spark, tmp_path, [])).collect() == []
