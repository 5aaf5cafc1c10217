"""Test the piece lattice and its parallel scan against the SentencePiece library."""

import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from riskframe.llm import jobs
from riskframe.llm.piece_lattice import PieceLattice
from riskframe.llm.sentence_pieces import (
    find_best_boundary_states,
    decode_pieces,
    encode_pieces,
)
from riskframe.operators.reshape import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    write_corpus,
    make_random_text,
    make_documents_df,
    drop_null_ids,
)
from tests.support import rows

# Appending this protobuf field to a serialized model makes its pieces and scores load as a unigram model.
UNIGRAM_TYPE_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model():
    return jobs.resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)


def make_edge_case_texts(count):
    rng = random.Random(8)
    parts = ["inter", "national", "isation", "the", " ", "   ", "-----", "==", "aaa"]
    parts += ["\n", "é", "漢字", "𓀀", "12", "<s>"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(count)]


def test_lattice_best_path_matches_bpe_encoding(model):
    lattice = PieceLattice(Path(model).read_bytes())
    texts = make_edge_case_texts(1500)
    ids, offsets = lattice.encode([lattice.processor.normalize(text) for text in texts])
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == lattice.processor.encode(texts, num_threads=1)


@pytest.mark.parametrize("chunks", range(1, 8))
def test_scan_finds_optimal_path_with_ties_and_forbidden_transitions(chunks):
    rng = np.random.default_rng(chunks)
    sizes = [1, *rng.integers(2, 4, chunks - 1), 1]
    transfer_matrices = [
        rng.choice([0, -1, -1, -2, -np.inf], shape) for shape in zip(sizes, sizes[1:])
    ]

    def score_path(states):
        return sum(
            matrix[transition]
            for matrix, transition in zip(
                transfer_matrices, zip(states, states[1:]), strict=True
            )
        )

    assert score_path(find_best_boundary_states(transfer_matrices)) == max(
        map(score_path, product(*map(range, sizes)))
    )


def test_chunked_encoding_matches_full_text_encoding(spark, model):
    texts = [
        *make_edge_case_texts(40),
        " " * 150,
        "a" * 201,
        "𓀀" * 70,
        "x" * 32,
        "x" * 63,
        make_random_text(1, 90).replace(" ", ""),
    ]
    docs = [*enumerate(texts), (0, texts[0])]
    processor = SentencePieceProcessor(model_file=model)
    encoded = encode_pieces(make_documents_df(spark, docs), model, chunk_chars=32)
    assert rows(encoded.select("doc_id", "ids")) == sorted(
        (doc_id, processor.encode(text)) for doc_id, text in docs
    )


def test_unigram_model_yields_highest_scoring_segmentation(spark, model, tmp_path):
    unigram_path = tmp_path / "unigram.model"
    unigram_path.write_bytes(Path(model).read_bytes() + UNIGRAM_TYPE_OVERRIDE)
    processor = SentencePieceProcessor(model_file=str(unigram_path))
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in range(processor.get_piece_size())
    }

    def compute_viterbi_score(text):
        best_scores = [0.0]
        for end in range(1, len(text) + 1):
            best_scores.append(
                max(
                    best_scores[start] + scores.get(text[start:end], -np.inf)
                    for start in range(end)
                )
            )
        return best_scores[-1]

    texts = [
        make_random_text(seed, 5 * seed).replace(" ", " " * (seed % 2))
        for seed in range(1, 12)
    ]
    for row in encode_pieces(
        make_documents_df(spark, list(enumerate(texts))),
        str(unigram_path),
        chunk_chars=32,
    ).collect():
        assert processor.decode(row.ids) == texts[row.doc_id]
        assert sum(map(processor.get_score, row.ids)) == compute_viterbi_score(
            processor.normalize(texts[row.doc_id])
        )


def test_job_round_trips_edge_case_docs(spark, model, tmp_path):
    processor = SentencePieceProcessor(model_file=model)
    encoded = [
        (doc_id, processor.encode(text or ""))
        for doc_id, text in drop_null_ids(EDGE_CASE_DOCS)
    ]
    report = jobs.sentence_piece_ids(
        spark, write_corpus(spark, tmp_path, EDGE_CASE_DOCS)
    )
    assert rows(report) == sorted(
        (doc_id, len(ids), ids, True) for doc_id, ids in encoded
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    processor = SentencePieceProcessor(model_file=model)
    word_ids = processor.encode("word")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    cases = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, lead_byte_id],
        [*word_ids, None],
        [*word_ids, 99_999],
        [*word_ids, -1],
    ]
    decoded = decode_pieces(
        create_small_df(spark, enumerate(cases), "case INT, ids ARRAY<INT>"), model
    )
    text_with_unk = processor.decode([*word_ids, processor.unk_id()])
    assert [row.text for row in decoded.orderBy("case").collect()] == [
        "",
        "",
        "word",
        "word\ufffd",
        *[text_with_unk] * 3,
    ]


def test_empty_input_and_invalid_chunk_size(spark, model):
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), model), model
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="longest pieces"):
        encode_pieces(make_documents_df(spark, []), model, chunk_chars=8)
