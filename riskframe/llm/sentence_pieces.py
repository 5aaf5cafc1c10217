"""SentencePiece encoding and decoding, with large documents split into chunks and encoded in parallel.

A chunk boundary may fall inside a piece, so the state at a boundary is the piece that spans it. Each chunk
yields a transfer matrix holding the best path weight from each entry state to each exit state. Max-plus products of
these matrices determine the boundary states of the best overall path, then each chunk is backtracked independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    expr,
    flatten,
    length,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from riskframe.llm.batches import (
    to_binary_array,
    slice_by_bytes,
    flatten_binary,
    flatten_lists,
    to_list_array,
    broadcast_with_worker_cache,
    slice_by_size,
)
from riskframe.llm.documents import select_id_and_text
from riskframe.llm.piece_lattice import PieceLattice
from riskframe.workspace import checkpoint

CHUNK_CHARS = 1 << 15

_TEXT_BYTES_PER_BATCH = 2 << 20
_IDS_PER_BATCH = 1 << 19
_SPACE_SYMBOL = "\u2581"
_CHUNKS_SQL_TYPE = (
    "ARRAY<STRUCT<chunk: STRING, entries: ARRAY<ARRAY<INT>>, exits: ARRAY<ARRAY<INT>>>>"
)
_STATES_ARROW_TYPE = pa.list_(pa.list_(pa.int32()))
_CHUNKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "chunk": pa.string(),
            "entries": _STATES_ARROW_TYPE,
            "exits": _STATES_ARROW_TYPE,
        }
    )
)


def encode_pieces(
    docs: DataFrame, model_path: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return ``doc_id``, the text's token ``ids``, and ``round_trip``: whether they decode to the original text.

    Requires a BPE or unigram model with byte fallback. Texts longer than ``chunk_chars`` characters are split
    across tasks; shorter texts form a single chunk with known boundary states. BPE ids match SentencePiece exactly.
    Ties between unigram paths are broken deterministically.

    NULL and empty texts have no tokens. Duplicate rows are each encoded, rows with a NULL id are dropped, and
    other columns are ignored. Empty input returns an empty result.
    """
    model = Path(model_path).read_bytes()
    _validate_encoding_config(SentencePieceProcessor(model_proto=model), chunk_chars)
    get_lattice, get_decoder = (
        broadcast_with_worker_cache(docs.sparkSession, factory, model)
        for factory in (PieceLattice, _PieceDecoder)
    )

    # Decode in the same function to avoid a second Python worker per task and passing the ids through the JVM.
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _TEXT_BYTES_PER_BATCH):
                doc_ids, texts = batch[row_slice].columns
                ids = to_list_array(
                    *get_lattice().encode(
                        [
                            get_lattice().processor.normalize(text.as_py())
                            for text in texts
                        ]
                    )
                )
                round_trip = pc.equal(get_decoder().spell(ids), texts.cast(pa.binary()))
                yield pa.record_batch(
                    {"doc_id": doc_ids, "ids": ids, "round_trip": round_trip}
                )

    corpus_df = select_id_and_text(docs)
    needs_chunking = (octet_length("text") > chunk_chars) & (
        length("text") > chunk_chars
    )
    unchunked_df = corpus_df.filter(~needs_chunking).mapInArrow(
        encode_batches, "doc_id BIGINT, ids ARRAY<INT>, round_trip BOOLEAN"
    )
    chunked_df = _encode_in_chunks(
        corpus_df.filter(needs_chunking).withColumn("digest", xxhash64("text")),
        get_lattice,
        chunk_chars,
    )
    checked_df = decode_pieces(chunked_df, model_path).selectExpr(
        "doc_id", "ids", "xxhash64(text) = digest AS round_trip"
    )
    return unchunked_df.unionByName(checked_df)


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

    The result is the original text after model normalisation, with U+2581 decoded as a space. NULL ``ids`` arrays
    and control ids decode to an empty string. NULL or out-of-vocabulary elements decode to the unknown piece, and
    invalid UTF-8 bytes become U+FFFD.
    """
    get_decoder = broadcast_with_worker_cache(
        encoded_df.sparkSession, _PieceDecoder, Path(model_path).read_bytes()
    )

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        row_slices = slice_by_size(
            ids.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
        )
        return pa.chunked_array(
            [get_decoder().spell(ids[row_slice]) for row_slice in row_slices],
            pa.binary(),
        ).combine_chunks()

    return encoded_df.withColumn(
        "text", make_valid_utf8(decode_ids("ids").cast("string"))
    )


def find_best_boundary_states(transfers: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each chunk boundary on the best path from the single entry to the single exit state.

    Adjacent matrices are multiplied pairwise in a tree reduction. As the recursion unwinds, the entry and exit
    states of each product determine the state between its two factors.
    """
    if len(transfers) == 1:
        return [0, 0]
    pairs = list(zip(transfers[::2], transfers[1::2]))
    products = [(left[:, :, None] + right[None]).max(axis=1) for left, right in pairs]
    outer_states = find_best_boundary_states([*products, *transfers[2 * len(pairs) :]])
    states = []
    for (left, right), entry, exit_ in zip(pairs, outer_states, outer_states[1:]):
        states += [entry, int(np.argmax(left[entry] + right[:, exit_]))]
    return states + outer_states[len(pairs) :]


def _encode_in_chunks(
    large_docs: DataFrame, get_lattice: Callable[[], PieceLattice], chunk_chars: int
) -> DataFrame:
    """Encode large documents chunk by chunk, in parallel.

    Only a document's small transfer matrices are gathered in one task, until its ids are reassembled into one row.
    """

    @arrow_udf(_CHUNKS_SQL_TYPE)
    def split_texts(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _split_into_chunks(get_lattice(), text.as_py(), chunk_chars)
                for text in batch
            ],
            _CHUNKS_ARROW_TYPE,
        )

    @arrow_udf("ARRAY<ARRAY<DOUBLE>>")
    def compute_transfer_matrices(
        batch: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        rows = zip(batch, entries.to_pylist(), exits.to_pylist())
        matrices = [
            get_lattice().transfer(chunk.as_py(), *states).tolist()
            for chunk, *states in rows
        ]
        return pa.array(matrices, pa.list_(pa.list_(pa.float64())))

    @arrow_udf("ARRAY<INT>")
    def find_best_paths(batch: pa.Array) -> pa.Array:
        paths = [
            find_best_boundary_states(
                [np.array(matrix.as_py()) for matrix in transfers]
            )
            for transfers in batch
        ]
        return pa.array(paths, pa.list_(pa.int32()))

    @arrow_udf("ARRAY<INT>")
    def backtrack_chunks(
        batch: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        paths = []
        for row_slice in slice_by_bytes(batch, _TEXT_BYTES_PER_BATCH):
            paths += get_lattice().trace(
                *(column[row_slice].to_pylist() for column in (batch, entries, exits))
            )
        return pa.array(paths, pa.list_(pa.int32()))

    def collect_in_chunk_order(column: str) -> Column:
        return sort_array(collect_list(struct("chunk_no", column)))[column]

    doc_keys = ["row_no", "doc_id", "digest"]
    chunk_keys = ["row_no", "chunk_no"]
    numbered_df = large_docs.withColumn("row_no", monotonically_increasing_id())
    exploded_df = numbered_df.select(
        *doc_keys, posexplode_outer(split_texts("text")).alias("chunk_no", "parts")
    )
    chunks_df = checkpoint(
        exploded_df.select(*doc_keys, "chunk_no", "parts.*")
    ).repartition(*chunk_keys)

    matrices_df = chunks_df.select(
        *chunk_keys,
        compute_transfer_matrices("chunk", "entries", "exits").alias("matrix"),
    )
    paths_df = (
        matrices_df.groupBy("row_no")
        .agg(collect_in_chunk_order("matrix").alias("run"))
        .select("row_no", find_best_paths("run").alias("path"))
    )
    exit_states_expr = (
        "posexplode_outer(slice(path, 2, size(path))) AS (chunk_no, leaves)"
    )
    boundary_states_df = paths_df.selectExpr(
        "row_no", "path", exit_states_expr
    ).selectExpr(*chunk_keys, "path[chunk_no] AS enters", "leaves")
    ids = backtrack_chunks("chunk", expr("entries[enters]"), expr("exits[leaves]"))
    encoded_chunks_df = chunks_df.join(boundary_states_df, chunk_keys).select(
        *doc_keys, "chunk_no", ids.alias("ids")
    )
    return (
        encoded_chunks_df.groupBy(*doc_keys)
        .agg(flatten(collect_in_chunk_order("ids")).alias("ids"))
        .drop("row_no")
    )


def _split_into_chunks(
    lattice: PieceLattice, text: str, chunk_chars: int
) -> list[dict]:
    """Split text at fixed offsets. The states at a boundary are the exits of one chunk and the entries of the next."""
    text = lattice.processor.normalize(text)
    chunks, chunk_start, entries = [], 0, [(0, lattice.unknown)]
    for boundary in range(chunk_chars, len(text), chunk_chars):
        states = lattice.states_at(text, boundary)
        exits = [(start - chunk_start, piece) for start, _, piece in states]
        chunks.append(
            {"chunk": text[chunk_start:boundary], "entries": entries, "exits": exits}
        )
        chunk_start, entries = boundary, [
            (end - boundary, piece) for _, end, piece in states
        ]
    return [
        *chunks,
        {
            "chunk": text[chunk_start:],
            "entries": entries,
            "exits": [(len(text) - chunk_start, lattice.unknown)],
        },
    ]


def _validate_encoding_config(
    processor: SentencePieceProcessor, chunk_chars: int
) -> None:
    if not processor.is_byte(processor.piece_to_id("<0x00>")):
        raise ValueError(
            "The model has no byte fallback, so it would lose the characters that it does not know."
        )
    min_chunk_chars = 2 * max(
        len(processor.id_to_piece(piece)) for piece in range(processor.get_piece_size())
    )
    if chunk_chars < min_chunk_chars:
        raise ValueError(
            f"A chunk must hold two of the longest pieces: {min_chunk_chars} characters."
        )


class _PieceDecoder:
    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self._unknown = processor.unk_id()
        self._prefix = (
            b" " if processor.normalize("a").startswith(_SPACE_SYMBOL) else b""
        )

        def decode_piece(piece: int) -> bytes:
            if processor.is_byte(piece):
                return bytes([int(processor.id_to_piece(piece)[1:-1], 16)])
            if processor.is_control(piece) or processor.is_unknown(piece):
                return processor.decode([piece]).encode()
            return processor.id_to_piece(piece).replace(_SPACE_SYMBOL, " ").encode()

        self._spellings = pa.array(
            map(decode_piece, range(processor.get_piece_size())), pa.binary()
        )

    def spell(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._unknown
        ).astype(np.int32)
        data, piece_offsets = flatten_binary(self._spellings.take(valid_ids))
        decoded_texts = to_binary_array(data, piece_offsets[offsets]).to_pylist()
        return pa.array(
            [text.removeprefix(self._prefix) for text in decoded_texts], pa.binary()
        )
