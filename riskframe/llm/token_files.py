"""Stores a tokenized corpus as frequency ranks, so that the most frequent tokens take a single byte.

A token folder contains:

- ``ranks.json``: the token ids in the corpus, sorted by descending frequency and then by ascending id.
- ``tokens``: files sorted by ascending ``doc_id``. Each document is a record of ``doc_id``, ``n_tokens`` and the
  Stream VByte ``control`` and ``data`` bytes of its ranks. Records are stored in Parquet so that Spark can commit
  them safely to any storage system, split them, and seek to a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskframe.llm import stream_vbyte
from riskframe.llm.batches import (
    to_binary_array,
    slice_by_bytes,
    flatten_binary,
    lengths_to_offsets,
    slice_by_size,
)
from riskframe.llm.tokenizing import get_token_id_dtype, tokenize
from riskframe.operators.ordering import running_totals
from riskframe.sources.folders import (
    write_atomically,
    read_json,
    require_path_absent,
    write_json,
)
from riskframe.workspace import checkpoint, scratch_table

_IDS_PER_BATCH = 1 << 19
_RECORD_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, control BINARY, data BINARY"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, eos_id: int
) -> None:
    """Tokenize each text once, append ``eos_id``, and write the token folder atomically.

    A NULL or empty text is stored as just ``eos_id``. Duplicate rows are stored consecutively, rows with a NULL
    id are dropped, and other columns are ignored. Empty input produces a folder with no records.
    """
    spark = docs.sparkSession
    id_dtype = get_token_id_dtype(tokenizer_path, eos_id)
    require_path_absent(spark, folder)
    with scratch_table(tokenize(docs, tokenizer_path, eos_id, id_dtype)) as tokens:
        ids_by_rank = _rank_ids_by_frequency(tokens, id_dtype)
        sorted_tokens = tokens.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id"
        )

        def write_files(staging_path: str) -> None:
            _encode_records(sorted_tokens, id_dtype, ids_by_rank).write.parquet(
                f"{staging_path}/tokens", compression="none"
            )
            write_json(spark, f"{staging_path}/ranks.json", ids_by_rank)

        write_atomically(spark, folder, write_files)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids``, the original token ids as little-endian 32-bit integers."""
    ids_by_rank = np.array(read_json(spark, f"{folder}/ranks.json"), "<u4")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["n_tokens"].to_numpy(), _IDS_PER_BATCH
            ):
                doc_ids, counts, control, data = batch[row_slice].columns
                ranks = stream_vbyte.decode(control, data, counts.to_numpy())
                ids = to_binary_array(
                    ids_by_rank.take(ranks), lengths_to_offsets(counts.to_numpy())
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids, "n_tokens": counts, "ids": ids}
                )

    records = spark.read.schema(_RECORD_SCHEMA).parquet(f"{folder}/tokens")
    return records.mapInArrow(
        decode_batches, "doc_id BIGINT, n_tokens BIGINT, ids BINARY"
    )


def with_stream_offsets(docs: DataFrame) -> DataFrame:
    """Add ``start``, the sum of ``n_tokens`` over preceding rows. Sorts by ``doc_id``, so omit ``ids`` if possible."""
    totals = running_totals(checkpoint(docs), ["doc_id"], ["n_tokens"])
    return totals.withColumn("start", expr("n_tokens_so_far - n_tokens")).drop(
        "n_tokens_so_far", "n_tokens_total"
    )


def _rank_ids_by_frequency(tokens: DataFrame, id_dtype: np.dtype) -> list[int]:
    """Return the token ids sorted by descending frequency and then by ascending id.

    Each task emits one count per id, and the collected result is bounded by the vocabulary size.
    """

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for row_slice in slice_by_bytes(
                batch["ids"], _IDS_PER_BATCH * id_dtype.itemsize
            ):
                counts = np.bincount(
                    flatten_binary(batch["ids"][row_slice])[0].view(id_dtype),
                    minlength=len(totals),
                )
                totals = counts + np.pad(totals, (0, len(counts) - len(totals)))
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "uses": totals[totals > 0]}
        )

    frequencies = (
        tokens.select("ids")
        .mapInArrow(count_ids, "id BIGINT, uses BIGINT")
        .groupBy("id")
        .sum("uses")
        .collect()
    )
    return [
        token_id
        for token_id, _ in sorted(frequencies, key=lambda row: (-row[1], row[0]))
    ]


def _encode_records(
    tokens: DataFrame, id_dtype: np.dtype, ids_by_rank: list[int]
) -> DataFrame:
    ranks_by_id = np.zeros(max(ids_by_rank, default=0) + 1, np.uint32)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(
                batch["ids"], _IDS_PER_BATCH * id_dtype.itemsize
            ):
                packed, byte_offsets = flatten_binary(batch["ids"][row_slice])
                offsets = byte_offsets // id_dtype.itemsize
                control, data = stream_vbyte.encode(
                    ranks_by_id.take(packed.view(id_dtype)), offsets
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "n_tokens": np.diff(offsets),
                        "control": control,
                        "data": data,
                    }
                )

    return tokens.mapInArrow(encode_batches, _RECORD_SCHEMA)
