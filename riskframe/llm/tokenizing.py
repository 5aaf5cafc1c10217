"""Tokenizes full texts using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length
from tokenizers import Tokenizer

from riskframe.llm.batches import (
    to_binary_array,
    slice_by_bytes,
    flatten_binary,
    broadcast_with_worker_cache,
    iter_with_memory_release,
)
from riskframe.llm.documents import select_id_and_text
from riskframe.llm.unit_cache import TokenizationCache

_TEXT_BYTES_PER_BATCH = 2 << 20
# (left, right) character classes: most tokenizers never merge a left character with a following right character.
_BOUNDARY_CHAR_CLASSES = (
    (string.ascii_letters + string.digits + string.punctuation, string.whitespace),
    (string.ascii_letters, string.punctuation.replace("|", "")),
)
# UTF-8 lead bytes of U+00C0 to U+07FF (accented Latin through Arabic), a range that contains no whitespace.
_ALPHABET_LEAD_BYTES = (0xC3, 0xDF)


def get_token_id_dtype(tokenizer_path: str, eos_id: int) -> np.dtype:
    """Return the smallest little-endian unsigned dtype, 16 or 32 bits, that fits every token id."""
    max_id = max(eos_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
    return np.dtype("<u2" if max_id < 2**16 else "<u4")


def tokenize(
    docs: DataFrame, tokenizer_path: str, eos_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Return ``doc_id`` and ``ids``, the full text's token ids followed by ``eos_id``, packed as ``id_dtype`` bytes."""
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, TextEncoder, Path(tokenizer_path).read_bytes()
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _TEXT_BYTES_PER_BATCH):
                ids, offsets = get_encoder().encode(batch["text"][row_slice])
                ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
                packed = to_binary_array(
                    ids_with_eos, offsets + np.arange(len(offsets))
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": packed}
                )

    return select_id_and_text(docs).mapInArrow(
        lambda batches: iter_with_memory_release(encode_batches(batches)),
        "doc_id BIGINT, ids BINARY",
    )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens``, which includes one EOS token per document."""
    one_byte_tokens = tokenize(docs, tokenizer_path, 0, np.dtype(np.uint8))
    return one_byte_tokens.select(
        "doc_id", length("ids").cast("bigint").alias("n_tokens")
    )


class TextEncoder:
    """Produces the same ids as the underlying tokenizer, but only calls it for words that are not yet cached.

    Word-level caching is only valid if the tokenizer splits at the same boundaries. Otherwise texts are not split.
    """

    def __init__(self, model: bytes) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separate = np.zeros(1 << 16, bool)
        for left_chars, right_chars in _BOUNDARY_CHAR_CLASSES:
            self._separate[
                [
                    ord(left) << 8 | ord(right)
                    for left, right in product(left_chars, right_chars)
                ]
            ] = True
        self.cuts_words = self._splits_at_every_cut()
        self._cache = TokenizationCache(self._encode_each)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets of each text's ids."""
        data, offsets = flatten_binary(texts)
        return self._cache.encode(data, offsets, self._cuts(data) & self.cuts_words)

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            segments.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        split_mask = self._separate.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        split_mask[1:] |= (
            (data[:-2] >= _ALPHABET_LEAD_BYTES[0])
            & (data[:-2] <= _ALPHABET_LEAD_BYTES[1])
            & (data[2:] == ord(" "))
        )
        return split_mask

    def _splits_at_every_cut(self) -> bool:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        for token in self._tokenizer.get_added_tokens_decoder().values():
            has_boundary = self._cuts(
                np.frombuffer(token.content.encode(), np.uint8)
            ).any()
            if has_boundary or token.lstrip or token.rstrip or token.single_word:
                return False

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        pairs = [
            pair
            for left_chars, right_chars in (*_BOUNDARY_CHAR_CLASSES, ("éßя×", " "))
            for pair in product(left_chars, right_chars)
        ]
        return pre_tokenizer is not None and all(
            pre_tokenize(f"a{left}{right}a")
            == pre_tokenize(f"a{left}") + pre_tokenize(f"{right}a")
            for left, right in pairs
        )
