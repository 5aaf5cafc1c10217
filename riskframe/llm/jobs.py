"""Predefined corpus jobs. Each applies one operator to a full table in a data directory and returns a report."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from riskframe.errors import MissingInputError
from riskframe.llm import pii_candidates, secret_scan
from riskframe.llm.documents import TEXT_OR_EMPTY, select_id_and_text
from riskframe.llm.expressions import split_words
from riskframe.llm.neighbours import find_nearest_neighbours
from riskframe.llm.packing import pack_sequences
from riskframe.llm.pii import redact_pii, starter_model
from riskframe.llm.quality import fit_ngram_weights, score_quality
from riskframe.llm.sentence_pieces import encode_pieces
from riskframe.llm.sharding import assign_shards, rendezvous_shard
from riskframe.llm.simhash import find_near_duplicate_groups
from riskframe.llm.spans import format_spans
from riskframe.llm.substrings import WINDOW_WORDS, remove_repeated_passages
from riskframe.llm.token_files import (
    read_token_files,
    with_stream_offsets,
    write_token_files,
)
from riskframe.llm.tokenizing import count_tokens
from riskframe.sources.tables import read_raw_table
from riskframe.workspace import resolve_output_folder

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 1
NUM_SHARDS = 24
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20

# DuckDB SQL equivalent of ``substring_dedup``, which compares the word windows directly.
SUBSTRING_DEDUP_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {WINDOW_WORDS - 1} FOLLOWING) AS phrase
    FROM numbered
), judged AS (
    SELECT *, place + {WINDOW_WORDS - 1} <= n_words
        AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS {WINDOW_WORDS - 1} PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(
            f"Name the folder that holds {filename}, as an argument or in TOKENIZER_DIR."
        )
    return os.path.join(directory, filename)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as high quality."""
    return (
        read_raw_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is a multiple of 20."""
    vectors = read_raw_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0), NUM_NEIGHBOURS
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Plan the training sequences for the tokens that ``token_files`` writes, with one row per document piece."""
    return pack_sequences(
        count_tokens(
            _read_documents(spark, data_dir),
            resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        )
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, and return word counts and a SHA-256 digest of the remaining words."""
    digest = f"sha2(concat_ws(' ', {split_words(TEXT_OR_EMPTY)}), 256) AS kept_sha256"
    return remove_repeated_passages(_read_documents(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", digest
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of those marked ``certain``."""
    redacted = redact_pii(_read_documents(spark, data_dir), starter_model(spark))
    certain_kinds = [
        generator.kind
        for generator in pii_candidates.CANDIDATE_GENERATORS
        if generator.certain
    ]
    return _build_span_report(redacted, certain_kinds, pii_candidates.KINDS)


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credentials, with counts of live secrets and widely copied examples.

    A document's owner is its ``source``, and each ``lang`` within a source is treated as a repository.
    """
    scanned = secret_scan.scan_secrets(
        _read_documents(spark, data_dir), owner="source", repository="lang"
    )
    certain_kinds = [
        detector.kind for detector in secret_scan.DETECTORS if detector.certain
    ]
    verdict_counts = [
        _count_spans(f"span.verdict = '{verdict}'", verdict)
        for verdict in ("live", "example")
    ]
    return _build_span_report(
        scanned, certain_kinds, secret_scan.KINDS, *verdict_counts
    )


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents by key to 24 equally weighted shards, and also report each one's shard if a 25th were added."""
    doc_stats = select_id_and_text(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "octet_length(text) + 8L AS size",
        "crc32(CAST(text AS BINARY)) AS text_crc32",
        "'key' AS law",
    )
    scaled_out_shard = rendezvous_shard(col("doc_id"), [1] * (NUM_SHARDS + 1))
    return assign_shards(doc_stats, [1] * NUM_SHARDS).withColumn(
        "grown_shard", scaled_out_shard
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as token ids, read the files back, and return each document's offset, length and checksum."""
    output_path = resolve_output_folder(spark, "token-files", output_dir)
    write_token_files(
        _read_documents(spark, data_dir),
        output_path,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    checksums = read_token_files(spark, output_path).selectExpr(
        "doc_id", "n_tokens", "crc32(ids) AS ids_crc32"
    )
    return with_stream_offsets(checksums).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and report whether decoding round-trips to the original text."""
    encoded = encode_pieces(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
    )
    return encoded.selectExpr(
        "doc_id", "CAST(size(ids) AS BIGINT) AS n_tokens", "ids", "round_trip"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics, score it against the trusted documents, and flag whether to keep it."""
    docs = select_id_and_text(_read_documents(spark, data_dir))
    return score_quality(
        docs, fit_ngram_weights(docs, read_trusted_ids(spark, data_dir))
    ).drop("text")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "documents")


def _count_spans(condition: str, name: str) -> str:
    return f"CAST(size(filter(spans, span -> {condition})) AS BIGINT) AS n_{name}"


def _build_span_report(
    detections: DataFrame,
    certain_kinds: Sequence[str],
    kinds: Sequence[str],
    *extra_exprs: str,
) -> DataFrame:
    return detections.selectExpr(
        "doc_id",
        *(
            _count_spans(f"span.certain AND span.kind = '{kind}'", kind)
            for kind in certain_kinds
        ),
        f"sha2({format_spans('filter(spans, span -> span.certain)', kinds)}, 256) AS base_sha256",
        f"{format_spans('spans', kinds)} AS spans",
        *extra_exprs,
    )
