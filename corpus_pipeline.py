"""Corpus pipeline: quality filtering, near-duplicate and substring deduplication, PII redaction and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output
of the previous stage. All stages except the last preserve their input columns. Edge cases are handled as
described in ``riskframe.llm``, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskframe.llm.documents import set_aside, restore_columns
from riskframe.llm.jobs import (
    WORD_TOKENIZER_FILE,
    resolve_tokenizer_path,
    read_trusted_ids,
)
from riskframe.llm.packing import pack_sequences
from riskframe.llm.pii import redact_pii, starter_model
from riskframe.llm.quality import fit_ngram_weights, score_quality
from riskframe.llm.simhash import drop_near_duplicates
from riskframe.llm.substrings import remove_repeated_passages
from riskframe.llm.tokenizing import count_tokens
from riskframe.sources.folders import exists, write_parquet
from riskframe.sources.tables import read_raw_table
from riskframe.workspace import resolve_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is NULL, too short, too repetitive or dissimilar to the trusted documents."""
    weights = fit_ngram_weights(docs, read_trusted_ids(spark, sf_dir))
    return restore_columns(score_quality(set_aside(docs), weights).filter("kept"), docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID. Texts with no words form one group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages after their first occurrence. Documents are kept even if no words remain."""
    return _recompute_lengths(
        restore_columns(remove_repeated_passages(set_aside(docs)), docs)
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. NULL texts and texts without PII are unchanged."""
    return _recompute_lengths(
        restore_columns(redact_pii(set_aside(docs), starter_model(spark)), docs)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences. A NULL or empty text yields only the EOS token."""
    return pack_sequences(
        count_tokens(docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("pii_redaction", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing plan.

    Each stage's output is written as Parquet under the stage name and read by the next, so ``pii_redaction``
    contains the final texts. Reusing an interrupted run's ``output_dir`` resumes after its last completed stage.
    """
    output_root = resolve_output_folder(spark, "corpus-pipeline", output_dir)
    docs = read_raw_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_root}/{name}"
        docs = (
            spark.read.parquet(path)
            if exists(spark, path)
            else write_parquet(stage(spark, docs, sf_dir), path)
        )
    return docs


def _recompute_lengths(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
