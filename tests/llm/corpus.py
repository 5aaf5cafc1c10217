"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe.operators.reshape import create_small_df

Doc = tuple[int | None, str | None]

# Names that operators use for output columns, temporary columns and lambda variables.
CONFLICTING_COLUMNS = "_work _salt count score kept spans removed fingerprint node shard slot ids words body value a.b".split()


def make_random_text(seed: int, n_words: int, vocab_size: int = 400) -> str:
    """Generate seeded random text from a fixed synthetic vocabulary."""
    syllables = "ka to mi re su la no vi en ar ou th é ing ch ü be do fa gu".split()
    word_ids = random.Random(seed).choices(range(vocab_size), k=n_words)
    return " ".join(
        syllables[word_id % 20] + syllables[word_id // 20 % 20] + "x" * (word_id // 400)
        for word_id in word_ids
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_DOCS: list[Doc] = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "One"),
    (904, "\ufeff😀 non\xa0breaking\u2003spaces \x00 \x1c ÉÈ 漢字"),
    (905, make_random_text(905, 30_000, 1200)),
    (906, make_random_text(906, 40)),
    (906, make_random_text(906, 40)),
    (None, make_random_text(907, 40)),
    (-(2**63), make_random_text(908, 25)),
    (2**63 - 1, make_random_text(908, 25)),
]


def drop_null_ids(docs: Iterable[Doc]) -> list[Doc]:
    return [doc for doc in docs if doc[0] is not None]


def make_documents_df(spark: SparkSession, docs: Sequence[Doc]) -> DataFrame:
    """Build a multi-partition documents DataFrame with NULL metadata and conflicting column names."""
    extra_columns = {
        "lang": lit(None).cast("string"),
        "source": lit(None).cast("string"),
    }
    extra_columns |= {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return (
        create_small_df(spark, docs, "doc_id BIGINT, text STRING")
        .repartition(3)
        .withColumns(extra_columns)
    )


def write_corpus(
    spark: SparkSession, folder, docs: Sequence[Doc], trusted: Iterable[int] = ()
) -> str:
    """Write the ``documents`` and ``labels`` tables in the layout the jobs expect."""
    make_documents_df(spark, docs).write.parquet(f"{folder}/documents.parquet")
    labels = [*((doc_id, 1) for doc_id in trusted), (None, 1), (-5, None)]
    create_small_df(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def format_spans(spans: Iterable[tuple[int, int, str, int]]) -> str:
    """Sort ``(start, kind rank, kind, end)`` spans and format them as they appear in reports."""
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
