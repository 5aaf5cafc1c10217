"""End-to-end pipeline tests with injected test cases. All texts and the email address are synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from riskframe.llm import jobs
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    write_corpus,
    make_random_text,
    make_documents_df,
)
from tests.support import get_file_mtimes, rows


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = {doc_id: make_random_text(doc_id, 200) for doc_id in range(1, 40)}
    passage = " ".join(clean[2].split()[50:110])
    injected = {
        50: " ".join(f"{word}###" for word in make_random_text(50, 300).split()),
        51: clean[1],
        52: f"{make_random_text(52, 80)} {passage} {make_random_text(53, 80)}",
        54: f"{make_random_text(54, 80)} kim@mail.example {make_random_text(55, 80)}",
    }
    docs = [*clean.items(), *injected.items(), *EDGE_CASE_DOCS]
    data_dir = write_corpus(spark, tmp_path, docs, trusted=[*range(1, 30), 905])
    output_dir = tmp_path / "run"
    plan = rows(corpus_pipeline.run(spark, data_dir, str(output_dir)))

    stage_dfs = [
        spark.read.parquet(str(output_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == make_documents_df(spark, []).dtypes for df in stage_dfs)
    filtered, doc_deduped, passage_deduped, redacted = (
        df.collect() for df in stage_dfs
    )
    min_id, max_id = -(2**63), 2**63 - 1
    assert sorted(row.doc_id for row in filtered) == [
        min_id,
        *clean,
        51,
        52,
        54,
        905,
        906,
        906,
        max_id,
    ]
    assert sorted(row.doc_id for row in doc_deduped) == [
        min_id,
        *clean,
        52,
        54,
        905,
        906,
    ]

    expected = {row.doc_id: row.text for row in doc_deduped} | {
        52: f"{make_random_text(52, 80)} {make_random_text(53, 80)}"
    }
    assert {row.doc_id: row.text for row in passage_deduped} == expected
    expected[54] = f"{make_random_text(54, 80)} [EMAIL] {make_random_text(55, 80)}"
    assert {
        row.doc_id: row.text for row in redacted
    } == expected and expected.items() >= clean.items()
    assert {row[name] for row in redacted for name in CONFLICTING_COLUMNS} == {"extra"}
    assert {piece[0] for piece in plan} == set(expected)

    mtimes = get_file_mtimes(output_dir)
    assert (
        rows(corpus_pipeline.run(spark, data_dir, str(output_dir))) == plan
        and get_file_mtimes(output_dir) == mtimes
    )


def test_redaction_recomputes_text_length(spark):
    docs = make_documents_df(spark, [(1, "to kim@mail.example"), (2, None)]).withColumn(
        "n_chars", lit(19).cast("bigint")
    )
    assert rows(corpus_pipeline.redact(spark, docs, "").select("text", "n_chars")) == [
        (None, None),
        ("to [EMAIL]", 10),
    ]


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "job", [jobs.personal_data, jobs.rendezvous_shards, jobs.quality_verdicts]
)
def test_sql_only_jobs_use_no_python_udfs(spark, small_dir, job, capsys):
    job(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )
