"""Tests for table reads, CSV delivery parsing, atomic writes and keyed table upserts."""

import json
import math
import shutil
from types import SimpleNamespace

import pytest

from riskframe.errors import (
    MissingInputError,
    OutputExistsError,
    RiskframeError,
    InvalidDataError,
)
from riskframe.operators.reshape import create_small_df
from riskframe.sources import folders
from riskframe.sources.csv_files import read_csv, write_csv
from riskframe.sources.deliveries import (
    good_records,
    infer_file_types,
    parse_files,
    parse_lines,
    quarantined,
    apply_header_validation,
)
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.schemas import SOURCE_TABLES
from riskframe.sources.tables import load_sources, read_raw_table, read_table
from riskframe.workspace import (
    map_concurrently,
    resolve_output_folder,
    get_shared_folder,
)
from tests.support import assert_same_rows, rows

LINE_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, line_text STRING"


def make_csv_lines_df(spark, **files):
    lines = [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(content, 1)
    ]
    return create_small_df(
        spark, [(line_id, *line) for line_id, line in enumerate(lines, 1)], LINE_SCHEMA
    )


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_csv_round_trip_preserves_rows_with_declared_schema(
    spark, rough_dir, tmp_path, name
):
    write_csv(read_raw_table(spark, rough_dir, name), str(tmp_path / f"{name}.csv"))
    assert_same_rows(
        read_table(spark, str(tmp_path), name), read_table(spark, rough_dir, name)
    )


def test_schema_inference_handles_null_markers_and_respects_declared_types(
    spark, tmp_path
):
    path = tmp_path / "table.csv"
    path.write_text(
        'ID,Gappy,Amount,Blank,Kind,Status\n1,NA,inf,,XNA,0\n2,"7",1e3,null, x ,1\n'
    )
    df = read_csv(spark, str(path), {"status": "STRING"})
    assert df.columns == ["id", "gappy", "amount", "blank", "kind", "status"]
    assert [sql_type for _, sql_type in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "double",
        "string",
        "string",
    ]
    assert rows(df) == [
        (1, None, math.inf, None, "XNA", "0"),
        (2, 7.0, 1000.0, None, " x ", "1"),
    ]


def test_declared_integer_column_accepts_zero_fraction(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text("month\n-18.0\n20\nNA\n")
    assert rows(read_csv(spark, str(path), {"month": "INT"})) == [
        (None,),
        (-18,),
        (20,),
    ]


# Synthetic, intentionally malformed files.
@pytest.mark.parametrize(
    ("content", "message"),
    [
        ("id,x,y\n2,1,5,7\n", "b.csv has a record of 4 fields under a header of 3"),
        (
            'id,x,y\n1,"two\nlines",3\n2,1,5,,7\n',
            "b.csv has a record of 5 fields under a header of 3",
        ),
        ('id,x,y\n1,"open,3\n2,1,5\n', "never closed"),
        ("id,x,z\n2,1,5\n", r"differ in the columns \['y', 'z'\]"),
        ("id,x,X\n2,1,5\n", "names a column twice"),
    ],
)
def test_read_csv_rejects_malformed_files(spark, tmp_path, content, message):
    (tmp_path / "a.csv").write_text("id,x,y\n1,2,3\n")
    (tmp_path / "b.csv").write_text(content)
    with pytest.raises(InvalidDataError, match=message):
        read_csv(
            spark, str(tmp_path), dict.fromkeys(("id", "x", "y"), "STRING")
        ).select("id").collect()


def test_read_csv_preserves_quoted_newlines_and_commas_and_pads_short_records(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        'id,note\n1,"two\nlines, ""quoted"", and more"\n2\n'
    )
    (tmp_path / "b.csv").write_text('id,note\n3,"a,b,c"\n4,5" disk\n5\n')
    expected_notes = ['two\nlines, "quoted", and more', None, "a,b,c", '5" disk', None]
    assert rows(read_csv(spark, str(tmp_path))) == list(enumerate(expected_notes, 1))


def test_csv_without_multiline_records_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id,note\n" + "".join(f'{row_id},"a,b"\n' for row_id in range(2_000))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    ids, partition_ids = zip(
        *rows(read_csv(session, str(tmp_path)).selectExpr("id", "spark_partition_id()"))
    )
    assert ids == tuple(range(2_000)) and len(set(partition_ids)) > 1


def test_load_sources_reports_missing_folder_or_application_table(spark, tmp_path):
    with pytest.raises(MissingInputError, match="No data folder"):
        load_sources(spark, str(tmp_path / "nowhere"))
    with pytest.raises(MissingInputError, match="application_train"):
        load_sources(spark, str(tmp_path))


def test_every_record_is_returned_or_quarantined_with_reason(spark):
    # Synthetic, intentionally malformed files.
    lines_df = make_csv_lines_df(
        spark,
        usual=["ID,x", "1,2.5", "", "2", "3,4,5", "4,five", ",6"],
        swapped=["x,id", "7,8"],
    )
    parsed_df = parse_files(lines_df, {"id": "BIGINT", "x": "DOUBLE"}, ("id",))
    assert rows(good_records(parsed_df)) == [(2, 1, 2.5), (4, 2, None)]
    assert rows(quarantined(parsed_df).drop("line_id")) == [
        (
            "swapped",
            2,
            "the header of the file differs from the declared columns",
            "7,8",
        ),
        ("usual", 5, "more than 2 fields", "3,4,5"),
        ("usual", 6, "x is not a valid DOUBLE", "4,five"),
        ("usual", 7, "id is missing", ",6"),
    ]
    stream_parsed_df = apply_header_validation(
        parse_lines(lines_df, {"id": "BIGINT", "x": "DOUBLE"}, ("id",))
    )
    for selector in (good_records, quarantined):
        assert rows(selector(stream_parsed_df).drop("line_text")) == rows(
            selector(parsed_df).drop("line_text")
        )


def test_infers_types_per_file_using_its_header(spark):
    lines_df = make_csv_lines_df(
        spark, narrow=["a", "1", "2,too long"], wide=['b,"c,d"', "x,1", "y"]
    )
    assert rows(infer_file_types(lines_df)) == [
        ("narrow", 1, "a", "BIGINT", 1, 0),
        ("wide", 1, "b", "STRING", 2, 0),
        ("wide", 2, "c,d", "DOUBLE", 2, 1),
    ]


def test_atomic_write_allows_retry_after_failure_and_rejects_overwrite(spark, tmp_path):
    path = str(tmp_path / "state.json")

    def write_then_fail(staging_path):
        spark.range(1).write.parquet(staging_path)
        raise OSError("storage went away")

    with pytest.raises(OSError, match="went away"):
        folders.write_atomically(spark, path, write_then_fail)
    folders.write_json(spark, path, {"mean": 0.1 + 0.2})
    with pytest.raises(OutputExistsError):
        folders.write_json(spark, path, {})
    assert (
        folders.read_json(spark, path)
        == json.loads((tmp_path / "state.json").read_text())
        == {"mean": 0.1 + 0.2}
    )


def test_keyed_table_preserves_upserts_across_compaction(spark, tmp_path):
    schema = create_small_df(spark, [], "k INT, x INT").schema
    table = KeyedTable(spark, str(tmp_path), ["k"], schema, bucket_rows=2)
    assert rows(table.read()) == []
    batches = [{1: 10, 2: 20}, {2: None, 3: 30}, {1: 11}, {}, {4: 40}]
    for version, batch in enumerate(batches):
        table.upsert(create_small_df(spark, batch.items(), schema), version)
    assert rows(table.changed_by(2)) == [(1, 11)] and rows(table.changed_by(4)) == [
        (4, 40)
    ]
    assert len(table.superseded()) == 4
    assert rows(table.read()) == [(1, 11), (2, None), (3, 30), (4, 40)]
    assert rows(
        table.read(
            create_small_df(spark, [(1,), (4,), (4,), (9,), (None,)], "k BIGINT")
        )
    ) == [(1, 11), (4, 40)]
    assert rows(table.read(create_small_df(spark, [], "k INT"))) == []


def test_small_upserts_avoid_full_rewrite_and_lookups_prune_buckets(
    spark, tmp_path, monkeypatch
):
    base_df = spark.range(5_000).selectExpr("id AS k", "0 AS x")
    table = KeyedTable(spark, str(tmp_path), ["k"], base_df.schema, bucket_rows=500)
    table.upsert(base_df, 0)
    for version in range(1, 7):
        table.upsert(
            create_small_df(spark, [(version, version)], base_df.schema), version
        )
    assert len(table.versions()) - len(
        table.superseded()
    ) <= 3 and "version-0." not in str(table.superseded())

    keys_df = create_small_df(spark, [(3,), (4_000,)], "k BIGINT")
    for max_listed_keys in (2, 1):
        monkeypatch.setattr(
            "riskframe.sources.keyed_table.MAX_LISTED_KEYS", max_listed_keys
        )
        assert rows(table.read(keys_df)) == [(3, 3), (4_000, 0)]
        assert (
            len(table.read(keys_df).inputFiles())
            <= 4
            < 16
            < len(table.read().inputFiles())
        )


def test_keyed_table_ignores_replays_and_uncommitted_versions(spark, tmp_path):
    first_df, second_df = (
        create_small_df(spark, [(1, x)], "k INT, x INT") for x in (10, 20)
    )
    table = KeyedTable(spark, str(tmp_path), ["k"], first_df.schema)
    table.upsert(first_df, 5)
    table.upsert(second_df, 5)
    table.upsert(second_df, 6)
    next(tmp_path.glob("version-6.*/_SUCCESS")).unlink()
    assert (table.versions(), rows(table.read())) == ([5], [(1, 10)])
    table.upsert(second_df, 6)
    assert rows(table.read()) == [(1, 20)]
    with pytest.raises(InvalidDataError, match="later than 4"):
        table.upsert(first_df, 4)


def test_output_folder_defaults_to_checkpoint_subdirectory(spark):
    assert resolve_output_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RiskframeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_map_concurrently_finishes_all_calls_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda x: completed.append(1 / x), range(20))
    assert len(completed) == 19
