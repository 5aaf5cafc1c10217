"""Tests that CSV schema inference accounts for every value while parsing only a few lines."""

import pytest

from riskframe.sources import csv_files

# Synthetic lines, some malformed, mapped to the types inferred for two otherwise integer columns.
UNSAMPLED_LINE_CASES = {
    "3,4,x": ("bigint", "bigint"),
    '"3",9223372036854775807,"a ""b"", c"': ("bigint", "bigint"),
    "3,9223372036854775808,x": ("bigint", "double"),
    "NA,4.5e3,x": ("double", "double"),
    '-inf," 4",x': ("double", "string"),
    '"3,4",5': ("string", "bigint"),
    "3": ("bigint", "double"),
    " \t": ("bigint", "bigint"),
    "A,b,note": ("string", "string"),
}


@pytest.mark.parametrize("line", UNSAMPLED_LINE_CASES)
def test_inference_accounts_for_line_outside_sample(spark, tmp_path, line):
    (tmp_path / "first.csv").write_text("A,b,note\n" + "1,2,x\n" * 1_500 + f"{line}\n")
    (tmp_path / "second.csv").write_text("note,b,a\n" + "x,2,1\n" * 1_500)
    dtypes = dict(csv_files.read_csv(spark, str(tmp_path)).dtypes)
    assert (dtypes["a"], dtypes["b"], dtypes["note"]) == (
        *UNSAMPLED_LINE_CASES[line],
        "string",
    )


def test_lines_matching_sampled_schema_are_not_parsed(spark, tmp_path, monkeypatch):
    original_summarise = csv_files.summarise_columns
    parsed_counts = []

    def summarise_spy(records_df, *args, **kwargs):
        parsed_counts.append(records_df.count())
        return original_summarise(records_df, *args, **kwargs)

    monkeypatch.setattr(csv_files, "summarise_columns", summarise_spy)
    (tmp_path / "table.csv").write_text(
        "a,b,note\n" + '1,2.5,x\n-1,NA,"y, z"\n' * 2_500 + "1,1e,x\n"
    )
    assert csv_files.read_csv(spark, str(tmp_path)).dtypes == [
        ("a", "bigint"),
        ("b", "string"),
        ("note", "string"),
    ]
    assert parsed_counts == [1_000, 2]


def test_detects_unsampled_string_despite_special_characters_in_header_and_values(
    spark, tmp_path
):
    (tmp_path / "table.csv").write_text(
        "A note,Sum (net),value\n" + "x,1,2\n" * 1_500 + "x\uffffy,many,2\n", "utf-8"
    )
    assert [dtype for _, dtype in csv_files.read_csv(spark, str(tmp_path)).dtypes] == [
        "string",
        "string",
        "bigint",
    ]
