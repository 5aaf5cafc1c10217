"""Parse and validate delivered CSV files from a landing table with one row per line.

The table has ``line_id``, ``file_name``, ``line_no`` and ``line_text``; line 1 of a file is its header.
Lines are validated independently, so one large file parallelises as well as many small ones.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskframe.functions.csv_fields import (
    infer_column_type,
    split_fields,
    cast_field_strict,
    null_if_missing,
    unquote_field,
)
from riskframe.functions.literals import array, quote, text
from riskframe.operators.cleaning import with_derived_columns
from riskframe.operators.columns import aggregate
from riskframe.sources.folders import write_atomically

GOOD, BAD, SKIPPED = "good", "bad", "skipped"

_LINE_COLUMNS = ("line_id", "file_name", "line_no")
_IS_RECORD = "line_no != 1 AND line_text != ''"
_HEADER_MISMATCH_REASON = "'the header of the file differs from the declared columns'"
_UNQUOTED_FIELDS = (
    f"transform({split_fields('line_text')}, field -> {unquote_field('field')})"
)


def parse_lines(
    lines: DataFrame, types: Mapping[str, str], required_cols: tuple[str, ...]
) -> DataFrame:
    """Parse each line into typed columns where possible, and add its validation status as ``verdict``.

    Headers and empty lines are skipped, and short lines are padded with NULL. A record is invalid if it has
    too many fields, a value that cannot be cast to its column type, or a NULL in ``required_cols``. Only
    invalid records and mismatched headers keep their ``line_text`` and have a ``reason``. ``lines`` may
    be a streaming DataFrame.
    """
    fields_expr = (
        f"transform({_UNQUOTED_FIELDS}, field -> {null_if_missing('field')}) AS _fields"
    )
    raw_exprs = {
        name: f"get(_fields, {position})" for position, name in enumerate(types)
    }
    typed_df = lines.selectExpr(
        *_LINE_COLUMNS,
        "line_text",
        fields_expr,
        f"{_header_mismatch_expr(types)} AS _foreign",
    ).selectExpr(
        "*",
        *(
            f"{cast_field_strict(raw_expr, types[name])} AS {quote(name)}"
            for name, raw_expr in raw_exprs.items()
        ),
    )

    rejection_rules = {
        f"size(_fields) > {len(types)}": f"more than {len(types)} fields"
    }
    rejection_rules |= {
        f"{raw_expr} IS NOT NULL AND {quote(name)} IS NULL": f"{name} is not a valid {types[name]}"
        for name, raw_expr in raw_exprs.items()
        if types[name] != "STRING"
    }
    rejection_rules |= {
        f"{quote(name)} IS NULL": f"{name} is missing" for name in required_cols
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {text(reason)}"
        for condition, reason in rejection_rules.items()
    )
    reason = f"CASE WHEN {_IS_RECORD} THEN CASE {when_clauses} END WHEN _foreign THEN {_HEADER_MISMATCH_REASON} END"
    return typed_df.selectExpr("*", f"{reason} AS reason").selectExpr(
        *_LINE_COLUMNS,
        f"if({_IS_RECORD}, if(reason IS NULL, '{GOOD}', '{BAD}'), '{SKIPPED}') AS verdict",
        "reason",
        "if(reason IS NULL, NULL, line_text) AS line_text",
        *map(quote, types),
    )


def parse_files(
    lines: DataFrame, types: Mapping[str, str], required_cols: tuple[str, ...]
) -> DataFrame:
    """Like ``parse_lines``, after checking each file's header against the declared columns.

    Under another header the fields could mean anything, so all records of such a file are bad.
    """
    mismatched_headers = lines.filter(_header_mismatch_expr(types))
    if mismatched_headers.isEmpty():
        return parse_lines(lines, types, required_cols)
    mismatched_files = mismatched_headers.select("file_name")
    rejected_df = lines.join(mismatched_files, "file_name", "left_semi").selectExpr(
        *_LINE_COLUMNS,
        f"if({_IS_RECORD}, '{BAD}', '{SKIPPED}') AS verdict",
        f"if({_IS_RECORD}, {_HEADER_MISMATCH_REASON}, NULL) AS reason",
        f"if({_IS_RECORD}, line_text, NULL) AS line_text",
    )
    parsed_df = parse_lines(
        lines.join(mismatched_files, "file_name", "left_anti"), types, required_cols
    )
    return parsed_df.unionByName(rejected_df, allowMissingColumns=True)


def apply_header_validation(parsed_df: DataFrame) -> DataFrame:
    """Apply the header validation of ``parse_files`` to stored ``parse_lines`` output.

    In a stream, a file's header may arrive after its records, so the file can only be rejected at read time.
    """
    mismatched_files = parsed_df.filter(
        f"verdict = '{SKIPPED}' AND reason IS NOT NULL"
    ).select("file_name")
    if mismatched_files.isEmpty():
        return parsed_df
    flagged_df = parsed_df.join(
        with_derived_columns(mismatched_files.distinct(), {"_foreign": "true"}),
        "file_name",
        "left",
    )
    is_rejected = f"_foreign AND verdict != '{SKIPPED}'"
    override_exprs = {
        "reason": f"if({is_rejected}, {_HEADER_MISMATCH_REASON}, reason)",
        "verdict": f"if({is_rejected}, '{BAD}', verdict)",
    }
    return with_derived_columns(flagged_df, override_exprs).select(
        *map(quote, parsed_df.columns)
    )


def write_partitioned_by_verdict(parsed_df: DataFrame, path: str) -> DataFrame:
    """Write parsed lines to Parquet in one pass, partitioned by ``verdict``, and read them back."""
    spark = parsed_df.sparkSession
    write_atomically(spark, path, parsed_df.write.partitionBy("verdict").parquet)
    return spark.read.schema(parsed_df.schema).parquet(path)


def good_records(parsed_df: DataFrame) -> DataFrame:
    """Return the ``line_id`` and typed values of each valid record."""
    valid_df = parsed_df.filter(col("verdict") == GOOD)
    return valid_df.drop("file_name", "line_no", "verdict", "reason", "line_text")


def quarantined(parsed_df: DataFrame) -> DataFrame:
    """Return the raw text of each invalid record, with its file, line number and rejection reason."""
    return parsed_df.filter(col("verdict") == BAD).select(
        *_LINE_COLUMNS, "reason", "line_text"
    )


def infer_file_types(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all of its values.

    Values are pre-aggregated by file, field count and position before being joined to the headers, so the
    join that drops lines with extra fields handles only a few rows per file, regardless of file size.
    """
    records = lines.filter(_IS_RECORD).selectExpr(
        "file_name", f"{split_fields('line_text')} AS fields"
    )
    exploded_df = records.selectExpr(
        "file_name",
        "size(fields) AS width",
        "posexplode_outer(fields) AS (place, field)",
    )
    values = with_derived_columns(
        with_derived_columns(exploded_df, {"field": unquote_field("field")}),
        {"value": null_if_missing("field")},
    )
    field_aggs = {
        "n_lines": "count(1)",
        "n_present": "count(value)",
        "sql_type": infer_column_type("value"),
    }
    field_stats = aggregate(values, ["file_name", "width", "place"], field_aggs)

    headers = lines.filter("line_no = 1").selectExpr(
        "file_name", f"{_UNQUOTED_FIELDS} AS names"
    )
    header_widths = headers.selectExpr("file_name", "size(names) AS header_width")
    valid_field_stats = field_stats.join(header_widths, "file_name").filter(
        "width <= header_width"
    )
    column_aggs = {
        "n_lines": "sum(n_lines)",
        "n_present": "sum(n_present)",
        "has_text": "bool_or(sql_type = 'STRING')",
        "all_integers": "bool_and(sql_type = 'BIGINT')",
    }
    columns_df = headers.selectExpr(
        "file_name", "posexplode(names) AS (place, column_name)"
    )
    column_stats = columns_df.join(
        aggregate(valid_field_stats, ["file_name", "place"], column_aggs),
        ["file_name", "place"],
        "left",
    )
    # Every record has a first field, so the maximum per-column line count equals the file's record count.
    summary = with_derived_columns(
        column_stats,
        {"n_records": "coalesce(max(n_lines) OVER (PARTITION BY file_name), 0)"},
    )
    return summary.selectExpr(
        "file_name",
        "place + 1 AS position",
        "column_name",
        "CASE WHEN has_text THEN 'STRING' WHEN all_integers AND n_present = n_records THEN 'BIGINT' "
        "ELSE 'DOUBLE' END AS inferred_type",
        "n_records",
        "n_records - coalesce(n_present, 0) AS n_missing",
    )


def _header_mismatch_expr(types: Mapping[str, str]) -> str:
    return f"line_no = 1 AND transform({_UNQUOTED_FIELDS}, name -> lower(name)) != {array(map(text, types), 'STRING')}"
