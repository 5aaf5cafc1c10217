"""Read and write CSV files with headers, preserving field values exactly."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_csv, inline

from riskframe.errors import InvalidDataError
from riskframe.functions.csv_fields import (
    INFERRED_TYPES,
    infer_column_type,
    is_record,
    count_occurrences,
    has_unclosed_quote,
    matches_types_fast,
    cast_field,
    null_if_missing,
    strip_quoted_fields,
)
from riskframe.functions.literals import quote, text
from riskframe.operators.columns import aggregate, get_features, project
from riskframe.operators.reshape import summarise_columns, union_all
from riskframe.sources.folders import write_atomically

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Rows sampled for the initial type guess. Affects the cost of inference, never its result.
_INFERENCE_SAMPLE_ROWS = 1_000
# Pattern matching a line uses stack space for every field, so cap the field count.
_MAX_MATCHED_FIELDS = 400
# ``from_csv`` treats this character as a record terminator, but the file reader does not.
_PARSER_LINE_END = "\uffff"


class _Layout(NamedTuple):
    """The header and multiline mode that files must share to be read together."""

    header: tuple[str, ...]
    multi_line: bool


# Maps each layout to {file path: first line}.
_Layouts = Mapping[_Layout, Mapping[str, str]]


def read_csv_as_strings(
    spark: SparkSession, path: str, rename: Callable[[str], str] = str.lower
) -> DataFrame:
    """Read a CSV file or folder as string columns, resolving each file's columns by its own header.

    By default, Spark matches columns by position, drops extra fields and ends a record at a quoted newline.
    To avoid this, lines are first validated in a scan that parses no values. Extra fields, unclosed quotes
    and column mismatches between files raise ``InvalidDataError``. Only files with quoted newlines are read
    in multiline mode, which is not splittable.
    """
    return _read_layouts(spark, path, _group_files_by_layout(spark, path), rename)


def read_csv(
    spark: SparkSession, path: str, declared_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV like ``read_csv_as_strings``, with typed values and lowercase column names.

    Columns are matched to the SQL types in ``declared_types`` by name. Other columns have their type inferred
    from all their values, which costs an extra scan. Null markers are converted to NULL first, so an ``NA``
    never causes a numeric column to become STRING.
    """
    layouts = _group_files_by_layout(spark, path)
    raw_df = _read_layouts(spark, path, layouts, str.lower)
    string_df = project(
        raw_df, {column: null_if_missing(quote(column)) for column in raw_df.columns}
    )
    types = dict(declared_types or {})
    if undeclared_cols := [
        column for column in string_df.columns if column not in types
    ]:
        types |= _infer_from_lines(
            string_df, undeclared_cols, path, layouts
        ) or infer_types(string_df, undeclared_cols)
    return project(
        string_df,
        {
            column: cast_field(quote(column), types[column])
            for column in string_df.columns
        },
    )


def infer_types(string_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer BIGINT, DOUBLE or STRING for each of the given string columns."""
    types = dict.fromkeys(columns, "DOUBLE")
    if columns:
        value_exprs = {column: quote(column) for column in columns}
        summary = summarise_columns(
            string_df,
            value_exprs,
            {"sql_type": infer_column_type("value")},
            value_type="STRING",
        )
        types.update(summary.collect())
    return types


def save_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files, each with the exact feature names as its header."""
    df.toDF(*get_features(df)).write.csv(path, header=True, **CSV_OPTIONS)


def write_csv(df: DataFrame, path: str) -> None:
    """Atomically write a DataFrame as CSV with headers. Sort order is preserved across the part files."""
    write_atomically(
        df.sparkSession, path, lambda staging_path: save_csv(df, staging_path)
    )


def _read_layouts(
    spark: SparkSession, path: str, layouts: _Layouts, rename: Callable[[str], str]
) -> DataFrame:
    columns = [rename(name) for name in next(iter(layouts)).header]
    dfs = []
    for layout, (file, *_) in layouts.items():
        fields = {
            rename(name): f"_c{position}" for position, name in enumerate(layout.header)
        }
        if len(fields) < len(layout.header):
            raise InvalidDataError(f"The header of {file} names a column twice.")
        if fields.keys() != set(columns):
            raise InvalidDataError(
                f"{file} and another file differ in the columns {sorted(fields.keys() ^ columns)}."
            )
        df = _read_files(spark, _get_layout_paths(path, layouts, layout), layout)
        dfs.append(project(df, {name: fields[name] for name in columns}))
    return union_all(dfs)


def _infer_from_lines(
    string_df: DataFrame, columns: Sequence[str], path: str, layouts: _Layouts
) -> dict[str, str] | None:
    """Infer the same types as ``infer_types`` without parsing most records.

    Each line is checked against the types of an initial sample, and parsed only if it might widen one of them.
    Headers are excluded by matching their text, which is correct only if exactly one line per file is excluded.
    Returns None if the files cannot be checked line by line.
    """
    if any(
        layout.multi_line or len(layout.header) > _MAX_MATCHED_FIELDS
        for layout in layouts
    ):
        return None
    types = infer_types(string_df.limit(_INFERENCE_SAMPLE_ROWS), columns)
    aggs = {"sql_type": infer_column_type("value"), "n_lines": "count(1)"}
    column_by_header = dict(
        zip(map(str.lower, next(iter(layouts)).header), string_df.columns)
    )
    for layout, files in layouts.items():
        fields = {
            column_by_header[name.lower()]: f"_c{position}"
            for position, name in enumerate(layout.header)
        }
        header_literals = ", ".join(map(text, sorted(set(files.values()))))
        is_excluded = (
            f"value IN ({header_literals}) OR contains(value, {text(_PARSER_LINE_END)})"
        )
        matches_types = matches_types_fast(
            "value", [types.get(name, "STRING") for name in fields]
        )
        lines = string_df.sparkSession.read.text(
            _get_layout_paths(path, layouts, layout)
        )
        candidate_lines = lines.filter(
            f"{is_excluded} OR (NOT {matches_types} AND {is_record('value')})"
        )
        record = from_csv(
            "value",
            ", ".join(f"{field} STRING" for field in fields.values()),
            CSV_OPTIONS,
        )
        parsed_df = candidate_lines.select(
            expr(f"{is_excluded} AS set_aside"), inline(array(record))
        )
        value_exprs = {column: null_if_missing(fields[column]) for column in columns}
        summary = summarise_columns(
            parsed_df,
            value_exprs,
            aggs,
            ["set_aside"],
            ["set_aside"],
            value_type="STRING",
        )
        for row in summary.collect():
            if not row.set_aside:
                types[row.feature] = max(
                    types[row.feature], row.sql_type, key=INFERRED_TYPES.index
                )
            elif row.n_lines != len(files):
                return None
    return types


def _group_files_by_layout(spark: SparkSession, path: str) -> _Layouts:
    """Validate the files and group them by layout.

    Collects one row per file to the driver, no more than Spark's own file listing holds.
    """
    lines = spark.read.text(path).selectExpr(
        "value",
        "_metadata.file_path AS file",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        f"{strip_quoted_fields('value')} AS emptied",
    )
    aggs = {
        "first_line": "min_by(value, place)",
        # collect_set makes Spark use hash aggregation. Otherwise it sorts all lines to keep one string per file.
        "commas": f"array_max(collect_set({count_occurrences('emptied', ',')}))",
        "multi_line": f"bool_or({has_unclosed_quote('emptied')})",
        "quotes": f"sum({count_occurrences('value', chr(34))})",
    }
    layouts = defaultdict(dict)
    for file_stats in sorted(
        aggregate(lines.filter("trim(value) != ''"), ["file"], aggs).collect()
    ):
        file, header = unquote(file_stats.file), next(
            csv.reader([file_stats.first_line])
        )
        if file_stats.multi_line and file_stats.quotes % 2:
            raise InvalidDataError(f"{file} has a quoted field that is never closed.")
        if file_stats.multi_line and file_stats.first_line.count('"') % 2:
            header = [
                name or ""
                for name in spark.read.csv(
                    _escape_glob(file), multiLine=True, **CSV_OPTIONS
                ).first()
            ]
        if not file_stats.multi_line:
            _validate_field_count(file, file_stats.commas, header)
        layouts[_Layout(tuple(header), file_stats.multi_line)][
            file
        ] = file_stats.first_line
    if not layouts:
        raise InvalidDataError(f"{path} has no header.")
    return layouts


def _read_files(spark: SparkSession, paths: list[str], layout: _Layout) -> DataFrame:
    """Read files that share a layout, checking multiline files for extra fields.

    Spark flags a record with the wrong field count as corrupt only if the query reads all of its columns.
    """
    fields = [f"_c{position}" for position in range(len(layout.header))]
    schema = ", ".join(f"{field} STRING" for field in (*fields, "_uneven"))
    options = {
        "header": True,
        "multiLine": layout.multi_line,
        "columnNameOfCorruptRecord": "_uneven",
    }
    df = spark.read.csv(paths, schema, **options, **CSV_OPTIONS)
    if layout.multi_line:
        comma_count_expr = (
            f"coalesce({count_occurrences(strip_quoted_fields('_uneven'), ',')}, 0)"
        )
        widest_record_expr = f"max(struct({comma_count_expr}, _metadata.file_path))"
        widest_record, _ = df.selectExpr(
            widest_record_expr, f"count(coalesce({', '.join(fields)}))"
        ).first()
        if widest_record:
            _validate_field_count(
                unquote(widest_record[1]), widest_record[0], layout.header
            )
    return df


def _validate_field_count(file: str, commas: int, header: Sequence[str]) -> None:
    if commas >= len(header):
        raise InvalidDataError(
            f"{file} has a record of {commas + 1} fields under a header of {len(header)}."
        )


def _get_layout_paths(path: str, layouts: _Layouts, layout: _Layout) -> list[str]:
    return [path] if len(layouts) == 1 else list(map(_escape_glob, layouts[layout]))


def _escape_glob(file: str) -> str:
    """Escape glob metacharacters, since Spark treats every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", file)
