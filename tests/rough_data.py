"""Inject edge cases into test tables: nulls, NaNs, zeros, duplicates, hot keys and unusual category labels."""

from __future__ import annotations

import math
import random

import pyarrow as pa

from riskframe.sources.schemas import (
    APPLICANT_KEY,
    BALANCES,
    BUREAU,
    BUREAU_TYPES,
    RAW_BUREAU_CSV,
    PAYMENTS,
    SOURCE_TABLES,
)
from tests.support import replace_column

# Synthetic labels that collide after sanitizing or case folding, or that break unescaped SQL or CSV.
EDGE_CASE_CATEGORIES = (
    "Shop",
    "SHOP",
    " Shop",
    "Shop ",
    "a.b `c`",
    'say "no", twice',
    "back\\slash's",
    "${env:HOME} {0}",
    "Café",
    "Café",
    "\U0001f3e6 bank",
    "￮ wide",
    "long " * 50,
)


def inject_edge_cases(tables: dict[str, pa.Table]) -> dict[str, pa.Table]:
    """Return the tables with edge-case values and rows injected deterministically."""
    rng = random.Random(7)
    # Rows for the same credit must stay identical, so deduplicate first and add duplicates after modifying values.
    credits = {row["sk_id_bureau"]: row for row in tables[BUREAU].to_pylist()}
    tables = tables | {
        BUREAU: pa.Table.from_pylist(list(credits.values()), tables[BUREAU].schema)
    }
    result = tables | {
        name: _inject_edge_case_values(tables[name], rng) for name in SOURCE_TABLES
    }

    # Add skew: a third of bureau rows duplicate one credit with balance history, and a third of payments go to one applicant.
    ids_with_balances = set(result[BALANCES]["sk_id_bureau"].to_pylist())
    hot_credit = next(
        row
        for row in result[BUREAU].to_pylist()
        if row["sk_id_bureau"] in ids_with_balances
    )
    result[BUREAU] = _append_rows(
        result[BUREAU], [hot_credit] * (len(result[BUREAU]) // 2)
    )
    applicant_ids = [
        hot_credit[APPLICANT_KEY] if rng.random() < 1 / 3 else key
        for key in result[PAYMENTS][APPLICANT_KEY].to_pylist()
    ]
    result[PAYMENTS] = replace_column(result[PAYMENTS], APPLICANT_KEY, applicant_ids)
    for name in (BALANCES, PAYMENTS):
        result[name] = pa.concat_tables([result[name], result[name].slice(0, 200)])

    # Add positive and negative payments against a zero instalment, and an applicant whose non-key columns are all null.
    zero_due_rows = [
        {
            "amt_instalment": 0.0,
            "amt_payment": amount,
            APPLICANT_KEY: 1,
            "sk_id_prev": 1,
        }
        for amount in (5.0, -5.0)
    ]
    result[PAYMENTS] = _append_rows(
        result[PAYMENTS], [*zero_due_rows, {APPLICANT_KEY: 2, "sk_id_prev": 2}]
    )
    result[RAW_BUREAU_CSV] = _append_rows(
        result[RAW_BUREAU_CSV], _make_edge_case_csv_lines(hot_credit["sk_id_bureau"])
    )
    return result


def _inject_edge_case_values(table: pa.Table, rng: random.Random) -> pa.Table:
    string_columns = [
        field.name for field in table.schema if pa.types.is_string(field.type)
    ]
    for field in table.schema:
        if field.name.startswith("sk_id_"):
            continue
        if field.name in string_columns:
            edge_values, rate = (
                ([None, *EDGE_CASE_CATEGORIES], 0.4)
                if field.name == string_columns[-1]
                else ([None], 0.05)
            )
        else:
            edge_values, rate = (
                [None, 0, math.nan] if pa.types.is_floating(field.type) else [None, 0]
            ), 0.1
        values = [
            rng.choice(edge_values) if rng.random() < rate else value
            for value in table[field.name].to_pylist()
        ]
        table = replace_column(table, field.name, values)
    return table


def _append_rows(table: pa.Table, rows: list[dict]) -> pa.Table:
    return pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])


def _make_edge_case_csv_lines(existing_credit_id: int) -> list[dict]:
    header = ",".join(BUREAU_TYPES)
    # Deliberately malformed synthetic records.
    lines = [
        header,
        "",
        "11,12",
        '"13","14"," padded ","say ""no"", twice",-5,0,1e3,-inf,inf,"NA",N/A,"",None,x,7',
        "15,16,Active,home unit,1.0",
        "17,18,Active,home unit,2147483648",
        "9223372036854775808,19",
        "20,,Active",
        "21,22,,,,,,,,,,,,,,",
        "23,24,Active,home unit, 5",
        "25,26,Active,home unit,+5",
        '27,28,Active,home unit,0,0,"1,5"',
        "29,30,Active,home unit,0,0,Infinity",
        " ",
        f"{existing_credit_id},31,First,,,,,,,,,,,,99999",
        f"{existing_credit_id},31,Second,,,,,,,,,,,,99999",
        f"{existing_credit_id},31,Undated",
    ]
    records = [("odd.csv", line_no, line) for line_no, line in enumerate(lines, 1)] + [
        ("bare.csv", 1, header)
    ]
    return [
        {
            "line_id": 1_000_000 + index,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": line,
        }
        for index, (file_name, line_no, line) in enumerate(records)
    ]
