"""Build a copy of the test tables with skewed keys, all-null and constant columns, and edge-case strings.

All injected values, including the malformed CSV lines, are synthetic test data.
"""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "nan",
        "None",
        "null",
        r"\N",
        r"\x0A",
        "back\\slash\\",
        "it's",
        'say "no"',
        '"',
        "a,b",
        "`tick`",
    ),
    *(
        "${spark.master}",
        "{x}",
        " padded\t",
        "two\nlines\r\n",
        "#first",
        "Ünï",
        "\U0001f3e0",
        "\uffee",
        "x" * 5000,
    ),
]
EDGE_CASE_NUMBERS = [
    "+69",
    "72.",
    ".5",
    "8.1e1",
    "-0",
    "1e999",
    "4d",
    "0x10",
    "Infinity",
    "\u0663",
    "1_0",
    "\u20037\u3000",
]


def _inject_values(rows: list[dict], column: str, values, start: int = 0) -> None:
    for row, value in zip(rows[start:], values):
        row[column] = value


def _set_all(rows: list[dict], **values) -> None:
    for row in rows:
        row.update(values)


def _fill_last_third_with_duplicates(rows: list[dict], *id_columns: str) -> None:
    template = {
        column: value for column, value in rows[200].items() if column not in id_columns
    }
    _set_all(rows[-len(rows) // 3 :], **template)


def _inject_card_txn_edge_cases(rows):
    _inject_values(rows, "time_s", [-1.0, -3600.0, -90000.0, 0.0, 86400.0, None])
    _inject_values(rows, "amount", [-1.0, -0.0, -0.5, None, 1e12], start=10)
    _inject_values(rows, "merchant_id", [None] * 40, start=5)
    _set_all(rows, v27=None, v28=0.1)
    _fill_last_third_with_duplicates(rows, "txn_id")


def _inject_loan_edge_cases(rows):
    _inject_values(rows, "monthly_income", [-5.0, 0.0, 1e15, None])
    _inject_values(rows, "debt_ratio", [-0.5, 1.0, None], start=2)
    _inject_values(rows, "late_90", [96, 98, None], start=10)
    _inject_values(rows, "late_30_59", [None, 98, 96], start=10)
    _set_all(rows, dependents=None)
    _fill_last_third_with_duplicates(rows, "loan_id")


def _inject_patient_edge_cases(rows):
    _inject_values(rows, "pcv", EDGE_CASE_NUMBERS + EDGE_CASE_STRINGS)
    _inject_values(rows, "dm", ["\u2003yes\u3000", " nan\t", "", "NaN"])
    _inject_values(rows, "classification", ["\x85ckd", "", None, "not ckd"], start=60)
    _set_all(rows, su=None, pe=None, sg=1.1, ane="no")
    _fill_last_third_with_duplicates(rows, "patient_id")


def _inject_home_edge_cases(rows):
    _inject_values(rows, "neighborhood", EDGE_CASE_STRINGS * 2)
    _inject_values(rows, "roof_style", EDGE_CASE_STRINGS * 2, start=5)
    _set_all(rows, pool_area=7, low_qual_fin_sf=None, utilities=None)
    _fill_last_third_with_duplicates(rows, "home_id")


def _inject_listing_edge_cases(rows):
    _inject_values(rows, "roof_style", EDGE_CASE_STRINGS)
    _inject_values(rows, "neighborhood", [*EDGE_CASE_STRINGS, None, "nowhere"])
    _inject_values(rows, "lot_frontage", [None] * 30)
    rows_by_id = {row["listing_id"]: row for row in rows}
    rows[:] = [rows_by_id[row["listing_id"]] for row in rows + rows[:1] * 250]


def _inject_subscriber_edge_cases(rows):
    _inject_values(rows, "total_charges", EDGE_CASE_NUMBERS + EDGE_CASE_STRINGS)
    _inject_values(rows, "payment_method", EDGE_CASE_STRINGS * 2)
    _inject_values(rows, "churn", ["", "Yes ", None], start=50)
    _inject_values(rows, "monthly_charges", [0.0, -20.0, 0.1 + 0.2, 1e-300], start=60)
    _fill_last_third_with_duplicates(rows, "subscriber_id", "customer_code")


def _inject_csv_line_edge_cases(rows):
    template = "7,0,0.5,40,0,0.3,{},5,0,1,0,2"
    data_lines = [
        template.format(value)
        for value in [
            *EDGE_CASE_NUMBERS,
            '"1"',
            '""',
            '"N/A"',
            " 1",
            '"1',
            '1"',
            '"1"2',
            '"1""',
        ]
    ]
    data_lines += [
        "",
        ",",
        "," * 11,
        template.replace("7,0", "7,2147483648").format(1),
        "9" * 19 + template.format(1)[1:],
    ]
    header = next(
        row["line_text"]
        for row in rows
        if row["feed"] == "credit" and row["line_no"] == 1
    )
    for name, lines in (
        ("odd lines.csv", [header, *data_lines]),
        ("only a header.csv", [header]),
    ):
        for line_no, text in enumerate(lines, start=1):
            rows.append(
                dict(
                    line_id=10**6 + len(rows),
                    feed="credit",
                    file_name=name,
                    line_no=line_no,
                    line_text=text,
                )
            )


_EDGE_CASE_INJECTORS = {
    "card_txns": _inject_card_txn_edge_cases,
    "loans": _inject_loan_edge_cases,
    "patients": _inject_patient_edge_cases,
    "homes": _inject_home_edge_cases,
    "listings": _inject_listing_edge_cases,
    "subscribers": _inject_subscriber_edge_cases,
    "csv_lines": _inject_csv_line_edge_cases,
}


def write_edge_case_tables(source_dir: str, output_dir: str) -> None:
    for table in TABLES:
        source_table = pq.read_table(table.path_in(source_dir))
        rows = source_table.to_pylist()
        if table.name in _EDGE_CASE_INJECTORS:
            _EDGE_CASE_INJECTORS[table.name](rows)
        shuffled_indices = np.random.default_rng(0).permutation(len(rows))
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema).take(shuffled_indices),
            table.path_in(output_dir),
        )
