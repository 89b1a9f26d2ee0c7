"""Synthetic text generation and helpers for the corpus tests."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of random words; texts from different seeds have no long passage in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match.group().lower(), text or "")


def read_parquet_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_row_counts(df, *columns: str) -> Counter:
    """Collect the rows and count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def with_conflicting_columns(df, *names: str):
    """Add columns whose names collide with an operator's internal column names."""
    return df.withColumns(
        {name: lit("extra") for name in (*names, "row_key", "row", "_", "odd.`name")}
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
