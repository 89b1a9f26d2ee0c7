"""Table comparison helpers and NumPy reference implementations of the Spark jobs."""

import hashlib
import itertools
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from tabwright.functions import sql
from tabwright.sources import schemas

TABLES = (
    schemas.CARD_TXNS,
    schemas.LOANS,
    schemas.PATIENTS,
    schemas.HOMES,
    schemas.LISTINGS,
    schemas.SUBSCRIBERS,
    schemas.CSV_LINES,
    schemas.FRAUD_TREES,
    schemas.LINEAR_MODELS,
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{table.path_in(data_dir)}'"
        )
    return connection


def values(df, *columns: str) -> list:
    """Collect the given columns as a list of tuples, or as a flat list for a single column."""
    rows = [tuple(row) for row in sql.select(df, columns).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _sorted_frame(table: pa.Table) -> pd.DataFrame:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    pdf = pd.DataFrame(
        {
            name: (
                table[name].to_numpy()
                if name in float_cols
                else [repr(value) for value in table[name].to_pylist()]
            )
            for name in table.column_names
        }
    )
    sort_cols = [
        name for name in table.column_names if name not in float_cols
    ] + float_cols
    return pdf.loc[pdf.round(7).sort_values(sort_cols).index].reset_index(drop=True)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types, null counts and rows match, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert getattr(field.type, "value_type", field.type) == getattr(
            expected_field.type, "value_type", expected_field.type
        ), field
        assert (
            actual[field.name].null_count == expected[field.name].null_count
        ), field.name
    pd.testing.assert_frame_equal(
        _sorted_frame(actual), _sorted_frame(expected), rtol=1e-9, atol=1e-10
    )


def shuffle_ids(ids, salt: str) -> list[int]:
    return sorted(
        ids, key=lambda row_id: hashlib.md5(f"42:{salt}:{row_id}".encode()).hexdigest()
    )


def assign_expected_folds(
    pdf: pd.DataFrame, id_column: str, label: str | None = None
) -> np.ndarray:
    label_by_id = dict(
        zip(pdf[id_column], pdf[label] if label else itertools.repeat(0))
    )
    ordered_ids = sorted(shuffle_ids(pdf[id_column], "fold"), key=label_by_id.get)
    return (
        pdf[id_column]
        .map({row_id: rank % 5 for rank, row_id in enumerate(ordered_ids)})
        .to_numpy()
    )


def average_precision(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        float(
            np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
        )
        if labels.any()
        else 0.0
    )


def standardise(pdf: pd.DataFrame, train_pdf: pd.DataFrame) -> pd.DataFrame:
    return (pdf - train_pdf.mean()) / train_pdf.std(ddof=0).replace(0, 1)


def _with_intercept(x) -> np.ndarray:
    return np.column_stack([np.asarray(x, float), np.ones(len(x))])


def ridge(x, y, alpha: float):
    """Fit ridge regression as an augmented least-squares problem and return its prediction function."""
    design = _with_intercept(x)
    penalty = math.sqrt(alpha) * np.eye(design.shape[1])[:-1]
    weights = np.linalg.lstsq(
        np.vstack([design, penalty]), np.append(y, np.zeros(len(penalty))), rcond=None
    )[0]
    return lambda features: _with_intercept(features) @ weights


def fit_balanced_logistic(x, y):
    """Fit class-balanced logistic regression with damped Newton steps and return its probability function."""
    design, y = _with_intercept(x), np.asarray(y)
    sample_weights = (len(y) / (2 * np.bincount(y)))[y]
    penalty = np.diag([1.0] * (design.shape[1] - 1) + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(120):
        p = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = (design.T * (sample_weights * p * (1 - p))) @ design + penalty
        weights -= 0.3 * np.linalg.solve(
            hessian, design.T @ (sample_weights * (p - y)) + penalty @ weights
        )
    return lambda features: np.exp(
        -np.logaddexp(0, -(_with_intercept(features) * weights).sum(axis=1))
    )


def neighbour_distances(point: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    sq_diffs = (candidates - point) ** 2
    n_observed = np.isfinite(sq_diffs).sum(axis=1)
    return np.where(
        n_observed > 0,
        np.sqrt(
            len(point) * np.nansum(sq_diffs, axis=1) / np.maximum(n_observed, 1)
        ).round(9),
        np.inf,
    )


def nearest_donors(
    points: np.ndarray, donors: np.ndarray, k: int = 5
) -> dict[tuple[int, int], np.ndarray]:
    """Map each missing cell (row, column) to the row indices of its k nearest donors, using brute-force search."""
    donors_by_cell = {}
    for row in np.flatnonzero(np.isnan(points).any(axis=1)):
        distances = neighbour_distances(points[row], donors)
        order = np.argsort(distances, kind="stable")[: np.isfinite(distances).sum()]
        for column in np.flatnonzero(np.isnan(points[row])):
            donors_by_cell[row, column] = order[np.isfinite(donors[order, column])][:k]
    return donors_by_cell


def shapley_values(value_fn, players: list) -> dict:
    """Compute exact Shapley values by enumerating all coalitions. `value_fn` may return a scalar or an array."""
    n_players = len(players)
    coalitions = [
        frozenset(group)
        for n in range(n_players + 1)
        for group in itertools.combinations(players, n)
    ]
    payoffs = {coalition: value_fn(coalition) for coalition in coalitions}
    return {
        player: sum(
            (payoffs[subset | {player}] - payoffs[subset])
            / (n_players * math.comb(n_players - 1, len(subset)))
            for subset in coalitions
            if player not in subset
        )
        for player in players
    }


def tree_shapley_values(nodes: list[dict], features: pd.DataFrame) -> pd.DataFrame:
    """Compute path-dependent Shapley values by enumerating, per leaf, the coalitions of the features on its path."""
    nodes_by_id = {node["node_id"]: node for node in nodes}
    phi = pd.DataFrame(0.0, features.index, features.columns)

    def traverse(node: dict, path: list) -> None:
        if node["feature"] == "leaf":

            def value_fn(coalition):
                return node["leaf_value"] * math.prod(
                    mask if name in coalition else cover_ratio
                    for name, mask, cover_ratio in path
                )

            for name, values in shapley_values(
                value_fn, list({name for name, _, _ in path})
            ).items():
                phi[name] += values
            return
        values = features[node["feature"]].to_numpy(float)
        goes_left = (
            np.isin(values, node["left_levels"])
            if node.get("left_levels")
            else values < node["threshold"]
        )
        goes_left = np.where(np.isnan(values), node["null_left"], goes_left).astype(
            float
        )
        for child, mask in (
            (nodes_by_id[node["left_id"]], goes_left),
            (nodes_by_id[node["right_id"]], 1 - goes_left),
        ):
            traverse(
                child, [*path, (node["feature"], mask, child["cover"] / node["cover"])]
            )

    for root in (node for node in nodes if node["node_depth"] == 0):
        traverse(root, [])
    return phi


def write_feed_files(
    connection: duckdb.DuckDBPyConnection, feed: str, output_dir: Path
) -> None:
    """Reconstruct a feed's original CSV files from the `csv_lines` table."""
    output_dir.mkdir()
    query = f"SELECT file_name, list(line_text ORDER BY line_no) FROM csv_lines WHERE feed = '{feed}' GROUP BY 1"
    for name, lines in connection.sql(query).fetchall():
        (output_dir / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
