"""Background samples that supply the values of masked features."""

import numpy as np
from pyspark.sql import DataFrame

from tabwright.operators.encode import FEATURES
from tabwright.operators.split import sample_rows

BACKGROUND_ROWS = 100


def background_matrix(
    df: DataFrame, id_column: str, size: int = BACKGROUND_ROWS
) -> np.ndarray:
    """Return the feature matrix for a reproducible sample of at most ``size`` rows."""
    sample_df = sample_rows(
        df.select(id_column, FEATURES), id_column, size, "background"
    ).select("position", FEATURES)
    rows = [features for _, features in sorted(sample_df.collect())]
    if not rows:
        raise ValueError("there are no rows to draw a background from")
    return np.array(rows, float)
