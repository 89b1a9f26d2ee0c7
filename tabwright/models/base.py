"""Base class and link functions for fitted models."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tabwright.functions.numeric import sigmoid
from tabwright.functions.sql import with_columns
from tabwright.operators.steps import Step

MatrixFunction = Callable[[np.ndarray], np.ndarray]

# Predict class 1 when its probability exceeds 0.5, which is equivalent to a positive margin for a log-odds model.
PREDICTED_POSITIVE = "prediction > 0.5D"
POSITIVE_MARGIN = "margin > 0"


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-log_odds, 700)))


class Link(NamedTuple):
    """SQL and NumPy implementations of the mapping from a model's additive ``margin`` to its ``prediction``."""

    expression: str
    function: MatrixFunction


LINKS = {
    "identity": Link("margin", np.asarray),
    "log1p": Link("expm1(margin)", np.expm1),
    "log_odds": Link(sigmoid("margin"), logistic),
    "share": Link(
        "least(greatest(margin, 0D), 1D)", lambda margin: np.clip(margin, 0, 1)
    ),
}


class Predictor(Step):
    """A step that reads ``features`` and adds ``margin`` and ``prediction``.

    The margin is on the scale given by ``link``. The prediction is the probability of class 1, or the target in its
    original units.
    """

    link: str

    @abstractmethod
    def with_margin(self, dataset: DataFrame) -> DataFrame:
        """Add the ``margin`` of each row."""

    @abstractmethod
    def margin_function(self) -> MatrixFunction:
        """Return a serializable function that computes margins for a matrix of shape (n_rows, n_features)."""

    def prediction_function(self) -> MatrixFunction:
        margin_fn = self.margin_function()
        inverse_link = LINKS[self.link].function
        return lambda matrix: inverse_link(margin_fn(matrix))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_columns(
            self.with_margin(dataset), {"prediction": LINKS[self.link].expression}
        )
