"""Linear models stored as a table of terms, each with its own imputation value and clipping bounds."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from tabwright.functions import sql
from tabwright.functions.sql import literal, quote
from tabwright.models.base import LINKS
from tabwright.models.linear import LinearModel
from tabwright.operators.encode import with_features
from tabwright.session import collect_bounded
from tabwright.sources.tables import require_columns

INTERCEPT = "intercept"
MAX_TERMS = 10_000

# The link function for each task, which determines the scale of the model's output.
TASK_LINKS = {"default": "log_odds", "price": "log1p"}


def _value(term: Row) -> str:
    imputed_expr = (
        f"coalesce(double({quote(term.feature)}), {literal(term.fill_value)})"
    )
    return f"least(greatest({imputed_expr}, {literal(term.lowest)}), {literal(term.highest)})"


@dataclass(frozen=True)
class Scorecard:
    """A linear model over raw columns. Scoring uses only SQL arithmetic, so it supports streaming DataFrames."""

    name: str
    terms: Sequence[Row]
    intercept: float
    link: str

    @property
    def features(self) -> list[str]:
        return [term.feature for term in self.terms]

    @property
    def margin(self) -> str:
        products = [f"{literal(term.weight)} * {_value(term)}" for term in self.terms]
        return f"({' + '.join([literal(self.intercept), *products])})"

    @property
    def model(self) -> LinearModel:
        """The equivalent :class:`LinearModel` over the feature array added by :meth:`assemble`."""
        return LinearModel(
            self.features,
            [term.weight for term in self.terms],
            self.intercept,
            self.link,
        )

    def check(self, df: DataFrame) -> None:
        require_columns(df, self.features, f"model {self.name}")

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` array column containing the imputed and clipped values."""
        self.check(df)
        return with_features(
            df,
            f"cast({sql.array(map(_value, self.terms))} AS array<double>)",
            self.features,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``margin`` and ``prediction`` columns."""
        self.check(df)
        scored_df = sql.with_columns(df, {"margin": self.margin})
        return sql.with_columns(scored_df, {"prediction": LINKS[self.link].expression})


def load_scorecards(terms_df: DataFrame, task: str) -> dict[str, Scorecard]:
    """Load a task's scorecards, keyed by model name and ordered by ``term_id``."""
    terms_by_model = defaultdict(list)
    rows = collect_bounded(
        terms_df.filter(f"task = {literal(task)}"), MAX_TERMS, "model terms"
    )
    for term in sorted(rows, key=lambda row: row.term_id):
        terms_by_model[term.model_name].append(term)
    if not terms_by_model:
        raise ValueError(f"there is no saved model for the task '{task}'")
    return {
        name: Scorecard(
            name,
            [term for term in model_terms if term.feature != INTERCEPT],
            float(
                sum(term.weight for term in model_terms if term.feature == INTERCEPT)
            ),
            TASK_LINKS[task],
        )
        for name, model_terms in terms_by_model.items()
    }


def score_with_scorecards(
    df: DataFrame, scorecards: Mapping[str, Scorecard], keep_columns: Sequence[str]
) -> DataFrame:
    """Apply multiple scorecards for the same task in a single scan.

    Return one row per input row and model, with ``keep_columns``, ``model_name``, ``margin`` and ``prediction``.
    """
    for scorecard in scorecards.values():
        scorecard.check(df)
    (link,) = {scorecard.link for scorecard in scorecards.values()}
    margins = sql.inline(
        {"model_name": literal(name), "margin": scorecard.margin}
        for name, scorecard in scorecards.items()
    )
    return sql.with_columns(
        sql.select(df, keep_columns, margins), {"prediction": LINKS[link].expression}
    )
