"""Feature engineering steps that add derived columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from tabwright.functions.clock import time_of_day_radians
from tabwright.functions.numeric import clip_lower
from tabwright.functions.sql import quote
from tabwright.operators.steps import Projection


@dataclass
class LogFeatures(Projection):
    """Add ln(1 + x) columns named by ``outputs``. The result is null for x <= -1 unless ``floor_at_zero`` is set."""

    outputs: Mapping[str, str]
    floor_at_zero: bool = False

    def expressions(self):
        return {
            output: f"log1p({clip_lower(quote(column), 0.0) if self.floor_at_zero else quote(column)})"
            for column, output in self.outputs.items()
        }


@dataclass
class RowTotal(Projection):
    """Sum columns row-wise. The total is null if any input is null."""

    columns: Sequence[str]
    output: str

    def expressions(self):
        return {self.output: " + ".join(map(quote, self.columns))}


@dataclass
class CyclicTime(Projection):
    """Encode the time of day as sine and cosine features, so that 23:59 is close to 00:01."""

    seconds: str
    prefix: str = "hour"

    def expressions(self):
        return {
            f"{self.prefix}_{func}": f"{func}({time_of_day_radians(quote(self.seconds))})"
            for func in ("sin", "cos")
        }
