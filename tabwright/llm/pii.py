"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

High-recall generators produce overlapping candidate spans. Boosted trees score each from its format and context, and a
per-kind threshold, calibrated on held-out candidates, selects the spans to redact. Spans in strict standard formats are
always redacted, regardless of score. The trees are evaluated as SQL, so detection runs no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    exists,
    expr,
    floor,
    format_string,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from tabwright.llm.boosted_sql import MAX_TRAINING_ROWS, fit_probability_sql
from tabwright.llm.corpus import ROW_KEY, join_on_row_key, row_key, settle
from tabwright.llm.pii_candidates import KINDS, features, generate_candidates
from tabwright.llm.pii_examples import generate_example_sentences

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, certain: boolean>>"
_SCORE_STEPS = 1000


def _kind_name(index: Column) -> Column:
    return lit(list(KINDS))[index]


def find_min_cost_threshold(
    counts: Sequence[tuple[int, int, int]], miss_cost: float
) -> float:
    """Return the minimum-cost threshold from (score bin, positives, negatives) counts, using the middle one on ties."""
    cost_deltas = [0.0] * (_SCORE_STEPS + 1)
    for score_bin, n_positive, n_negative in counts:
        cost_deltas[score_bin] += miss_cost * n_positive - n_negative
    costs = [0.0, *accumulate(cost_deltas)]
    min_cost = min(costs)
    best_bins = [score_bin for score_bin, cost in enumerate(costs) if cost == min_cost]
    return best_bins[len(best_bins) // 2] / _SCORE_STEPS


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree model compiled to SQL over candidate features, with a redaction threshold for each PII kind."""

    probability_sql: str
    thresholds: Sequence[float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        miss_cost: float = 2.0,
        trees: int = 16,
        depth: int = 7,
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> PiiDetector:
        """Train on (doc_id, text, spans) rows, where each span has a kind, a start and an exclusive end.

        A candidate is labelled positive if it is contained in a span of the same kind. The model is trained on at most
        ``max_rows`` candidates from three quarters of the texts. All candidates from the held-out texts calibrate the
        thresholds, with a false negative costing ``miss_cost`` times as much as a false positive.
        """

        def contains_candidate(span: Column) -> Column:
            return (
                (span["kind"] == _kind_name(col("kind")))
                & (span["start"] <= start)
                & (end <= span["end"])
            )

        start = col("start")
        end = col("end")
        feature_cols = features()
        candidates = (
            generate_candidates(examples)
            .filter(~col("certain"))
            .join(examples.select(row_key(), "spans"), ROW_KEY)
        )
        label = coalesce(exists("spans", contains_candidate), lit(False))
        labelled = settle(
            candidates.withColumns({**feature_cols, "real": label}).drop("spans")
        )
        held_out = pmod(xxhash64(ROW_KEY), lit(4)) == 0
        probability_sql = fit_probability_sql(
            labelled.filter(~held_out), [*feature_cols], "real", trees, depth, max_rows
        )

        score_bin = floor(expr(probability_sql) * _SCORE_STEPS)
        counts = (
            labelled.filter(held_out)
            .groupBy("kind", score_bin)
            .agg(count_if("real"), count_if(~col("real")))
        )
        rows = counts.collect()
        by_kind = [
            [row[1:] for row in rows if row.kind == kind] for kind in range(len(KINDS))
        ]
        return cls(
            probability_sql,
            [
                find_min_cost_threshold(kind_counts, miss_cost)
                for kind_counts in by_kind
            ],
        )

    @classmethod
    def default(cls, spark: SparkSession) -> PiiDetector:
        """Return a detector trained on the built-in example sentences."""
        return cls.fit(settle(generate_example_sentences(spark)))

    def _selected(self, docs: DataFrame) -> DataFrame:
        """Return the spans to redact, dropping model-selected spans that are contained in another selected span."""
        meets_threshold = (
            expr(self.probability_sql) >= lit(list(self.thresholds))[col("kind")]
        )
        scored = (
            generate_candidates(docs)
            .withColumns(features())
            .withColumn("chosen", col("certain") | meets_threshold)
        )
        window = Window.partitionBy(ROW_KEY).orderBy(
            "start", desc("end"), desc("certain"), "kind"
        )
        max_end = F.max(when(col("chosen"), col("end"))).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_max_end = scored.withColumn("reach", coalesce(max_end, lit(0)))
        return with_max_end.filter("certain OR chosen AND end > reach")

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a ``spans`` column of (kind, start, exclusive end, certain), sorted by start and then ``KINDS`` order.

        Offsets are in code points, and ``certain`` flags the standard formats. Spans may overlap. Null and empty texts
        have no spans, and duplicate rows get identical spans.
        """

        def with_kind_name(span: Column) -> Column:
            kind = _kind_name(span["kind"]).alias("kind")
            return struct(
                kind,
                *(span[field].alias(field) for field in ("start", "end", "certain")),
            )

        sorted_spans = sort_array(
            collect_list(struct("start", "kind", "end", "certain"))
        )
        spans = (
            self._selected(docs)
            .groupBy(ROW_KEY)
            .agg(transform(sorted_spans, with_kind_name).alias("spans"))
        )
        return join_on_row_key(docs, spans).withColumn(
            "spans", coalesce("spans", array().cast(_SPANS_TYPE))
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Run :meth:`find` and replace each span in ``text`` with its kind, e.g. ``[EMAIL]``. Nulls are preserved."""
        text = col("text")

        def redact_span(acc: Column, span: Column) -> Column:
            preceding_text = substr(
                text, acc["end"] + 1, span["start"].cast("int") - acc["end"]
            )
            placeholder = when(
                span["start"] >= acc["end"], format_string("[%s]", upper(span["kind"]))
            )
            end = greatest(acc["end"], span["end"].cast("int"))
            return struct(
                concat_ws("", acc["text"], preceding_text, placeholder).alias("text"),
                end.alias("end"),
            )

        def append_remainder(acc: Column) -> Column:
            return concat(acc["text"], substr(text, acc["end"] + 1))

        initial = struct(lit("").alias("text"), lit(0).alias("end"))
        return self.find(docs).withColumn(
            "text", aggregate("spans", initial, redact_span, append_remainder)
        )
