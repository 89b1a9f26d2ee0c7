"""Mix sources to target weights using full epochs plus weighted sampling without replacement for the remainder.

If a source's target is 2.4 times its size, every document is included twice. For the remaining 0.4, each document gets
an exponential random key divided by its quality (Efraimidis and Spirakis 2006), and documents are selected in key order
until the word budget is exhausted. Only a few numbers per document are shuffled, never the text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    expm1,
    floor,
    greatest,
    inline,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tabwright.llm.corpus import (
    settle,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from tabwright.operators.ordering import BUCKET, ROWS_PER_BUCKET, running_totals
from tabwright.session import collect_bounded, get_shuffle_partitions, create_local_df

Source = str | None
WeightFunction = Callable[[Sequence[Source]], Mapping[Source, float]]

MAX_SOURCES = 100_000
MAX_EPOCHS = 3

_WORD = r"[^\x20\x09-\x0D]+"
_DIGITS_AND_SYMBOLS = r"[!#-&*+/-9<->@\[-`{-~]+"
_QUOTA_SCHEMA = "source string, source_size long, target double, epochs long, budget double, buckets long, rate double"


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(_WORD)).cast("long")


def prose_quality(text: Column) -> Column:
    """Return a score that is 1 for plain prose and approaches 0 as runs of digits and symbols per byte increase."""
    return 1 / (
        1
        + 50.0 * regexp_count(text, lit(_DIGITS_AND_SYMBOLS)) / (octet_length(text) + 1)
    )


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` and redistributing the excess by weight."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    words_left = Fraction(total)
    weight_left = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            words_left * positive_weights[source] / weight_left,
            Fraction(max_epochs * sizes[source]),
        )
        words_left -= targets[source]
        weight_left -= positive_weights[source]
    return targets


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing sources. ``quotas`` has one row per source, so at most ``MAX_SOURCES`` rows."""

    docs: DataFrame
    measured: DataFrame
    quotas: DataFrame
    key: Column

    def _with_copies(self, df: DataFrame, key: Column, *quota_fields: str) -> DataFrame:
        temp_col = temp_column_name(df)
        quota = col(temp_col)
        quota_structs = broadcast(self.quotas.select(struct("*").alias(temp_col)))
        joined = df.join(
            quota_structs, col("source").cast("string").eqNullSafe(quota["source"])
        )
        copies = quota["epochs"] + coalesce(key <= quota["last_key"], lit(False)).cast(
            "long"
        )
        return with_struct_fields(
            joined,
            struct(*(quota[n].alias(n) for n in quota_fields), copies.alias("copies")),
        ).drop(temp_col)

    def decisions(self) -> DataFrame:
        """Return doc_id, source, size, source_size, target, copies and ``taken`` (words sampled) for each input row."""
        with_copies = self._with_copies(
            self.measured, col("key"), "source_size", "target"
        )
        return with_copies.drop("key", "quality").withColumn(
            "taken", col("copies") * col("size")
        )

    def documents(self) -> DataFrame:
        """Return the input rows, each repeated as many times as it was sampled."""
        row_structs = self.docs.select(
            struct("*").alias("row"), "source", self.key.alias("key")
        )
        with_copies = self._with_copies(row_structs, col("key"))
        return with_copies.select(
            inline(array_repeat("row", col("copies").cast("int")))
        )


def _find_cutoff_keys(doc_stats: DataFrame, quotas: DataFrame) -> dict[Source, float]:
    """Return the largest selected key per source. A document is selected if it moves the total closer to the budget."""
    key_sizes = doc_stats.groupBy("source", "key").agg(F.sum("size").alias("size"))
    budgets = broadcast(
        quotas.filter("budget > 0").withColumnRenamed("source", "limited")
    )
    # Use the keys' CDF to split a source of any size into ordered buckets of roughly equal size.
    bucket = floor(-expm1(-col("key") * col("rate")) * col("buckets"))
    bucketed = key_sizes.join(budgets, col("source").eqNullSafe(col("limited")))
    bucketed = bucketed.select("source", "key", "size", "budget", bucket.alias(BUCKET))
    selected = running_totals(bucketed, ["source"], "key", {"spent": "size"}).filter(
        "spent - size / 2 <= budget"
    )
    return dict(
        collect_bounded(
            selected.groupBy("source").agg(F.max("key")), MAX_SOURCES, "sources"
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float] | WeightFunction,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    quality: Column | None = None,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix, weighted by ``source``, that totals ``share`` times the corpus word count.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sources in code point order,
    null last. Null is treated as a regular source, and sources without a weight are excluded. ``quality`` defaults to
    :func:`prose_quality`; documents with null or non-positive quality are sampled last. Null and empty texts have size
    0. Documents are never split and duplicate rows are sampled as a group, so a source misses its target by at most
    half a document or group. The result depends only on the input rows and the seed.
    """
    spark = docs.sparkSession
    raw_score = (
        prose_quality(text_or_empty())
        if quality is None
        else nanvl(quality.cast("double"), lit(0.0))
    )
    score = greatest(raw_score, lit(1e-12))
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", text_or_empty()), 12) + 0.5
    ) / 2.0**52
    exponential = -log(uniform)
    columns = {
        "source": col("source").cast("string"),
        "size": word_count(text_or_empty()),
        "quality": score,
        "key": exponential,
    }
    projected = docs.select(
        "doc_id", *(value.alias(name) for name, value in columns.items())
    )
    doc_stats = settle(projected.withColumn("key", col("key") / col("quality")))

    summary = doc_stats.groupBy("source").agg(
        F.sum("size"), F.count("*"), avg("quality")
    )
    rows = collect_bounded(summary, MAX_SOURCES, "sources")
    sizes = {name: size for name, size, _, _ in rows}
    if callable(weights):
        weights = weights(sorted(sizes, key=lambda name: (name is None, name)))
    targets = allocate_budget(
        sizes, weights, Fraction(share) * sum(sizes.values()), max_epochs
    )
    rows_per_bucket = min(
        ROWS_PER_BUCKET,
        sum(count for _, _, count, _ in rows) / get_shuffle_partitions(spark) / 4,
    )
    quotas = []
    for name, size, count, mean_quality in rows:
        epochs, budget = divmod(targets[name], max(size, 1))
        quota = {
            "source_size": size,
            "target": float(targets[name]),
            "epochs": epochs,
            "budget": float(budget),
        }
        quotas.append(
            {
                "source": name,
                **quota,
                "buckets": math.ceil(count / rows_per_bucket),
                "rate": mean_quality,
            }
        )

    cutoff_keys = _find_cutoff_keys(
        doc_stats, create_local_df(spark, quotas, _QUOTA_SCHEMA)
    )
    final_quotas = [
        {**quota, "last_key": cutoff_keys.get(quota["source"])} for quota in quotas
    ]
    return MixPlan(
        docs,
        doc_stats,
        create_local_df(spark, final_quotas, f"{_QUOTA_SCHEMA}, last_key double"),
        exponential / score,
    )
