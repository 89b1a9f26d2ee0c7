"""Pipeline from raw documents to token shards: drop toxic, near-duplicate and contaminated documents, mix and encode.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. Every stage
except the last returns unmodified rows of ``docs``. The input may be empty or contain null, empty or duplicate
documents; see each stage's operator for how these are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.llm.corpus import read_table, settle
from tabwright.llm.decontamination import drop_contaminated
from tabwright.llm.mixing import plan_mix
from tabwright.llm.queries import (
    fit_toxicity,
    rotating_weights,
    write_and_verify_tokens,
)
from tabwright.llm.simhash import drop_near_duplicates
from tabwright.session import new_scratch_dir, scratch_space


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a neural toxicity classifier on the labels and drop the documents it flags."""
    return fit_toxicity(spark, docs, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of similar SimHash fingerprints."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, so each appears zero to three times."""
    return plan_mix(docs, rotating_weights).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards and return each row's shard location with a checksum of the token ids read back."""
    return write_and_verify_tokens(spark, docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized to shared storage, and its intermediate tables are then deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_dir = new_scratch_dir(spark, name)
        with scratch_space(spark):
            docs = settle(stage(spark, docs, sf_dir), output_dir)
    return docs
