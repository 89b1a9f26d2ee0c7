"""Predefined ``(spark, folder) -> DataFrame`` reports. Each runs one operator on a table and summarizes the result."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from tabwright.llm.corpus import read_table, text_or_empty
from tabwright.llm.decontamination import find_benchmark_passages
from tabwright.llm.exact import exact_duplicate_groups
from tabwright.llm.html_text import extract_main_text
from tabwright.llm.mixing import Source, plan_mix
from tabwright.llm.pii import PiiDetector
from tabwright.llm.pii_candidates import KINDS
from tabwright.llm.repeats import remove_repeats
from tabwright.llm.simhash import near_duplicate_components
from tabwright.llm.token_output import read_checksums, write_token_ids
from tabwright.llm.toxicity import THRESHOLD, ToxicityModel
from tabwright.llm.urls import ALLOW, BLOCK, Rule, filter_urls
from tabwright.session import get_work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def rotating_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the one-third holdout split excluded from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``folder``, excluding the holdout split."""
    return ToxicityModel.fit(
        docs, read_table(spark, folder, "labels").filter(~is_held_out())
    )


def write_and_verify_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write token shards to a new shared work directory, then read them back and return their checksums."""
    folder = get_work_dir(spark, "tokens")
    write_token_ids(
        docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), END_ID
    )
    return read_checksums(spark, folder)


def _total_span_length(spans_column: str) -> Column:
    return aggregate(
        spans_column,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document is dropped by removing all repeated 400-byte substrings."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix with rotating source weights."""
    decisions = plan_mix(
        read_table(spark, sf_dir, "documents"), rotating_weights
    ).decisions()
    return decisions.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and connected component, linking pairs within Hamming distance 4."""
    components = near_duplicate_components(read_table(spark, sf_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's location in the bit-packed token shards, with a checksum of the ids read back."""
    return write_and_verify_tokens(spark, read_table(spark, sf_dir, "documents"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-document counts and a digest of standard-format PII, plus all spans to redact."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_validated_spans(kind: str) -> Column:
        return size(
            F.filter("spans", lambda span: span.certain & (span.kind == kind))
        ).cast("long")

    return (
        PiiDetector.default(spark)
        .find(read_table(spark, sf_dir, "documents"))
        .select(
            "doc_id",
            *(count_validated_spans(kind).alias(f"n_{kind}") for kind in KINDS),
            sha2(
                serialize_spans(F.filter("spans", lambda span: span.certain)), 256
            ).alias("base_sha256"),
            serialize_spans(col("spans")).alias("spans"),
        )
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page by the longest matching URL rule, falling back to a tree ensemble trained on the rules."""
    classified = filter_urls(
        read_table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring ASCII case, and the row retained from that group."""
    return exact_duplicate_groups(read_table(spark, sf_dir, "documents"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    annotated = find_benchmark_passages(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return annotated.select(
        "doc_id",
        "n_words",
        _total_span_length("hits").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hits") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_table(spark, sf_dir, "documents")
    score = fit_toxicity(spark, docs, sf_dir).score(text_or_empty())
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
