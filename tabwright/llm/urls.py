"""URL filtering with explicit rules, falling back to boosted trees on lexical features (Ma et al. 2009)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    log1p,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tabwright.llm.boosted_sql import MAX_TRAINING_ROWS, fit_probability_sql
from tabwright.llm.corpus import lower_ascii, settle, text_or_empty

ALLOW, BLOCK = "allow", "block"
MAX_RULES = 1000

_FOLDS = 4
_PRIOR_URLS = 20


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` columns parsed from ``url``.

    The host runs from the first '://' to '/', '?' or '#', with A-Z lowercased. Both are empty if there is no '://'.
    """
    host, path = (
        regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": lower_ascii(host), "path": path})


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, and the matching ``rule`` and its ``verdict`` (both null if no rule matches).

    The longest rule takes precedence. Ties go to the longer host, then to a blocking rule.
    """
    if len(rules) > MAX_RULES or any(
        rule.verdict not in (ALLOW, BLOCK) for rule in rules
    ):
        raise ValueError(
            f"there can be at most {MAX_RULES:,} rules, and each must allow or block"
        )
    host, path = col("host"), col("path")
    branches = []
    for rule in sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    ):
        is_match = concat(lit("."), host).endswith(
            f".{rule.host.lower()}"
        ) & path.startswith(rule.path)
        branches.append(when(is_match, lit([rule.host + rule.path, rule.verdict])))
    best_match = coalesce(*branches, lit([None, None]).cast("array<string>"))
    return with_host_and_path(pages).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for an empty string."""
    chars = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    probabilities = transform(
        chars, lambda char: 1 - length(replace(text, char)) / length(text)
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _lexical_features() -> dict[str, Column]:
    url = text_or_empty("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "depth": count_matches(path, "[^/]+"),
        "host_labels": count_matches(host, "[^.]+"),
        "host_hyphens": count_matches(host, "-"),
        "parameters": count_matches(query, "[^&;]+"),
        "escapes": count_matches(url, "[%@]"),
        "digit_ratio": count_matches(url, "[0-9]") / greatest(length(url), lit(1)),
        "host_digit_ratio": count_matches(host, "[0-9]")
        / greatest(length(host), lit(1)),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
    }


def _affixes() -> dict[str, Column]:
    """Return the URL parts used for count and target encoding: two host suffixes and both ends of the path."""
    return {
        "top_domain": substring_index("host", ".", -1),
        "domain": substring_index("host", ".", -2),
        "extension": regexp_extract("path", r"\.(\w{1,8})$", 1),
        "section": regexp_extract("path", "^/([^/]*)/", 1),
    }


def _count_affixes(df: DataFrame) -> DataFrame:
    """Count the labelled and blocked URLs in each fold, grouped by URL part and value."""
    parts = [
        struct(lit(part).alias("part"), value.alias("value"))
        for part, value in _affixes().items()
    ]
    fold_conditions = [col("fold") == fold for fold in range(_FOLDS)]
    return (
        df.select("fold", "blocked", inline(array(*parts)))
        .groupBy("part", "value")
        .agg(
            array(*(count_if(in_fold) for in_fold in fold_conditions)).alias("n_seen"),
            array(
                *(count_if(in_fold & col("blocked")) for in_fold in fold_conditions)
            ).alias("n_blocked"),
        )
    )


def _with_features(
    df: DataFrame, affix_counts: DataFrame, prior: float
) -> tuple[DataFrame, list[str]]:
    """Add lexical and affix features, and return the DataFrame and the feature names.

    Rows with a non-null ``fold`` use out-of-fold statistics to prevent target leakage.
    """

    def sum_out_of_fold(counts_col: str) -> Column:
        total = aggregate(
            counts_col, lit(0).cast("long"), lambda acc, count: acc + count
        )
        return coalesce(total - coalesce(get(counts_col, "fold"), lit(0)), lit(0))

    lexical_features = _lexical_features()
    feature_names = list(lexical_features)
    for part, value in _affixes().items():
        counts_df = affix_counts.filter(col("part") == part).drop("part")
        n_seen = sum_out_of_fold("n_seen")
        n_blocked = sum_out_of_fold("n_blocked")
        # Scale counts from three folds up to four so that training and scoring use the same scale.
        scale = when(isnull("fold"), 1.0).otherwise(_FOLDS / (_FOLDS - 1))
        block_rate = (n_blocked + _PRIOR_URLS * prior) / (n_seen + _PRIOR_URLS)
        affix_features = {
            f"{part}_urls": F.round(log1p(n_seen * scale)),
            f"{part}_block_rate": block_rate,
        }
        df = (
            df.withColumn("value", value)
            .join(counts_df, "value", "left")
            .withColumns(affix_features)
        )
        df = df.drop(*counts_df.columns)
        feature_names += affix_features
    return df.withColumns(lexical_features), feature_names


@dataclass(frozen=True)
class UrlClassifier:
    """A fitted classifier: affix counts over all labelled URLs, the prior block rate, and the trees as SQL."""

    affix_counts: DataFrame
    prior: float
    probability_sql: str

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        trees: int = 20,
        depth: int = 4,
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> UrlClassifier:
        """Fit on (url, blocked) rows, ignoring null labels and duplicates. Trees train on at most ``max_rows`` rows."""
        deduped_df = (
            labelled_df.select("url", col("blocked").cast("boolean"))
            .dropna(subset="blocked")
            .distinct()
        )
        train_df = settle(
            with_host_and_path(deduped_df).withColumn(
                "fold", pmod(F.hash("url"), lit(_FOLDS))
            )
        )
        prior = train_df.agg((count_if("blocked") + 1) / (F.count("*") + 2)).first()[0]
        affix_counts = settle(_count_affixes(train_df))
        sample_df = settle(train_df.orderBy(xxhash64("url", "blocked")).limit(max_rows))
        features_df, names = _with_features(sample_df, affix_counts, prior)
        return cls(
            affix_counts,
            prior,
            fit_probability_sql(features_df, names, "blocked", trees, depth, max_rows),
        )

    def score(self, pages: DataFrame) -> DataFrame:
        """Add ``block_probability``. A null URL is scored as an empty string."""
        nested_df = pages.select(
            struct("*").alias("row"), "url", lit(None).cast("int").alias("fold")
        )
        features_df, _ = _with_features(
            with_host_and_path(nested_df), self.affix_counts, self.prior
        )
        scored_row = col("row").withField(
            "block_probability", expr(self.probability_sql)
        )
        return features_df.select(scored_row.alias("row")).select("row.*")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    classifier: UrlClassifier | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and a non-null ``verdict``.

    URLs that match no rule, such as null or malformed ones, are blocked if their probability exceeds ``threshold``.
    If no classifier is given, one is fitted to the rule verdicts for these pages. If there are no such verdicts,
    every URL is allowed.
    """
    verdicts_df = apply_rules(pages, rules)
    classifier = classifier or UrlClassifier.fit(
        verdicts_df.select("url", (col("verdict") == BLOCK).alias("blocked"))
    )
    predicted_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return classifier.score(verdicts_df).withColumn(
        "verdict", coalesce("verdict", predicted_verdict)
    )
