import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tabwright.llm.queries import URL_RULES, url_verdicts
from tabwright.llm.urls import UrlClassifier, entropy, filter_urls
from tests.llm.support import (
    collect_row_counts,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

# Synthetic URLs with their expected host, path, rule and verdict. Unmatched URLs fall back to the tree classifier.
MATCHED_URLS = {
    "http://Shop.COM/a?b#c": ("shop.com", "/a", "com/", "allow"),
    "https://m.example.com/en/1": (
        "m.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "https://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
    "https://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "x://net/es/é\n"
    + "y" * 100_000: ("net", "/es/é\n" + "y" * 100_000, "net/es/", "block"),
    "http://É.net/fr/?to=http://a.com/": ("É.net", "/fr/", "net/fr/", "block"),
}
UNMATCHED_URLS = {
    "http://a.com": ("a.com", ""),
    "http://a.com:80/": ("a.com:80", "/"),
    "http://a.net?x=/es/": ("a.net", ""),
    "a.com/en/": ("", ""),
    "": ("", ""),
    None: ("", ""),
}


def test_longest_rule_wins_and_every_row_gets_a_verdict(table):
    urls = [*MATCHED_URLS, *UNMATCHED_URLS, *UNMATCHED_URLS]
    pages_df = with_conflicting_columns(
        table("url string", urls),
        "host",
        "verdict",
        "fold",
        "value",
        "depth",
        "block_probability",
    )
    results = filter_urls(pages_df, URL_RULES).collect()
    assert Counter(row.url for row in results) == Counter(urls)
    for row in results:
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        assert (row.host, row.path, row.rule, row.verdict) == (
            MATCHED_URLS.get(row.url) or (*UNMATCHED_URLS[row.url], None, model_verdict)
        )
        assert row.depth == row.value == "extra"


def test_allows_all_urls_without_labels(table):
    assert collect_row_counts(
        filter_urls(table("url string", list(UNMATCHED_URLS)), []), "verdict"
    ) == {("allow",): len(UNMATCHED_URLS)}
    assert filter_urls(table("url string", []), URL_RULES).collect() == []


def test_entropy(table):
    texts = ["", "aaaa", "abcd", "aé🙂a"]
    expected = [
        -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
        for text in texts
    ]
    actual = table("text string", texts).select(entropy(col("text"))).collect()
    assert [row[0] for row in actual] == pytest.approx(expected)


def test_classifier_generalises_to_unseen_urls(table):
    rng = random.Random(1)

    def generate_url(seed, kind):
        name, *path = generate_text(seed, 3).split()
        return [
            f"https://{name}.{rng.choice(['org', 'com'])}/{'/'.join(path)}",
            f"https://{name}.test/{'/'.join(path)}",
            f"https://{rng.getrandbits(48):x}-{name}.com/go?a={seed}&b=1&c=2",
        ][kind]

    rows = [
        (generate_url(seed, kind := rng.choice([0, 0, 1, 2])), kind > 0)
        for seed in range(1500)
    ]
    schema = "url string, blocked boolean"
    classifier = UrlClassifier.fit(
        table(schema, [*rows[:1000], (None, True), ("x", None)]), trees=5, max_rows=800
    )
    scored = classifier.score(table(schema, rows[1000:])).collect()
    assert (
        sum((row.block_probability > 0.5) == row.blocked for row in scored) > 0.98 * 500
    )


def test_url_verdicts_covers_every_page(spark, tiny_dir):
    results = url_verdicts(spark, tiny_dir).collect()
    urls = dict(read_parquet_rows(tiny_dir, "pages", "page_id", "url"))
    assert sorted(row.page_id for row in results) == sorted(urls)
    assert all(
        f"://{row.host}{row.path}" in urls[row.page_id]
        and row.verdict in ("allow", "block")
        for row in results
    )
