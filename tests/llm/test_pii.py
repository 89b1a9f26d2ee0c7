import hashlib
import random
import re
from collections import Counter

import pytest

from tabwright.llm.pii import PiiDetector, find_min_cost_threshold
from tabwright.llm.pii_candidates import KINDS
from tabwright.llm.pii_examples import generate_example_sentences
from tabwright.llm.queries import personal_data
from tests.llm.support import (
    get_executed_plan,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

# All addresses and numbers in this file are synthetic test data.


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


STANDARD_FORMATS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value, digits: 10 <= len(digits) <= 15,
    ),
}


def find_standard_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STANDARD_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group(), re.sub("[^0-9]", "", match.group()))
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.default(spark)


def test_standard_formats_match_reference_regexes(docs, detector):
    rng = random.Random(1)
    fragments = [
        *"0123456789 .-+@_()é🙂\n",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0000",
        "4111111111111111",
        "+1 (555) 010-0000",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(600)),
    ]
    rows = [*enumerate(texts), (2, texts[2]), (2, "other@b.c"), (None, "at 10.0.0.1")]
    results = detector.find(
        with_conflicting_columns(docs(rows), "spans", "value", "kind", "start")
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(span[:3] for span in row.spans if span.certain))
        for row in results
    )
    assert actual == Counter(
        (doc_id, find_standard_spans(text)) for doc_id, text in rows
    )


def test_long_repetitive_inputs_do_not_overflow_or_hang(docs, detector):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " x@y.z",
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "10.0.0.1, " * 5000,
    ]
    results = detector.find(docs(texts)).orderBy("doc_id").collect()
    assert [sum(span.certain for span in row.spans) for row in results] == [
        0,
        1,
        0,
        1,
        5000,
    ]


def test_tree_model_redacts_nonstandard_formats_without_false_positives(docs, detector):
    redactions = {
        "Reach her at (212) 555-0187 today.": "Reach her at [PHONE] today.",
        "jane.roe [at] example [dot] org wrote": "[EMAIL] wrote",
        "from 2001:db8:85a3:8d3:1319:8a2e:370:7348 came": "from [IP] came",
        "paid by 4111.1111.1111.1111, thanks": "paid by [CARD], thanks",
        "My phone is 2125550187": "My phone is [PHONE]",
        "é🙂 a@example.com and +1 (212) 555-0187!": "é🙂 [EMAIL] and [PHONE]!",
        "10.0.0.1@example.com": "[EMAIL]",
    }
    clean_texts = [
        "Order 2125550187 left on 2024-03-15 at 12:30:45",
        "ISBN 978-3-161-48410-0 (1999-2004)",
        generate_text(1, 200),
    ]
    clean_texts += [
        "sold at 4.50 each, 1 250 000 in all",
        "lot 4111111111111112 of version 4.0.",
        None,
        "",
    ]
    redacted = (
        detector.redact(docs([*redactions, *clean_texts])).orderBy("doc_id").collect()
    )
    assert [row.text for row in redacted] == [*redactions.values(), *clean_texts]


def test_precision_and_recall_on_unseen_sentences(spark, detector):
    held_out_df = (
        generate_example_sentences(spark, 10_000)
        .where("doc_id >= 8000")
        .withColumnRenamed("spans", "truth")
    )
    rows = detector.find(spark.createDataFrame(held_out_df.toArrow())).collect()
    true_spans = {(row.doc_id, *span) for row in rows for span in row.truth}
    detected_spans = {(row.doc_id, *span[:3]) for row in rows for span in row.spans}
    model_spans = {
        (row.doc_id, *span[:3])
        for row in rows
        for span in row.spans
        if not span.certain
    }
    assert (
        len(true_spans & detected_spans) > 0.98 * len(true_spans)
        and len(true_spans & model_spans) > 0.98 * len(model_spans) > 300
    )


def test_threshold_trades_off_false_negatives_and_false_positives():
    counts = [(100, 0, 50), (400, 2, 3), (900, 40, 0)]
    assert (
        0.1
        < find_min_cost_threshold(counts, 2)
        <= 0.4
        < find_min_cost_threshold(counts, 1)
        <= 0.9
    )
    assert find_min_cost_threshold([], 2) == pytest.approx(0.5, abs=0.01)


def test_empty_table(docs, detector):
    assert detector.redact(docs([])).collect() == []


def test_report_hashes_spans_without_python_udfs(
    spark, data_dir, detector, monkeypatch
):
    monkeypatch.setattr(PiiDetector, "default", lambda spark: detector)
    texts = dict(read_parquet_rows(data_dir, "documents", "doc_id", "text"))
    report_df = personal_data(spark, data_dir)
    for doc_id, *counts, digest, all_spans in report_df.collect():
        text = texts.pop(doc_id)
        standard_spans = [
            ":".join(map(str, span)) for span in find_standard_spans(text)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in standard_spans) for kind in KINDS
        ]
        assert digest == hashlib.sha256(",".join(standard_spans).encode()).hexdigest()
        detected_spans = re.findall("[^,]+", all_spans)
        assert [
            span for span in detected_spans if span in standard_spans
        ] == standard_spans
        # In this dataset, the standard formats only miss card numbers adjacent to another number.
        for kind, start, end in (
            span.split(":") for span in detected_spans if span not in standard_spans
        ):
            assert kind == "card" and passes_luhn(text[int(start) : int(end)])
    assert not texts and not re.search(
        "Python|Pandas|Arrow|RDD", get_executed_plan(report_df)
    )
