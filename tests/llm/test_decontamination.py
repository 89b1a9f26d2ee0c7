import random
import re
from collections import Counter

import pytest

from tabwright.llm.decontamination import drop_contaminated, find_benchmark_passages
from tests.llm.support import (
    collect_row_counts,
    lower_ascii,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def brute_force(rows, items, window):
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for item_id, item_text in items:
            item_words = tokenize_words(item_text)
            width = min(len(item_words), window)
            ngrams = {
                item_words[start : start + width]
                for start in range(len(item_words) - width + 1)
                if item_words
            }
            for start in range(len(words)):
                if words[start : start + width] in ngrams:
                    hit_positions.update(range(start, start + width))
                    matched_ids.add(item_id)
        yield doc_id, len(words), tuple(sorted(hit_positions)), tuple(
            sorted(map(str, matched_ids - {None}))
        )


@pytest.mark.parametrize("window, bytes_per_pass", [(10, 10**6), (6, 1000)])
def test_single_and_multi_pass_results_match_brute_force(
    docs, table, window, bytes_per_pass
):
    rng = random.Random(1)

    def make_random_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    passage = generate_text(1, 30)
    word_template = "samestart{}sameending"
    items = [*enumerate(make_random_text(rng.randint(5, 16)) for _ in range(15))]
    items += [
        (20, passage),
        (100, passage),
        (20, "Lone"),
        (None, "two words"),
        (21, None),
        (22, "?!"),
    ]
    items += [(23, word_template.format(1))]
    texts = [
        None,
        "",
        "lone.",
        "alone",
        "two",
        "words",
        "TWO-words",
        word_template.format(1),
        word_template.format(2),
    ]
    texts += [
        f"{generate_text(2, 20_000)} {passage[40:150]}",
        *(make_random_text(rng.randint(0, 300)) for _ in range(60)),
    ]
    rows = [*enumerate(texts), (2, "lone."), (None, passage)]
    corpus = with_conflicting_columns(
        docs(rows), "hits", "n_words", "item_ids", "item_id"
    )
    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            tuple(pos for span in row.hits for pos in range(*span)),
            tuple(row.item_ids),
        )
        for row in find_benchmark_passages(
            corpus, table(ITEMS_SCHEMA, items), window, bytes_per_pass
        ).collect()
    )
    assert actual == Counter(brute_force(rows, items, window))


def test_drop_contaminated_preserves_clean_rows_without_shuffle(docs, table):
    passage = generate_text(1, 12)
    corpus = with_conflicting_columns(
        docs([passage, " ".join(passage.split()[:9]), None]), "hits"
    )
    clean_df = drop_contaminated(corpus, table(ITEMS_SCHEMA, [(1, passage)]))
    assert (
        "Exchange" not in get_executed_plan(clean_df)
        and get_executed_plan(clean_df).count("ArrowEvalPython") == 1
    )
    assert collect_row_counts(clean_df) == collect_row_counts(
        corpus.filter("doc_id > 0")
    )


def test_empty_tables(docs, table):
    assert drop_contaminated(docs(["some text"]), table(ITEMS_SCHEMA, [])).count() == 1
    assert (
        find_benchmark_passages(
            docs([]), table(ITEMS_SCHEMA, [(1, "some text")])
        ).collect()
        == []
    )
