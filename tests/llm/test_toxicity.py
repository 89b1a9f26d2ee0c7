import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tabwright.llm import recurrent
from tabwright.llm.queries import toxicity_scores
from tabwright.llm.toxicity import THRESHOLD, ToxicityModel, TrainingConfig
from tabwright.llm.word_inputs import Vocabulary, feature_hashes, tokenize
from tests.llm.support import (
    collect_row_counts,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def rude(seed: int) -> str:
    """Generate random text containing synthetic insults that share a stem but have distinct suffixes."""
    words = generate_text(seed, 50).split()
    rng = random.Random(seed)
    for suffix in generate_text(-seed - 10_000, 2).split():
        words.insert(rng.randrange(len(words)), f"zwyx{suffix}")
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    texts = [
        rude(seed) if seed % 4 == 0 else generate_text(seed, 50) for seed in range(400)
    ]
    return ToxicityModel.fit_texts(
        pa.array(texts),
        (np.arange(400) % 4 == 0).astype(int),
        TrainingConfig(steps=150),
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.6, value.shape)
        for name, value in recurrent.initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 2, 3))
    d_logits = rng.normal(size=2)
    mask = np.arange(5)[:, None] < [5, 3]
    d_weights, d_inputs = recurrent.logits_with_gradient(weights, inputs, mask)[1](
        d_logits
    )
    for values, expected in [
        (inputs, d_inputs),
        *((weights[name], d_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(recurrent.logits(weights, inputs, mask) @ d_logits)
            assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
                expected[index], abs=1e-7
            )


def test_character_features_generalize_to_unseen_words(model):
    scores = model.score_texts(
        pa.array(
            [
                *map(rude, range(500, 550)),
                *(generate_text(seed, 300) for seed in range(600, 650)),
            ]
        )
    )
    assert (scores.to_numpy() >= THRESHOLD).tolist() == [True] * 50 + [False] * 50


@pytest.mark.parametrize("insult", ["zwyx", "兲氼"])
def test_detects_insult_inside_long_word(insult):
    # Synthetic insults are embedded in long random words. Non-toxic texts contain such long words too.
    def make_text(seed):
        prefix, suffix = (
            generate_text(seed + offset, 8).replace(" ", "")
            for offset in (10_000, 20_000)
        )
        return f"{generate_text(seed, 20)} {prefix}{insult * (seed % 4 == 0)}{suffix} {generate_text(seed + 30_000, 20)}"

    texts = pa.array(map(make_text, range(500)))
    labels = (np.arange(500) % 4 == 0).astype(int)
    model = ToxicityModel.fit_texts(
        texts[:400], labels[:400], TrainingConfig(steps=150)
    )
    assert (model.score_texts(texts[400:]).to_numpy() >= THRESHOLD).tolist() == labels[
        400:
    ].tolist()


def test_word_hash_depends_on_every_character():
    words = tokenize(
        pa.array([f"{'a' * 12}{middle}{'a' * 12}" for middle in ("bc", "cb", "bd")])
    ).words
    _, hashes = next(feature_hashes(words))
    assert len(set(hashes)) == 3


@pytest.mark.parametrize(("texts_with_stem", "is_known"), [(1, False), (3, True)])
def test_stem_requires_minimum_document_frequency(texts_with_stem, is_known):
    # Synthetic insults: one stem with several suffixes.
    insults = [
        " ".join(f"qjvw{suffix}" for suffix in generate_text(800 + seed, 6).split())
        for seed in range(texts_with_stem)
    ]
    texts = [
        " ".join([generate_text(seed, 50), *insults[seed : seed + 1]])
        for seed in range(200)
    ]
    vocabulary = Vocabulary.choose(
        tokenize(pa.array(texts)), (np.arange(200) < 20).astype(int)
    )
    features, _ = vocabulary.look_up(tokenize(pa.array(["qjvwyyy"])).words)
    assert features.any() == is_known


@pytest.mark.parametrize("place", [0, 23, 24, 31, 20_000, 60_000])
def test_detects_toxic_passage_at_any_position_in_long_text(model, place):
    words = generate_text(700, 60_000).split()
    texts = [
        " ".join(words),
        " ".join([*words[:place], "“ZWYXling” zwyxer", *words[place:]]),
    ]
    assert (model.score_texts(pa.array(texts)).to_numpy() >= THRESHOLD).tolist() == [
        False,
        True,
    ]


def test_handles_edge_case_rows(docs, model):
    rows = [
        (0, None),
        (1, ""),
        (2, " ?! "),
        (None, "🙂 İ"),
        (3, "calm"),
        (3, "calm"),
        (3, rude(900)),
    ]
    corpus = with_conflicting_columns(docs(rows), "score")
    assert [row[0] for row in corpus.select(model.score(col("text"))).take(3)] == [
        0,
        0,
        0,
    ]
    assert collect_row_counts(model.drop_toxic(corpus)) == collect_row_counts(
        with_conflicting_columns(docs(rows[:-1]), "score")
    )
    assert model.drop_toxic(docs([])).collect() == []


def test_fit_is_unaffected_by_partitioning_duplicates_and_invalid_labels(docs, table):
    texts = [
        None,
        *(rude(seed) if seed % 2 else generate_text(seed, 50) for seed in range(1, 80)),
    ]
    corpus = with_conflicting_columns(docs(texts), "toxic", "place", "size")
    labels = [(seed, seed % 2) for seed in range(80)]
    config = TrainingConfig(documents_per_class=30, steps=5)
    baseline_model = ToxicityModel.fit(corpus, table(LABELS_SCHEMA, labels), config)
    noisy_labels_df = table(
        LABELS_SCHEMA, [*labels, *labels[:9], (None, 1), (2, None), (999, 1)]
    )
    noisy_model = ToxicityModel.fit(
        corpus.union(corpus).repartition(5), noisy_labels_df, config
    )
    assert all(
        np.array_equal(value, noisy_model.weights[name])
        for name, value in baseline_model.weights.items()
    )


def test_model_fit_without_labels_scores_below_threshold(docs, table):
    model = ToxicityModel.fit(docs([]), table(LABELS_SCHEMA, []))
    assert model.score_texts(pa.array(["any text", ""])).to_pylist() == [0.5, 0]


def test_report_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    scored_rows = toxicity_scores(spark, data_dir).collect()
    labels = dict(read_parquet_rows(data_dir, "labels", "doc_id", "toxic"))
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert outcomes.count((1, 1)) >= 3 * outcomes.count((1, 0)) and outcomes.count(
        (0, 1)
    ) <= 0.02 * len(outcomes)

    held_out_ids = {row.doc_id for row in scored_rows if row.held_out}
    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out_ids)) for doc_id, toxic in labels.items()
    ]
    spark.createDataFrame(flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert toxicity_scores(spark, str(tmp_path)).collect() == scored_rows
