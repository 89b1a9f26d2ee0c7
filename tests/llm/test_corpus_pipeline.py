from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    collect_row_counts,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
QUESTION = generate_text(5000, 15)


def write_tables(table, folder, documents, labels):
    tables = {
        "documents": with_conflicting_columns(
            table(DOCUMENTS_SCHEMA, documents),
            "score",
            "key",
            "hits",
            "copies",
            "fingerprint",
        ),
        "labels": table("doc_id long, toxic int", labels),
        "benchmark": table("item_id long, text string", [(1, QUESTION)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return tables["documents"]


def test_each_stage_removes_only_targeted_documents(spark, table, tmp_path):
    clean = [
        (doc_id, generate_text(doc_id, 400), [None, "a", "b"][doc_id % 3])
        for doc_id in range(120)
    ]
    clean += [(120, None, "a"), (None, generate_text(121, 20_000), "b")]
    # "zwyx" is a synthetic stand-in for a toxic term.
    toxic = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} zwyx {generate_text(-doc_id - 900, 30)}",
            "a",
        )
        for doc_id in range(200, 240)
    ]
    duplicates = [(300, clean[0][1] + " ", "b"), (301, "", "b"), clean[1]]
    contaminated = [(400, f"{generate_text(400, 50)} {QUESTION}", "a")]
    labels = [(row[0], 0) for row in clean[:100]] + [(row[0], 1) for row in toxic[:30]]
    docs_df = write_tables(
        table, tmp_path, clean + toxic + duplicates + contaminated, labels
    )

    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, outputs[-1] if outputs else docs_df, str(tmp_path)).write.parquet(
            f"{tmp_path}/{name}"
        )
        outputs.append(spark.read.parquet(f"{tmp_path}/{name}"))
    *filtered_dfs, mixed_df, encoded_df = outputs
    for output_df, expected in zip(
        filtered_dfs,
        [clean + duplicates + contaminated, clean + contaminated, clean],
        strict=True,
    ):
        assert collect_row_counts(output_df, "doc_id", "text", "source") == Counter(
            expected
        )
    assert all(output_df.dtypes == docs_df.dtypes for output_df in outputs[:-1])
    sampled_counts = collect_row_counts(mixed_df, "doc_id", "text", "source")
    assert set(sampled_counts) < set(clean) and 1 < max(sampled_counts.values()) <= 3
    assert collect_row_counts(encoded_df, "doc_id") == collect_row_counts(
        mixed_df, "doc_id"
    )
    assert collect_row_counts(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_row_counts(encoded_df)


def test_empty_corpus(spark, table, tmp_path):
    write_tables(table, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
