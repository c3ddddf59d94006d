"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, random_text, table
from tests.support import collect_sorted_rows, write_table
from wattledger.operators.staging import stage

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def test_pipeline_filters_deduplicates_mixes_and_packs(spark, tmp_path):
    # The uppercase low-quality documents are synthetic test data.
    rng = random.Random(0)
    high_quality = [random_text(rng, 120) for _ in range(150)] + [
        random_text(rng, 30_000)
    ]
    low_quality = [random_text(rng, 120).upper().replace(" ", "!! ") for _ in range(60)]
    near_duplicates = [f"{text} more" for text in high_quality[:30]]
    rows = [
        (n, text, None, [None, "a", "b"][n % 3], None)
        for n, text in enumerate(high_quality + low_quality + near_duplicates)
    ]
    edge_case_rows = [
        (1000 + n, text, "en", "a", 0) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None,) * 5, rows[100]]
    write_table(
        tmp_path / "labels.parquet",
        LABEL_SCHEMA,
        [
            (n, int(n < len(high_quality)))
            for n in range(0, len(high_quality + low_quality), 2)
        ],
    )

    docs_df, id_counts_by_stage = table(spark, SCHEMA, rows + edge_case_rows), []
    columns = docs_df.columns
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage(transform(spark, docs_df, str(tmp_path)), name)
        id_counts_by_stage.append(
            Counter(
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs_df.filter("doc_id < 1000"), "doc_id"
                )
            )
        )

    filtered, deduplicated, mixed, _ = id_counts_by_stage
    assert set(filtered) == {
        doc_id for doc_id, text, *_ in rows if text not in low_quality
    }
    assert deduplicated == Counter(range(len(high_quality)))
    assert (
        max(mixed.values()) == 2
        and mixed != deduplicated
        and set(mixed) <= set(deduplicated)
    )
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_sorted_rows(
                docs_df.filter("doc_id < 1000 AND piece = 0"), "doc_id"
            )
        )
        == mixed
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_table(tmp_path / "documents.parquet", SCHEMA, [])
    write_table(tmp_path / "labels.parquet", LABEL_SCHEMA, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
