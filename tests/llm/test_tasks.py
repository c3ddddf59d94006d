"""Tests for the size of Arrow batches sent to Python workers. All texts are synthetic."""

import pytest

import corpus_pipeline
from wattledger.llm.tasks import map_batches


@pytest.mark.parametrize(
    ("setting", "most_bytes"), [("64MB", 5_000_000), ("1MB", 1_200_000)]
)
def test_pipeline_limits_arrow_batch_size_for_long_texts(spark, setting, most_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", setting)
    docs_df = session.range(0, 400, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 6000) AS text"
    )
    corpus_pipeline.pack_sequences(session, docs_df.limit(1), "")
    batch_sizes = map_batches(
        docs_df, lambda batches: ([[len(batch)]] for batch in batches), "rows long"
    ).collect()
    assert sum(size.rows for size in batch_sizes) == 400
    assert max(size.rows for size in batch_sizes) * 30_000 < most_bytes
