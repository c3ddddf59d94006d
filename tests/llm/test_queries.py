"""Tests for the named queries on a sample dataset."""

import html
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import words_of
from tests.support import assert_same_table, run_sql, sample_dataset_path
from wattledger.llm import queries, queries_sql
from wattledger.llm.subwords import default_tokenizer_path

SQL_QUERY_NAMES = [name.lower() for name in vars(queries_sql) if name.isupper()]


def join_result_to_input(spark, query, table_name: str, key: str) -> pd.DataFrame:
    """Run a query and join its result to one of its input tables."""
    data_dir = sample_dataset_path("sf0.01")
    input_pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    return (
        query(spark, data_dir).toPandas().merge(input_pdf, on=key, suffixes=("", "_in"))
    )


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, with_other_cases, name):
    def assert_matches_sql(name: str) -> None:
        data_dir = sample_dataset_path("sf0.01")
        expected = run_sql(data_dir, getattr(queries_sql, name.upper()))
        assert_same_table(getattr(queries, name)(spark, data_dir).toArrow(), expected)

    with_other_cases(assert_matches_sql)


def test_license_scan_flags_exactly_the_documents_with_notices(spark):
    pdf = join_result_to_input(spark, queries.license_scan, "documents", "doc_id")
    assert (
        pdf.license.notna() == pdf.text.str.contains("(?i)license|rights reserved")
    ).all()
    assert pdf.license.nunique() == 5


def test_source_mix_is_within_half_a_document_of_each_target(spark):
    pdf = join_result_to_input(spark, queries.source_mix, "documents", "doc_id")
    source_stats = pdf.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum"), longest=("size", "max")
    )
    assert (pdf["size"] == pdf.text.map(words_of).map(len)).all() and (
        pdf.taken <= 2 * pdf["size"]
    ).all()
    assert source_stats.target.sum() == pytest.approx(1.5 * pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.longest / 2
    ).all()


def test_main_text_extracts_full_article(spark):
    def extract_article_text(page_html: str) -> str:
        article_html = page_html.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pdf = join_result_to_input(spark, queries.main_text, "pages", "page_id")
    assert (
        pdf.text.tolist() == pdf.html.map(extract_article_text).tolist()
        and (pdf.n_chars == pdf.text.str.len()).all()
    )


def test_quality_is_predicted_for_held_out_documents(spark):
    pdf = join_result_to_input(spark, queries.quality_scores, "labels", "doc_id")
    assert (
        pdf.held_out
        == pdf.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1)
    ).all()
    assert (pdf.predicted == pdf.quality)[pdf.held_out].groupby(
        pdf.quality
    ).mean().min() >= 0.9


def test_language_model_scores_high_quality_held_out_text_higher(spark):
    pdf = join_result_to_input(spark, queries.language_model_scores, "labels", "doc_id")
    mean_score_per_token = (
        (pdf.score / pdf.n_tokens)[pdf.held_out].groupby(pdf.quality).mean()
    )
    assert (
        pdf.held_out
        == pdf.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2)
    ).all()
    assert mean_score_per_token[1] > mean_score_per_token[0]


def test_piece_checksums_match_tokenizer_output(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    for row in join_result_to_input(
        spark, queries.packed_pieces, "documents", "doc_id"
    ).itertuples():
        ids = [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1][
            row.start : row.start + 4096
        ]
        assert (row.length, row.ids_crc32) == (
            len(ids),
            zlib.crc32(np.array(ids, "<u4").tobytes()),
        )


NULL_INPUT_ROW_COUNTS = {
    **dict.fromkeys(SQL_QUERY_NAMES, 3),
    **dict.fromkeys(
        [
            "source_mix",
            "main_text",
            "quality_scores",
            "language_model_scores",
            "packed_pieces",
        ],
        3,
    ),
    "license_scan": 1,
    "top_inner_products": 0,
}


@pytest.fixture(scope="module")
def nulls_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("nulls")
    for name in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(f"{sample_dataset_path('sf0.001')}/{name}.parquet")
        null_table = pa.table(
            [pa.nulls(3, field.type) for field in schema], schema=schema
        )
        pq.write_table(null_table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", NULL_INPUT_ROW_COUNTS)
def test_query_handles_all_null_input(spark, nulls_dir, with_other_cases, name):
    def assert_row_count(name: str) -> None:
        assert (
            len(getattr(queries, name)(spark, nulls_dir).collect())
            == NULL_INPUT_ROW_COUNTS[name]
        )

    with_other_cases(assert_row_count)
