"""Build training sequences from raw documents: quality filtering, near-duplicate removal, source mixing and packing.

Each stage is a function of (spark, docs, sf_dir). Its output is written to Parquet and read back as the next stage's
``docs``, so losing an executor only recomputes part of one stage. Stages that send text to Python workers reduce the
session's Arrow batch size; see ``limit_batch_bytes``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wattledger.llm import packing
from wattledger.llm.mixing import measure_documents
from wattledger.llm.near_duplicates import drop_near_duplicates
from wattledger.llm.quality import MIN_SCORE, train_quality_model
from wattledger.llm.queries import MIX_SHARE, plan_training_mix
from wattledger.llm.tasks import limit_batch_bytes
from wattledger.operators.staging import stage
from wattledger.session import build_session
from wattledger.sources.dataset import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the dataset's ``labels`` table.

    Null text is scored as empty text, and duplicate rows get the same score. If no document has a label, all are kept.
    """
    limit_batch_bytes(spark)
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= MIN_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (5-word shingles, similarity >= 0.8), keeping the document with the lowest ID per group.

    Documents with no words or a null ID are all kept. At most one row is kept per ID.
    """
    limit_batch_bytes(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix, so that each appears zero, one or two times.

    A null source is treated as a separate source. Rows with the same ID and source are sampled together.
    """
    return plan_training_mix(measure_documents(docs)).take(docs, MIX_SHARE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack documents, returning each chunk's token ``ids``, ``sequence_id`` and ``offset``.

    A document sampled twice is packed twice. Null or empty text produces only the end token.
    """
    limit_batch_bytes(spark)
    return packing.pack_pieces(packing.tokenize_and_chunk(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents`` table. Empty input produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a dataset's documents into packed training sequences."
    )
    parser.add_argument(
        "dataset", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    args = parser.parse_args()
    packed_df = run(build_session(args.cores), args.dataset)
    packing.assemble_sequences(packed_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
