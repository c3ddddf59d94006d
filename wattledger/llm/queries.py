"""Named queries over a dataset's ``documents``, ``labels``, ``pages`` and ``embeddings`` tables."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.files import scratch_path
from wattledger.llm import mixing, packing, warc
from wattledger.llm.embedding_duplicates import find_similar_embeddings
from wattledger.llm.html_extraction import extract_main_text
from wattledger.llm.licenses import scan_licenses
from wattledger.llm.lm_scoring import score_corpus
from wattledger.llm.near_duplicates import find_near_duplicates
from wattledger.llm.pivot_search import PivotIndex, quantise
from wattledger.llm.quality import MIN_SCORE, train_quality_model
from wattledger.sources.dataset import read_table

# Training mix: round-robin source weights of 5, 2 and 1, a budget of 150% of the corpus, at most two epochs per source.
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_EPOCHS = 2


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component within its label, at cosine similarity >= 0.93."""
    return find_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back each page's record metadata."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(timezone.utc)
    )
    page_id, original_page_id = (
        F.col("headers")[field.lower()].cast("long")
        for field in (warc.PAGE_ID_FIELD, warc.ORIGINAL_PAGE_ID_FIELD)
    )
    return warc.read_archives(spark, archive_dir).select(
        page_id.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        original_page_id.alias("refers_to"),
        "error",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    sizes_df = mixing.measure_documents(read_table(spark, data_dir, "documents"))
    sampled_word_count = (F.col("size") * F.col("copies")).alias("taken")
    mix_df = plan_training_mix(sizes_df).annotate(sizes_df, MIX_SHARE)
    return mix_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_word_count,
        "source",
        "copies",
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text as a single line, with its length in code points."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, of=3)
    model = train_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = documents.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a unigram and an attention model, with a seventh held out."""
    return score_corpus(
        read_table(spark, data_dir, "documents"), held_out=_is_in_fold(2, of=7)
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.8 over 4-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = packing.tokenize_and_chunk(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by integer inner product for each vector whose id is divisible by 50."""
    index = PivotIndex.build(
        quantise(read_table(spark, data_dir, "embeddings"), scale=256)
    )
    return index.search(index.table.filter(F.col("vec_id") % 50 == 0), k=5)


def plan_training_mix(sizes_df: DataFrame) -> mixing.MixPlan:
    return mixing.plan_mix(
        sizes_df, mixing.round_robin_weights(MIX_WEIGHTS), [MIX_SHARE], MIX_EPOCHS
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` modulo ``of``. Null ids belong to no fold.

    Uses CRC32 so that other tools can reproduce the split.
    """
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
