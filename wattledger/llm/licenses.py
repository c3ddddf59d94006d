"""License detection using the Dice coefficient over word bigrams. Uses only built-in Spark functions (no UDFs)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.columns import pushdown_barrier, nested_literal
from wattledger.llm.license_templates import TEMPLATES
from wattledger.operators.joins import lookup_join
from wattledger.operators.staging import stage

MIN_DICE = 0.8

# Paragraph, line and sentence delimiters.
PASSAGE_BREAKS = (r"\n[ \t\r]*\n", r"\n", r"[.!?][ \t\r\n]")
WORD_PATTERN = r"[\p{L}\p{N}]+"
# Floating-point tolerance, so the size bounds never exclude a match exactly at the threshold.
_TOLERANCE = 1e-9


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return one row per ``doc_id`` with its best ``license``, its ``dice`` score and all matched ``licenses``, sorted.

    Unmatched texts, including null or empty ones, get null, null and an empty list. Ties are broken by license name,
    ascending. Rows with the same doc_id, including null, are treated as one document.
    """
    matches = match_passages(documents, templates, min_dice)
    combined = documents.select("doc_id").unionByName(matches, allowMissingColumns=True)
    return combined.groupBy("doc_id").agg(
        *_best_match(), F.sort_array(F.collect_set("license")).alias("licenses")
    )


def match_passages(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return ``doc_id``, ``license`` and ``dice`` for each passage's best template match of at least ``min_dice``.

    Candidate passages are the full text, each paragraph, line and sentence, and each run of consecutive lines that
    all contain a template bigram. Runs detect multi-paragraph licenses inside longer files, including in comment
    blocks. Matching ignores case, punctuation and the "licence"/"license" spelling difference.

    Sets of n and m bigrams have a Dice coefficient of at most 2 min(n, m) / (n + m), so a passage is only compared with
    templates of similar size that share a bigram. The same bound limits how many template bigrams a match can be
    missing. Each template gets one more anchor bigram than that limit (prefix filtering), and texts with no anchor
    are filtered out before being split into passages.
    """
    index = stage(
        _build_template_index(documents.sparkSession, templates, min_dice),
        "license-bigrams",
    )
    anchor = F.when(F.col("is_anchor"), F.col("bigram"))
    index_stats = index.agg(
        F.min("min_size"),
        F.max("max_size"),
        F.collect_set(anchor),
        F.collect_set("bigram"),
    )
    min_size, max_size, anchors, template_bigrams = index_stats.first()

    texts = _filter_by_anchor_bigrams(
        documents.select(
            "doc_id", pushdown_barrier(text=_normalise_text(F.col("text")))
        ),
        anchors,
    )
    splits = (F.split("text", pattern) for pattern in PASSAGE_BREAKS)
    passage_texts = F.array_distinct(
        F.concat(F.array("text"), *splits, _split_at_unmatched_lines(template_bigrams))
    )
    passages = _with_bigrams(
        texts.select("doc_id", F.explode(passage_texts).alias("text"))
    )
    bigrams = passages.filter(F.col("size").between(min_size, max_size)).select(
        "doc_id", "passage", "size", F.explode("bigrams").alias("bigram")
    )

    shared_bigrams = lookup_join(bigrams, index, ["bigram"], ["doc_id"]).filter(
        "size BETWEEN min_size AND max_size"
    )
    overlaps = shared_bigrams.groupBy(
        "doc_id", "passage", "size", "license", "template", "template_size"
    ).agg(F.array_size(F.collect_set("bigram")).alias("overlap"))
    scored = overlaps.withColumn("dice", F.expr("2 * overlap / (size + template_size)"))
    return (
        scored.filter(F.col("dice") >= min_dice)
        .groupBy("doc_id", "passage")
        .agg(*_best_match())
        .drop("passage")
    )


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], min_dice: float
) -> DataFrame:
    """Build an inverted index with one row per template and bigram, including size bounds for matching passages."""
    rows = [
        {"license": name, "text": text}
        for name, texts in templates.items()
        for text in texts
    ]
    rows_literal = nested_literal(rows, "array<struct<license string, text string>>")
    texts = spark.range(1, numPartitions=1).select(F.inline(rows_literal))
    min_size_ratio = min_dice / (2 - min_dice) - _TOLERANCE
    tokenized = texts.select(
        "license",
        F.xxhash64("text").alias("template"),
        _words(_normalise_text(F.col("text"))),
    )
    # Long words tend to be rare, so their bigrams are the most selective anchors.
    ranked = F.expr(
        _build_bigram_sql(
            "transform",
            "named_struct('chars', length(words[i - 1] || words[i]), 'bigram', {})",
        )
    )
    with_bigrams = tokenized.withColumn(
        "bigrams", F.sort_array(F.array_distinct(ranked), asc=False)["bigram"]
    )
    size = F.array_size("bigrams")
    index = with_bigrams.select(
        "license",
        "template",
        size.alias("template_size"),
        F.ceil(size * min_size_ratio).alias("min_size"),
        F.floor(size / min_size_ratio).alias("max_size"),
        F.posexplode("bigrams").alias("place", "bigram"),
    )
    return index.withColumn("is_anchor", F.expr("place <= template_size - min_size"))


def _filter_by_anchor_bigrams(texts: DataFrame, anchors: Sequence[int]) -> DataFrame:
    tokenized = texts.select("*", pushdown_barrier(words=_words(F.col("text"))))
    return tokenized.filter(_contains_any_bigram(anchors)).drop("words")


def _split_at_unmatched_lines(template_bigrams: Sequence[int]) -> Column:
    """Split ``text`` at lines that contain bigrams but none from ``template_bigrams``."""
    lines = f"transform(split(text, '\\n'), line -> regexp_extract_all(line, r'{WORD_PATTERN}', 0))"
    marked = f"transform({lines}, words -> if(NOT {_contains_any_bigram(template_bigrams)}, '\\n', array_join(words, ' ')))"
    return F.split(F.array_join(F.expr(marked), " "), "\n")


def _contains_any_bigram(hashes: Sequence[int]) -> str:
    return _build_bigram_sql(
        "exists", f"{{}} IN ({', '.join(map(str, hashes)) or 'NULL'})"
    )


def _normalise_text(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licence"), F.lit("license"))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words")


def _build_bigram_sql(function_name: str, lambda_body: str) -> str:
    """Build SQL that applies a higher-order function to the bigrams of ``words``, or yields null if there are none.

    ``{}`` in ``lambda_body`` is the placeholder for the bigram hash.
    """
    indices_sql = "if(array_size(words) > 1, sequence(1, array_size(words) - 1), NULL)"
    return f"{function_name}({indices_sql}, i -> {lambda_body.format('xxhash64(words[i - 1], words[i])')})"


def _with_bigrams(passages: DataFrame) -> DataFrame:
    """Replace each text with its hash (``passage``), distinct bigram hashes (``bigrams``) and their count (``size``)."""
    tokenized = passages.select(
        "doc_id",
        pushdown_barrier(passage=F.xxhash64("text"), words=_words(F.col("text"))),
    )
    bigrams = pushdown_barrier(
        bigrams=F.array_distinct(F.expr(_build_bigram_sql("transform", "{}")))
    )
    return tokenized.select("doc_id", "passage", bigrams).withColumn(
        "size", F.array_size("bigrams")
    )


def _best_match() -> tuple[Column, Column]:
    best = F.min(
        F.when(
            F.col("dice").isNotNull(),
            F.struct((-F.col("dice")).alias("distance"), "license"),
        )
    )
    return best["license"].alias("license"), F.max("dice").alias("dice")
