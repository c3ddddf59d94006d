"""Mix sources to target weights using hash-based sampling, without sorting or shuffling the texts.

Each document has a deterministic sampling hash (``draw``). A source is repeated for as many full epochs as fit in its
target, and documents whose hash is below the source's threshold get one extra copy. Thresholds increase with the
budget, so the mix for any budget is a superset of the mixes for smaller budgets.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import nested_literal
from wattledger.llm.words import word_count
from wattledger.operators.joins import lookup_join
from wattledger.operators.ranking import number_rows
from wattledger.operators.staging import stage

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 12

# A transform that adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_source(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Weight sources by name, using ``default_weight`` for unlisted and null sources."""
    weight = F.try_element_at(
        nested_literal(dict(weights), "map<string, double>"), F.col("source")
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight, F.lit(float(default_weight)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources sorted in code point order, nulls last."""
    weight = nested_literal(list(weights), "array<double>")[
        ((F.col("row_no") - 1) % len(weights)).cast("int")
    ]
    return lambda sources: number_rows(
        sources, [F.asc_nulls_last("source")]
    ).withColumn("weight", weight)


def measure_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` (word count, 0 for null text). This is the only scan of the texts."""
    return stage(
        documents.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan with ``source_size``, ``target``, full ``epochs`` and ``threshold`` per source and corpus share.

    Can be applied to any rows from the planned sources. Rows from other sources are dropped.
    """

    thresholds: DataFrame
    shares: tuple[float, ...]
    seed: int

    def annotate(self, df: DataFrame, share: float) -> DataFrame:
        """Add ``source_size``, ``target`` and the number of sampled ``copies``. Requires doc_id and source columns."""
        added_columns = ("source_size", "target", "copies")
        return self._decide(df.drop(*added_columns), share).select(
            "row.*", *added_columns
        )

    def take(self, df: DataFrame, share: float) -> DataFrame:
        """Return the mix with one row per sampled copy, preserving the input columns."""
        copies = self._decide(df, share).select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        )
        return copies.select("row.*")

    def _decide(self, df: DataFrame, share: float) -> DataFrame:
        keyed = df.select(
            F.struct("*").alias("row"), _source_join_key(), _sample_hash(self.seed)
        )
        thresholds = self.thresholds.filter(
            F.col("budget_no") == self.shares.index(share)
        )
        copies = F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")
        return lookup_join(keyed, thresholds, ["source_key"], ["draw"]).withColumn(
            "copies", copies
        )


def plan_mix(
    sizes: DataFrame,
    weighting: Weighting,
    shares: Sequence[float],
    max_epochs: int,
    seed: int = 0,
) -> MixPlan:
    """Plan one mix per budget from ``measure_documents`` output. Budgets are shares of the total word count.

    Each budget is allocated to sources by weight. Targets are capped at ``max_epochs`` times the source size, and the
    excess is redistributed to the other sources by weight. Documents are never split, so a source deviates from its
    target by at most half a document.

    Null is treated as a regular source, and sources with no words or no weight are excluded. Rows with the same
    doc_id, including null, are all counted and are sampled together within a source. The result is deterministic for
    a given seed, regardless of partitioning.
    """
    sources = stage(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    sources = stage(
        weighting(sources).select(_source_join_key(), "source_size", "weight"),
        "weights",
    )
    cap = F.col("source_size") * float(max_epochs)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = (
        F.least(
            cap, F.col("weight") * _solve_words_per_weight(sources, cap, share * total)
        )
        for share in shares
    )
    quotas = sources.select(
        "source_key",
        "source_size",
        F.posexplode(F.array(*targets)).alias("budget_no", "target"),
    )
    quotas = quotas.withColumn(
        "epochs",
        F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
            "int"
        ),
    )

    hashes = sizes.filter("size > 0").select(
        _source_join_key(), _sample_hash(seed), "size"
    )
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    cutoffs = _find_thresholds(
        hashes,
        quotas.select("source_key", "budget_no", remainder.alias("wanted")).filter(
            "wanted > 0"
        ),
    )
    thresholds = quotas.join(cutoffs, ["source_key", "budget_no"], "left").fillna(
        {"threshold": 0}
    )
    return MixPlan(stage(thresholds, "thresholds"), tuple(shares), seed)


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for the words per unit weight at which capped targets sum to the budget, or all sources are capped."""
    rate = 0.0
    while True:
        capped = cap <= F.col("weight") * rate
        allocated, uncapped_weight = sources.agg(
            F.sum(F.when(capped, cap)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (budget - (allocated or 0)) / uncapped_weight) <= rate
        ):
            return rate
        rate = next_rate


def _find_thresholds(hashes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the hash threshold per source and budget that brings the sampled word count closest to ``wanted``.

    A word count histogram over the leading hash bits identifies the bucket where the cumulative count reaches the
    target. Only that bucket is refined using the next bits, until it contains a single hash value.
    """
    quota_keys = ["source_key", "budget_no"]
    cumulative_words = F.sum("words").over(
        Window.partitionBy(*quota_keys).orderBy("bucket")
    )
    boundaries = quotas.withColumn("bucket", F.lit(0).cast("long"))
    for shift in range(SAMPLE_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucketed = hashes.withColumn(
            "bucket", F.shiftright("draw", shift + BUCKET_BITS)
        )
        boundary_rows = lookup_join(
            bucketed, boundaries, ["source_key", "bucket"], ["draw"]
        )
        histogram = boundary_rows.groupBy(
            *quota_keys, "wanted", F.shiftright("draw", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        remainders = histogram.withColumn(
            "wanted", F.col("wanted") - (cumulative_words - F.col("words"))
        )
        boundaries = stage(
            remainders.filter("wanted > 0 AND wanted <= words"), "boundaries"
        )
        if boundaries.filter("low < high").isEmpty():
            break
    include_boundary = F.col("wanted") * 2 >= F.col("words")
    return boundaries.select(
        *quota_keys, (F.col("low") + include_boundary.cast("long")).alias("threshold")
    )


def _source_join_key() -> Column:
    """Return a null-safe join key that keeps the null source distinct from all others."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def _sample_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), 64 - SAMPLE_HASH_BITS
    ).alias("draw")
