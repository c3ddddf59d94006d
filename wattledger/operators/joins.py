"""Joins that broadcast a table only if its measured size is small enough, and salt hot keys otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import unique_column_name
from wattledger.operators.sizes import fits_within
from wattledger.operators.staging import stage

BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT = 1_000_000
# Maximum number of keys to salt. Any key outside the largest 10,000 holds under 0.01% of the rows and needs no salt.
HOT_KEYS = 10_000
ANCHOR_LENGTH = 3


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the session allows broadcasts and the measured size of ``df`` is within ``BROADCAST_BYTES``."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return fits_within(df, BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` allows it; otherwise leave the join strategy to Spark."""
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join the large ``rows`` table to a ``lookup`` with few rows per key, handling skewed join keys.

    The lookup is read once to measure it and once to join it, so ``stage`` it if it is expensive. A small lookup is
    broadcast. A large one is shuffled, with each hot key salted in proportion to its row count: its lookup rows are
    replicated once per salt, and each row is assigned a salt by hashing its ``spread_by`` columns. These should vary
    within a key; unlike a random salt, their hash is deterministic across task retries.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    return _salted_join(rows, lookup, on, spread_by, how)


def substring_join(
    rows: DataFrame, texts: Column, terms: DataFrame, term_col: str
) -> DataFrame:
    """Join each row once to every row of ``terms`` whose term is a substring of an element of its ``texts`` array.

    A text can only contain a term if it contains the term's prefix. So the short n-grams of the concatenated
    texts are equi-joined to those prefixes and the candidates are checked against the full term, which is exact and
    avoids a cross join.
    """
    # A lookahead captures the n-gram starting at every position, including overlapping ones.
    patterns = (
        F.lit(f"(?s)(?=(.{{{length}}}))") for length in range(ANCHOR_LENGTH + 1)
    )
    ngrams = F.concat(
        *(
            F.regexp_extract_all(F.array_join("_texts", " "), pattern)
            for pattern in patterns
        )
    )
    ngrams_df = rows.withColumn("_texts", texts).withColumn(
        "_anchor", F.explode(F.array_distinct(ngrams))
    )
    prefixes_df = terms.withColumn("_anchor", F.substring(term_col, 1, ANCHOR_LENGTH))
    candidates = lookup_join(
        ngrams_df, prefixes_df, ["_anchor"], spread_by=rows.columns
    )
    return candidates.filter(
        F.exists("_texts", lambda text: text.contains(F.col(term_col)))
    ).drop("_texts", "_anchor")


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    salt_col, num_salts_col = (
        unique_column_name(name, [*rows.columns, *lookup.columns])
        for name in ("_salt", "_salts")
    )
    salt_counts = (
        rows.groupBy(*on)
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias(num_salts_col))
        .filter(F.col(num_salts_col) > 1)
    )
    hot_keys = F.broadcast(
        stage(salt_counts.orderBy(F.desc(num_salts_col)).limit(HOT_KEYS), "hot-keys")
    )
    num_salts = F.coalesce(num_salts_col, F.lit(1))

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(on), "left")
            .withColumn(salt_col, salt_expr)
            .drop(num_salts_col)
        )

    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return (
        add_salt(rows, F.pmod(F.xxhash64(*spread_by), num_salts))
        .join(replicated_lookup, [*on, salt_col], how)
        .drop(salt_col)
    )
