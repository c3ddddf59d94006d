"""Helpers that build small DataFrames for the training-data operator tests. All texts and vectors are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "size",
    "score",
    "row",
    "node",
    "root",
    "kept",
    "copies",
    "target",
    "offset",
    "length",
    "key",
    "draw",
    "turn",
    "label",
    "cohort",
    "payload",
    "passage",
    "fingerprint",
    "cluster",
    "source_key",
    "host",
    "group",
    "rank",
    "license",
    "component_id",
    "held_out",
    "quality",
    "ids",
    "vector",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "a\xa0b c \x1c d\x00e",
    "ÉCOLE École İ ΟΔΟΣ é ́ 😀",
    "w" * 3000,
]


def table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns that expose column name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(arrow_table).coalesce(3).withColumns(extra_columns)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id long, text string", list(rows))


def embeddings(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return table(spark, "vec_id long, embedding array<float>, label int", rows)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 7)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def reference_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
