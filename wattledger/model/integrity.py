"""Referential integrity checks for the three model tables. These report the orphans that the views silently drop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.model.tables import Model


def find_integrity_violations(model: Model) -> DataFrame:
    """Return one row per unknown or unused id, with the number of readings dropped because of it.

    Readings are aggregated per unit first, so the large table is scanned once and never joined directly. Each unit then
    emits an entry for its own id and its facility's, recording whether it defines the id and how many readings use it.
    """
    unit_key = [*model.scope, "generator_id"]
    reading_counts = model.outages.groupBy(*unit_key).agg(
        F.count("*").alias("readings")
    )
    units = model.generators.join(reading_counts, unit_key, "full")

    def build_id_entry(
        entity: str, is_defined: Column, reading_count: Column
    ) -> Column:
        fields = {
            "entity": F.lit(entity),
            "entity_id": F.col(f"{entity}_id"),
            "listed": is_defined,
            "readings": reading_count,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    unit_entries = F.array(
        build_id_entry(
            "generator", F.col("facility_id").isNotNull(), F.col("readings")
        ),
        build_id_entry("facility", F.lit(False), F.coalesce("readings", F.lit(0))),
    )
    facility_entries = F.array(build_id_entry("facility", F.lit(True), F.lit(None)))
    entries_df = units.select(*model.scope, F.inline(unit_entries)).filter(
        "entity_id IS NOT NULL"
    )
    entries_df = entries_df.union(
        model.facilities.select(*model.scope, F.inline(facility_entries))
    )
    id_stats = entries_df.groupBy(*model.scope, "entity", "entity_id").agg(
        F.bool_or("listed").alias("listed"), F.sum("readings").alias("readings")
    )
    violation_prefix = F.when(~F.col("listed"), "unknown_").when(
        F.col("readings").isNull(), "unused_"
    )
    violations = id_stats.withColumn(
        "finding", F.concat(violation_prefix, "entity")
    ).filter("finding IS NOT NULL")
    return violations.select(*model.scope, "finding", "entity_id", "readings").fillna(
        {"readings": 0}
    )


def count_table_rows(model: Model) -> DataFrame:
    """Return the ``row_count`` of each of the three tables, per feed for a warehouse model."""

    def count_rows(table_name: str) -> DataFrame:
        counts = (
            getattr(model, table_name)
            .groupBy(*model.scope)
            .agg(F.count("*").alias("row_count"))
        )
        return counts.select(
            *model.scope, F.lit(table_name).alias("table_name"), "row_count"
        )

    return (
        count_rows("facilities")
        .union(count_rows("generators"))
        .union(count_rows("outages"))
    )
