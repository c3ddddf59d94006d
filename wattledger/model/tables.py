"""The three model tables and the two views over them."""

import datetime
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from wattledger.functions.measures import outage_totals
from wattledger.operators.joins import broadcast_if_small, lookup_join
from wattledger.operators.sizes import set_size_bound, get_table_size
from wattledger.operators.staging import run_concurrently
from wattledger.schemas import FACILITY_COLUMNS, GENERATOR_VIEW_COLUMNS
from wattledger.sources.partitioning import filter_by_dates


@dataclass(frozen=True)
class Model:
    """Facilities, their units (generators) and one reading (outage) per unit and day.

    ``scope`` lists the columns within which ids are unique: ``feed_id`` in a warehouse, none in an archive.
    """

    facilities: DataFrame
    generators: DataFrame
    outages: DataFrame
    scope: tuple[str, ...] = ()

    def on_day(self, day: datetime.date) -> "Model":
        """Return a copy of the model with its readings filtered to one day."""
        return self.on_days([day])

    def on_days(self, days: Collection[datetime.date]) -> "Model":
        return replace(self, outages=filter_by_dates(self.outages, days))

    def units(self) -> DataFrame:
        """Inner-join units to facilities to add the facility name. Dimension sizes are measured once per model."""
        facilities_size, generators_size = run_concurrently(
            self.generators.sparkSession,
            lambda: get_table_size(self.facilities),
            lambda: get_table_size(self.generators),
        )
        units = lookup_join(
            self.generators,
            self.facilities,
            [*self.scope, "facility_id"],
            ["generator_id"],
        )
        return set_size_bound(
            units,
            generators_size.bytes + generators_size.rows * facilities_size.widest_row,
        )

    def generator_view(self) -> DataFrame:
        """Join each reading to its unit and facility. Orphans are dropped and measures are returned as stored.

        The dimensions are joined first. The readings then need a single join on the unit id, which a large facility
        cannot skew, and filters on names and ids are applied before that join.
        """
        # With the units on the left, the output join key is theirs, so a filter on it can be pushed down to their side.
        readings = broadcast_if_small(self.units()).join(
            self.outages, [*self.scope, "generator_id"]
        )
        return readings.select(*self.scope, *GENERATOR_VIEW_COLUMNS)

    def facility_view(self) -> DataFrame:
        """Return total capacity, outage and outage percentage per facility and day."""
        return (
            self.generator_view()
            .groupBy(*self.scope, "period_date", *FACILITY_COLUMNS)
            .agg(*outage_totals())
        )

    def create_temp_views(self) -> None:
        """Register the tables and both views as temp views for ``spark.sql`` under their own names."""
        for name in ("facilities", "generators", "outages"):
            getattr(self, name).createOrReplaceTempView(name)
        self.generator_view().createOrReplaceTempView("generator_view")
        self.facility_view().createOrReplaceTempView("facility_view")
