"""Per-unit Markov chain forecasts over three states: available, reduced and down."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.analytics.scope import UNIT_KEY, per_feed
from wattledger.analytics.series import adjacent_day_value
from wattledger.functions.columns import pushdown_barrier
from wattledger.functions.measures import in_outage, is_full_outage

STATES = ("available", "reduced", "down")


def unit_state() -> Column:
    """Return a reading's state as an index into ``STATES``."""
    return in_outage().cast("int") + is_full_outage().cast("int")


@per_feed
def transition_chances(outages: DataFrame) -> DataFrame:
    """Return each unit's ``last_date``, ``last_state`` and transition probabilities as ``<from>_to_<to>`` columns.

    Transitions are counted between consecutive days. Add-one (Laplace) smoothing prevents zero probabilities.
    """
    transitions = outages.withColumn("state", unit_state()).withColumn(
        "before", adjacent_day_value("state", -1)
    )
    counts = transitions.groupBy(*UNIT_KEY).agg(
        F.max("period_date").alias("last_date"),
        F.max_by("state", "period_date").alias("last_state"),
        *(
            (F.count_if((F.col("before") == i) & (F.col("state") == j)) + 1).alias(
                f"{src}_to_{dst}"
            )
            for (i, src), (j, dst) in product(enumerate(STATES), repeat=2)
        ),
    )
    outgoing_totals = {
        src: sum(F.col(f"{src}_to_{dst}") for dst in STATES) for src in STATES
    }
    source_states = {f"{src}_to_{dst}": src for src, dst in product(STATES, STATES)}
    probabilities = {
        transition: F.col(transition) / outgoing_totals[src]
        for transition, src in source_states.items()
    }
    return counts.select(
        *UNIT_KEY, "last_date", "last_state", pushdown_barrier(**probabilities)
    )


@per_feed
def state_outlook(outages: DataFrame, days: int = 30) -> DataFrame:
    """Forecast each unit's state probabilities and cumulative expected down days, ``days`` after its last reading."""

    def advance_one_day(acc: Column, _: Column) -> Column:
        probabilities = {
            dst: sum(acc[f"p_{src}"] * F.col(f"{src}_to_{dst}") for src in STATES)
            for dst in STATES
        }
        return F.struct(
            *(probabilities[state].alias(f"p_{state}") for state in STATES),
            (acc["expected_down_days"] + probabilities["down"]).alias(
                "expected_down_days"
            ),
        )

    initial_state = F.struct(
        *(
            (F.col("last_state") == i).cast("double").alias(f"p_{state}")
            for i, state in enumerate(STATES)
        ),
        F.lit(0.0).alias("expected_down_days"),
    ).cast(
        f"struct<{', '.join(f'p_{state}: double' for state in STATES)}, expected_down_days: double>"
    )
    forecast = F.aggregate(
        F.sequence(F.lit(1), F.lit(days)), initial_state, advance_one_day
    )
    return transition_chances(outages).select(
        *UNIT_KEY, "last_date", F.inline(F.array(forecast))
    )
