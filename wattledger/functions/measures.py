"""Capacity and outage metrics, and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, as_column

HOURS_PER_DAY = 24
FULL_OUTAGE_PERCENT = 100
# Floating-point sums vary slightly between runs, so they are compared at this many decimal places.
SUM_DECIMALS = 6

_INTEGER_LIMIT = 2.0**63
# The largest double has 309 digits, which fit in 18 groups of 18.
_GROUP_DIGITS = _GROUPS = 18


def in_outage(percent: ColumnOrName = "percent_outage") -> Column:
    return as_column(percent) > 0


def is_full_outage(percent: ColumnOrName = "percent_outage") -> Column:
    return as_column(percent) >= FULL_OUTAGE_PERCENT


def safe_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is 0, without rounding or clamping."""
    part, total = as_column(part), as_column(total)
    return F.when(total == 0, 0.0).otherwise(part / total * 100)


def lost_mwh(outage_mw: ColumnOrName = "outage_mw") -> Column:
    """Aggregate daily outage readings into lost energy in MWh."""
    return F.sum(outage_mw) * HOURS_PER_DAY


def outage_totals() -> list[Column]:
    """Return aggregates for total capacity, total outage and percent outage (a ratio of sums, not a mean of ratios)."""
    capacity = F.sum("capacity_mw")
    outage = F.sum("outage_mw")
    return [
        capacity.alias("total_capacity_mw"),
        outage.alias("total_outage_mw"),
        safe_percent(outage, capacity).alias("percent_outage"),
    ]


def one_decimal(value: ColumnOrName) -> Column:
    """Format a double to one decimal place using its exact binary value, rounding ties away from zero.

    The double 0.15 is just below the midpoint and formats as 0.1, while 0.25 formats as 0.3. Spark's
    ``round`` and ``format_string`` get the first wrong and ``format_number`` the second, so the fraction is
    rounded with integer arithmetic: any fraction of at least 0.05 is an exact integer when scaled by 2**59.
    """
    value = as_column(value)
    magnitude = F.abs(value)
    integer_part = F.floor(magnitude)
    scaled_fraction = F.floor((magnitude - integer_part) * float(2**59))
    tenths = F.shiftright(scaled_fraction * 10 + 2**58, 59)
    sign = F.when(value < 0, "-").otherwise("")
    integer_str = (integer_part + (tenths == 10).cast("long")).cast("string")
    tenths_str = (tenths % 10).cast("string")
    return (
        F.when(value == 0, "0.0")
        .when(
            magnitude < _INTEGER_LIMIT,
            F.concat(sign, integer_str, F.lit("."), tenths_str),
        )
        .when(
            magnitude < float("inf"),
            F.concat(sign, _format_large_double(magnitude), F.lit(".0")),
        )
    )


def _format_large_double(magnitude: Column) -> Column:
    """Format every digit of a double beyond the 64-bit integer range. Spark prints only the first 17.

    The value is scaled down to fit a long, then repeatedly doubled as an array of digit groups.
    """
    base = 10**_GROUP_DIGITS
    exponent = F.floor(F.log2(magnitude)) - 55

    def multiply_by_two(groups: Column, _: Column) -> Column:
        carries = F.transform(
            F.slice(groups, 2, _GROUPS), lambda group: (group * 2 >= base).cast("long")
        )
        return F.zip_with(
            groups,
            carries,
            lambda group, carry: group * 2 % base + F.coalesce(carry, F.lit(0)),
        )

    mantissa = (magnitude / F.pow(2.0, exponent)).cast("long")
    initial_groups = F.array_append(
        F.array_repeat(F.lit(0).cast("long"), _GROUPS - 1), mantissa
    )
    groups = F.aggregate(
        F.sequence(F.lit(1), exponent), initial_groups, multiply_by_two
    )
    padded = F.transform(
        groups, lambda group: F.lpad(group.cast("string"), _GROUP_DIGITS, "0")
    )
    return F.ltrim(F.array_join(padded, ""), F.lit("0"))
