"""Column expressions for the five derived metrics.

Metrics are computed in double precision. The order of operations must be preserved, because a
last-bit rounding difference can change the truncated result. A metric is null if an input is null,
its divisor is zero or the result overflows its type.

The ``*_at_rpp`` metrics multiply by the regional price parity to express an amount at local
prices. They are not purchasing-power measures, which would divide by it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicmart.functions.numbers import round_half_even, truncate

# GDP is published in millions; the stored unit multiplier is ignored.
GDP_UNIT = 1_000_000

METRICS = (
    "gdp_per_capita",
    "employment_rate",
    "gdp_at_rpp",
    "gdp_per_capita_at_rpp",
    "median_household_income_at_rpp",
)


def per_capita(gdp: Column, population: Column) -> Column:
    """Return GDP per capita, truncated to whole currency units."""
    return truncate(F.try_divide(gdp.cast("double") * GDP_UNIT, population))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return a ratio as a percentage, rounded half-even to two decimal places."""
    return round_half_even(F.try_divide(numerator.cast("double"), denominator) * 100)


def adjust_for_prices(amount: Column, price_index: Column) -> Column:
    """Scale an amount by a base-100 price index and truncate it to a whole number."""
    return truncate(amount.cast("double") * price_index.cast("double") / 100)


def metric_columns() -> dict[str, Column]:
    """Build the ``METRICS`` expressions from ``gdp_value``, ``rpp_value`` and census measures."""
    gdp, rpp = F.col("gdp_value"), F.col("rpp_value")
    gdp_per_capita = per_capita(gdp, F.col("total_population"))
    return {
        "gdp_per_capita": gdp_per_capita,
        "employment_rate": percentage(
            F.col("civ_employed"), F.col("civ_labor_force_total")
        ),
        "gdp_at_rpp": adjust_for_prices(gdp, rpp),
        "gdp_per_capita_at_rpp": adjust_for_prices(gdp_per_capita, rpp),
        "median_household_income_at_rpp": adjust_for_prices(
            F.col("median_household_income"), rpp
        ),
    }
