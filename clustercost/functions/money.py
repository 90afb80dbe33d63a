"""Exact decimal arithmetic for prices and costs.

Prices are stored as doubles and hours as floats, but they represent decimals of scale 5 and 3.
Costs are computed and summed as decimals, so totals are independent of row order. The precisions
are chosen to keep every product within 38 digits, so Spark never reduces the scale.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, try_multiply

SHEET_PRICE_TYPE = "decimal(14,5)"
QUOTE_PRICE_TYPE = "decimal(14,12)"
HOURS_TYPE = "decimal(23,3)"


def sheet_price(price_col: str) -> Column:
    """Cast an offer's price column to an exact decimal."""
    return col(price_col).try_cast(SHEET_PRICE_TYPE)


def instance_hours(instance_count_col: str = "node_ct") -> Column:
    """Compute a job's exact billable hours: its instance count times ``walltime_hrs``."""
    thousandths = floor(col("walltime_hrs").cast("double") * 1000 + 0.5)
    hours = thousandths * lit(Decimal("0.001"))
    return try_multiply(hours, col(instance_count_col)).try_cast(HOURS_TYPE)


def job_cost(price: Column, instance_count_col: str = "node_ct") -> Column:
    """Compute job cost at an exact hourly price, rounded half up to cents; no minimum applies."""
    return F.round(price * instance_hours(instance_count_col), 2)


def cast_decimals_to_double(report: DataFrame) -> DataFrame:
    """Cast a report's decimal columns to double. Call this only after all arithmetic is done."""
    decimal_cols = [
        name for name, sql_type in report.dtypes if sql_type.startswith("decimal")
    ]
    return report.withColumns({name: col(name).cast("double") for name in decimal_cols})
