"""Default market settings used to price workloads unless a job overrides them."""

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

HOME_REGION = "arden-1"
HOME_ZONE = "arden-1a"
SPOT_PRODUCT = "Linux/UNIX (VPC)"

SETTING_PREFIX = "spark.clustercost."


@dataclass(frozen=True)
class Market:
    """The region used to select offers, and the zone and product used to select spot quotes."""

    region: str = HOME_REGION
    zone: str = HOME_ZONE
    product: str = SPOT_PRODUCT


def session_market(spark: SparkSession) -> Market:
    """The market of the named queries, as changed by settings like ``spark.clustercost.region``."""
    values = (
        spark.conf.get(SETTING_PREFIX + field.name, field.default)
        for field in fields(Market)
    )
    return Market(*values)
