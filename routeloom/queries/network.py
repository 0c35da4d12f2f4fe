"""Flight network queries over raw coupons."""

from pyspark.sql import DataFrame, SparkSession

from routeloom.operators import network
from routeloom.sources.tables import read_table


def segment_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and operating carrier metrics for each directional airport pair."""
    return network.segment_traffic(read_table(spark, data_dir, "coupons"))


def connecting_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connecting arrivals per airport to identify hubs that are not visible at the route level."""
    return network.connecting_airports(read_table(spark, data_dir, "coupons"))


def operating_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate legs by ticketing carrier and operating carrier."""
    return network.operating_partners(read_table(spark, data_dir, "coupons"))


def directional_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each itinerary at its trip breaks into directional markets with their airport paths."""
    return network.directional_markets(read_table(spark, data_dir, "coupons"))
