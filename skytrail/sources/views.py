"""SQL access to the flight data: the views ``airtraffic``, ``carriers`` and ``airports``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FLIGHT_VIEWS = ("airtraffic", "carriers", "airports")


def register_flight_views(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Expose the feed and both lookups to SQL under their fixed names; returns the feed."""
    flights.createOrReplaceTempView("airtraffic")
    carriers.createOrReplaceTempView("carriers")
    airports.createOrReplaceTempView("airports")
    return flights


def registered_views(spark: SparkSession, names: tuple[str, ...] = FLIGHT_VIEWS) -> DataFrame:
    """One row per registered flight view: its name and how many rows it returns."""
    present = {t.name.lower() for t in spark.catalog.listTables() if t.isTemporary}
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("name"), F.col("rows")
        )
        for name in names
        if name in present
    ]
    if not counts:
        return spark.createDataFrame([], "name string, rows bigint")
    return reduce(DataFrame.unionByName, counts)


def flight_views_registered(spark: SparkSession, names: tuple[str, ...] = FLIGHT_VIEWS) -> bool:
    """True when every flight view can be queried by name."""
    return all(spark.catalog.tableExists(name) for name in names)
