"""Flight jobs over a data folder (tables ``flights``, ``carriers``, ``airports``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrail.operators import aircraft
from skytrail.operators import flights as ops
from skytrail.operators import late_arrivals
from skytrail.sources import tables
from skytrail.sources.views import register_flight_views, registered_views as list_flight_views


def load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's 29 columns, registered as view ``airtraffic`` next to ``carriers`` and ``airports``."""
    feed = tables.flight_feed(spark, data_dir)
    return register_flight_views(feed, tables.carriers(spark, data_dir), tables.airports(spark, data_dir))


def load_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier lookup (Code, Description), registered as view ``carriers``."""
    df = tables.carriers(spark, data_dir)
    df.createOrReplaceTempView("carriers")
    return df


def load_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport lookup, registered as view ``airports``."""
    df = tables.airports(spark, data_dir)
    df.createOrReplaceTempView("airports")
    return df


def registered_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the flight views and list them with their row counts."""
    load_flights(spark, data_dir)
    return list_flight_views(spark)


def flights_per_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flights_per_aircraft(tables.flight_feed(spark, data_dir))


def cancellations_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cancellations_by_reason(tables.flight_feed(spark, data_dir))


def max_weather_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.max_weather_delay(tables.flight_feed(spark, data_dir))


def idle_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.idle_carriers(tables.flight_feed(spark, data_dir), tables.carriers(spark, data_dir))


def route_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers on the busiest route of the feed (the route is chosen by one small aggregate)."""
    flights = tables.flight_feed(spark, data_dir)
    top = ops.busiest_route(flights).first()
    if top is None:
        return ops.route_carriers(flights, tables.carriers(spark, data_dir)).limit(0)
    return ops.route_carriers(flights, tables.carriers(spark, data_dir), top["Origin"], top["Dest"])


def airport_taxi_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.airport_taxi_time(tables.flight_feed(spark, data_dir))


def median_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.median_distance(tables.flight_feed(spark, data_dir))


def carrier_delay_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.carrier_delay_percentile(tables.flight_feed(spark, data_dir))


def discrete_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.discrete_percentile(tables.flight_feed(spark, data_dir))


def airport_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.airport_cancellation_rate(tables.flight_feed(spark, data_dir), tables.airports(spark, data_dir))


def delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.delay_trend(tables.flight_feed(spark, data_dir))


def delay_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.delay_elastic_net(tables.flight_feed(spark, data_dir))


def moving_average_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.moving_average_delay(tables.flight_feed(spark, data_dir))


def moving_average_delay_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.moving_average_delay_by_origin(tables.flight_feed(spark, data_dir))


def carrier_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.carrier_delay_summary(tables.flight_feed(spark, data_dir), tables.carriers(spark, data_dir))


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.route_traffic(tables.flight_feed(spark, data_dir))


def monthly_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_cancellations(tables.flight_feed(spark, data_dir))


def delay_cause_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.delay_cause_totals(tables.flight_feed(spark, data_dir))


def busiest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.busiest_airports(tables.flight_feed(spark, data_dir), tables.airports(spark, data_dir))


def aircraft_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.aircraft_utilisation(tables.flight_feed(spark, data_dir))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_aircraft(tables.flight_feed(spark, data_dir))


def approx_delay_quantiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_delay_quantiles_by_carrier(tables.flight_feed(spark, data_dir))


def flights_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flights_quality_report(tables.flight_records(spark, data_dir))


def flights_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flights_exact_dedup(tables.flight_records(spark, data_dir))


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft.delay_propagation(tables.aircraft_legs(spark, data_dir))


def turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft.turnaround_times(tables.aircraft_legs(spark, data_dir))


def carrier_monthly_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.carrier_monthly_on_time(tables.flight_feed(spark, data_dir))


def late_arrival_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals.late_arrival_prediction(tables.flight_feed(spark, data_dir))


def peak_aircraft_on_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft.peak_aircraft_on_ground(tables.aircraft_legs(spark, data_dir))


def cancellation_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cancellation_subtotals(tables.flight_feed(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft.missed_connections(tables.aircraft_legs(spark, data_dir))
