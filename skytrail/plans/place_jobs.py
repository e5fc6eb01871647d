"""Place jobs over a data folder (tables ``places``, ``countries``, ``airports``).

Jobs that need a parameter (a country code, a search point) take it from the data
with one small aggregate: the country with the most places, and the position of
the hotel with the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail.operators import places as ops
from skytrail.sources import tables


def load_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place gazetteer with its 19 typed columns."""
    return tables.places(spark, data_dir)


def load_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country lookup of name and two-letter code."""
    return tables.countries(spark, data_dir)


def project_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.project_places(tables.places(spark, data_dir))


def most_common_country_code(places: DataFrame) -> str | None:
    """The country code with the most places (ties to the smaller code), or None."""
    row = (
        places.where(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .count()
        .orderBy(F.col("count").desc(), F.col("country_code"))
        .select("country_code")
        .first()
    )
    return None if row is None else row[0]


def country_elevations(spark: SparkSession, data_dir: str) -> DataFrame:
    places = tables.places(spark, data_dir)
    return ops.country_elevations(places, most_common_country_code(places) or "")


def mean_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    places = tables.places(spark, data_dir)
    return ops.mean_elevation(places, most_common_country_code(places) or "")


def name_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.name_word_counts(tables.places(spark, data_dir))


def top_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_country(tables.places(spark, data_dir), tables.countries(spark, data_dir))


def _search_centre(places: DataFrame) -> tuple[float, float] | None:
    row = ops.first_hotel_position(places).first()
    return None if row is None else (float(row["lat"]), float(row["lon"]))


def count_places_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    places = tables.places(spark, data_dir)
    centre = _search_centre(places)
    if centre is None:
        return ops.count_places_nearby(places.limit(0), 0.0, 0.0)
    return ops.count_places_nearby(places, *centre)


def nearby_places(spark: SparkSession, data_dir: str) -> DataFrame:
    places = tables.places(spark, data_dir)
    centre = _search_centre(places)
    if centre is None:
        return ops.nearby_places(places.limit(0), 0.0, 0.0)
    return ops.nearby_places(places, *centre)


def elevation_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.elevation_by_country(tables.places(spark, data_dir), tables.countries(spark, data_dir))


def hotels_near_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hotels_near_airports(tables.airports(spark, data_dir), tables.places(spark, data_dir))


def nearest_town_to_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.nearest_town_to_airport(tables.airports(spark, data_dir), tables.places(spark, data_dir))


def top_words_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_words_by_country(tables.places(spark, data_dir))


def places_by_feature_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.places_by_feature_class(tables.places(spark, data_dir))


def airport_city_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.airport_city_places(tables.airports(spark, data_dir), tables.places(spark, data_dir))
