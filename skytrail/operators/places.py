"""Place analytics over the gazetteer and the country lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrail.functions.geo import haversine_m, latitude_reach_deg
from skytrail.functions.text import name_words
from skytrail.operators.geo_join import nearest_point, within_distance

# Radius of a "nearby" search in metres, and the name keyword of a hotel.
DEFAULT_RADIUS_M = 10_000.0
HOTEL_KEYWORD = "hotel"


def project_places(places: DataFrame) -> DataFrame:
    """Each place's name, country code and modelled elevation; no row is dropped."""
    return places.select("name", "country_code", "dem")


def country_elevations(places: DataFrame, code: str) -> DataFrame:
    """Modelled elevations of the places whose country code equals ``code`` exactly."""
    return places.where(F.col("country_code") == F.lit(code)).select("dem")


def mean_elevation(places: DataFrame, code: str) -> DataFrame:
    """Mean modelled elevation over one country's places (-9999 included); one row, NULL if none."""
    return country_elevations(places, code).agg(F.avg("dem").cast("double").alias("mean_elevation"))


def name_word_counts(places: DataFrame) -> DataFrame:
    """Occurrences of every space-separated word of the place names, most frequent first.

    Words are counted with a partial aggregate before the shuffle, so a very common
    word collapses on the map side.
    """
    return (
        places.select(F.explode(name_words("name")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("word").asc())
    )


# DuckDB splits like Spark here: rtrim, then a split at each single space, keeping empty words.
NAME_WORD_COUNTS_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split(rtrim(name, ' '), ' ')) AS word FROM places
  WHERE name IS NOT NULL AND NOT (name <> '' AND rtrim(name, ' ') = '')
) GROUP BY word ORDER BY count DESC, word
"""


def country_names(countries: DataFrame) -> DataFrame:
    """One name per country code: the smallest name listed with it."""
    return countries.where(F.col("code").isNotNull()).groupBy("code").agg(F.min("name").alias("name"))


def top_country(places: DataFrame, countries: DataFrame) -> DataFrame:
    """Name of the country code with the most places (ties to the smaller code).

    The winner is chosen before the lookup, so an unnamed code can win and then
    reads as the empty string. No row when no place has a country code.
    """
    winner = (
        places.where(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("country_code").asc())
        .limit(1)
    )
    names = country_names(countries)
    return winner.join(names, winner["country_code"] == names["code"], "left").select(
        F.coalesce(F.col("name"), F.lit("")).alias("country")
    )


TOP_COUNTRY_SQL = """
WITH w AS (
  SELECT country_code FROM places WHERE country_code IS NOT NULL
  GROUP BY country_code ORDER BY count(*) DESC, country_code LIMIT 1
)
SELECT coalesce((SELECT min(name) FROM countries c WHERE c.code = w.country_code), '') AS country FROM w
"""


def _hotels_within(places: DataFrame, lat: float, lon: float, radius_m: float, keyword: str) -> DataFrame:
    reach = latitude_reach_deg(radius_m)
    near = places.where(
        F.col("latitude").between(lat - reach, lat + reach)
        & F.lower(F.col("name")).contains(keyword)
    ).withColumn("distance_m", haversine_m(F.lit(float(lat)), F.lit(float(lon)), "latitude", "longitude"))
    return near.where(F.col("distance_m") <= F.lit(float(radius_m)))


def count_places_nearby(places: DataFrame, lat: float, lon: float, radius_m: float = DEFAULT_RADIUS_M,
                        keyword: str = HOTEL_KEYWORD) -> DataFrame:
    """How many places whose lower-cased name contains ``keyword`` lie within ``radius_m`` of a point.

    A latitude band that no qualifying place can lie outside (|Δφ| ≤ d/R) is pushed
    to the scan first; the exact haversine test follows. One row.
    """
    return _hotels_within(places, lat, lon, radius_m, keyword).agg(F.count(F.lit(1)).alias("count"))


def nearby_places(places: DataFrame, lat: float, lon: float, radius_m: float = DEFAULT_RADIUS_M,
                  keyword: str = HOTEL_KEYWORD) -> DataFrame:
    """The places counted by ``count_places_nearby``, nearest first, with their distance in metres."""
    return (
        _hotels_within(places, lat, lon, radius_m, keyword)
        .select("geonameid", "name", "distance_m")
        .orderBy("distance_m", "geonameid")
    )


def first_hotel_position(places: DataFrame, keyword: str = HOTEL_KEYWORD) -> DataFrame:
    """Coordinates of the hotel with the smallest id: a search centre taken from the data; one row at most."""
    return (
        places.where(
            F.lower(F.col("name")).contains(keyword)
            & F.col("latitude").isNotNull()
            & F.col("longitude").isNotNull()
        )
        .orderBy("geonameid")
        .limit(1)
        .select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    )


HAVERSINE_SQL = (
    "2 * 6371000 * asin(sqrt(least(1, pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    " + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"
)

HOTELS_NEAR_FIRST_HOTEL_SQL = """
WITH c AS (
  SELECT latitude AS lat, longitude AS lon FROM places
  WHERE lower(name) LIKE '%hotel%' AND latitude IS NOT NULL AND longitude IS NOT NULL
  ORDER BY geonameid LIMIT 1
)
SELECT p.geonameid, p.name, {dist} AS distance_m
FROM places p, c
WHERE lower(p.name) LIKE '%hotel%' AND {dist} <= 10000
ORDER BY distance_m, geonameid
""".format(dist=HAVERSINE_SQL.format(lat1="c.lat", lon1="c.lon", lat2="p.latitude", lon2="p.longitude"))

COUNT_HOTELS_NEAR_FIRST_HOTEL_SQL = (
    "SELECT count(*) AS count FROM (" + HOTELS_NEAR_FIRST_HOTEL_SQL.replace("ORDER BY distance_m, geonameid", "") + ")"
)


def elevation_by_country(places: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country code of the places: number of places, mean modelled elevation and the name."""
    per_code = (
        places.where(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("places"), F.avg("dem").cast("double").alias("mean_dem"))
    )
    names = country_names(countries)
    return per_code.join(names, per_code["country_code"] == names["code"], "left").select(
        "country_code", F.coalesce(F.col("name"), F.lit("")).alias("name"), "places", "mean_dem"
    )


ELEVATION_BY_COUNTRY_SQL = """
SELECT p.country_code, coalesce(n.name, '') AS name, count(*) AS places, avg(p.dem) AS mean_dem
FROM places p LEFT JOIN (SELECT code, min(name) AS name FROM countries GROUP BY code) n
  ON n.code = p.country_code
WHERE p.country_code IS NOT NULL
GROUP BY p.country_code, n.name
"""


def top_words_by_country(places: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent place-name words in each country, ranked 1..k.

    Words are counted per (country, word) with a partial aggregate; the per-country
    top-k filter on ``row_number`` lets Spark cut each partition to k rows per
    country before the window's shuffle, so the largest country does not land
    whole in one task.
    """
    counts = (
        places.where(F.col("country_code").isNotNull())
        .select("country_code", F.explode(name_words("name")).alias("word"))
        .groupBy("country_code", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("country_code").orderBy(F.col("count").desc(), F.col("word").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("country_code", F.col("rank").cast("int").alias("rank"), "word", "count")
    )


TOP_WORDS_BY_COUNTRY_SQL = """
WITH w AS (
  SELECT country_code, unnest(string_split(rtrim(name, ' '), ' ')) AS word FROM places
  WHERE country_code IS NOT NULL AND name IS NOT NULL AND NOT (name <> '' AND rtrim(name, ' ') = '')
), c AS (
  SELECT country_code, word, count(*) AS count FROM w GROUP BY country_code, word
), r AS (
  SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY count DESC, word) AS rank FROM c
)
SELECT country_code, CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank <= 10
"""




def hotels_near_airports(airports: DataFrame, places: DataFrame, radius_m: float = DEFAULT_RADIUS_M,
                         keyword: str = HOTEL_KEYWORD) -> DataFrame:
    """For every airport, how many places named like a hotel lie within ``radius_m``; 0 when none.

    Hotels are selected first, then paired with airports by the grid distance join,
    counted per airport, and attached back to the full airport list.
    """
    from skytrail.operators.geo_join import nearest_point, within_distance

    hotels = places.where(F.lower(F.col("name")).contains(keyword)).select(
        "geonameid", "latitude", "longitude"
    )
    centres = airports.select("iata", "lat", "long")
    pairs = within_distance(centres, hotels, radius_m)
    counts = pairs.groupBy("iata").agg(F.count(F.lit(1)).alias("hotels"))
    return airports.select("iata").join(counts, "iata", "left").select(
        "iata", F.coalesce(F.col("hotels"), F.lit(0)).cast("long").alias("hotels")
    )


HOTELS_NEAR_AIRPORTS_SQL = """
SELECT a.iata, count(p.geonameid) AS hotels
FROM airports a LEFT JOIN places p
  ON lower(p.name) LIKE '%hotel%' AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL
 AND {dist} <= 10000
GROUP BY a.iata
""".format(dist=HAVERSINE_SQL.format(lat1="a.lat", lon1="a.long", lat2="p.latitude", lon2="p.longitude"))


def nearest_town_to_airport(airports: DataFrame, places: DataFrame) -> DataFrame:
    """For every airport, the nearest populated place (feature class P) and its distance in metres.

    Equally near towns: the smallest geonameid. Without any town the three columns are null.
    """
    towns = places.where(F.col("feature_class") == "P")
    nearest = nearest_point(airports.dropDuplicates(["iata"]), towns, "iata", F.struct("geonameid", F.col("name").alias("town")))
    return airports.select("iata").join(nearest, "iata", "left").select("iata", "value.geonameid", "value.town", "distance_m")


NEAREST_TOWN_TO_AIRPORT_SQL = """
SELECT iata, geonameid, name AS town, distance_m
FROM (SELECT a.iata, p.geonameid, p.name, {dist} AS distance_m
      FROM airports a LEFT JOIN places p ON p.feature_class = 'P')
QUALIFY row_number() OVER (PARTITION BY iata ORDER BY distance_m, geonameid) = 1
""".format(dist=HAVERSINE_SQL.format(lat1="a.lat", lon1="a.long", lat2="p.latitude", lon2="p.longitude"))


_MOST_COMMON_CODE_SQL = """
  SELECT country_code FROM places WHERE country_code IS NOT NULL
  GROUP BY country_code ORDER BY count(*) DESC, country_code LIMIT 1
"""

ELEVATIONS_OF_MOST_COMMON_COUNTRY_SQL = (
    "SELECT dem FROM places WHERE country_code = (" + _MOST_COMMON_CODE_SQL + ")"
)

MEAN_ELEVATION_OF_MOST_COMMON_COUNTRY_SQL = (
    "SELECT CAST(avg(dem) AS DOUBLE) AS mean_elevation FROM places WHERE country_code = ("
    + _MOST_COMMON_CODE_SQL
    + ")"
)

PROJECT_PLACES_SQL = "SELECT name, country_code, dem FROM places"



def places_by_feature_class(places: DataFrame) -> DataFrame:
    """Per country code and feature class: places, mean known population (population above 0;
    NULL if none) and the highest modelled elevation that is not the no-data value -9999."""
    return (
        places.where(F.col("country_code").isNotNull())
        .groupBy("country_code", "feature_class")
        .agg(
            F.count(F.lit(1)).alias("places"),
            F.avg(F.when(F.col("population") > 0, F.col("population"))).alias("mean_population"),
            F.max(F.when(F.col("dem") != -9999, F.col("dem"))).alias("max_dem"),
        )
    )


PLACES_BY_FEATURE_CLASS_SQL = """
SELECT country_code, feature_class, count(*) AS places,
       avg(CASE WHEN population > 0 THEN population END) AS mean_population,
       max(CASE WHEN dem <> -9999 THEN dem END) AS max_dem
FROM places WHERE country_code IS NOT NULL GROUP BY country_code, feature_class
"""


def airport_city_places(airports: DataFrame, places: DataFrame) -> DataFrame:
    """For every airport, the nearest populated place that goes by the name of its city.

    A place goes by its name, its ASCII name and every alternate name; case and outer spaces don't matter. Equally
    near: the smallest geonameid. The place's columns are null if no place has the name or the airport no position.
    """
    called = lambda name: F.lower(F.trim(name))
    cities = airports.select(called("city").alias("called"), "lat", "long").where("called <> ''").distinct()
    names = F.concat(F.array("name", "asciiname"), F.coalesce(F.split("alternatenames", ","), F.expr("array()")))
    towns = places.where(F.col("feature_class") == "P").select(
        "geonameid", "name", "latitude", "longitude", F.explode(F.array_distinct(F.transform(names, called))).alias("called")
    )
    place = F.struct(haversine_m("lat", "long", "latitude", "longitude").alias("distance_m"), "geonameid", F.col("name").alias("place"))
    nearest = (
        towns.join(cities, "called")
        .select("called", "lat", "long", place.alias("place"))
        .where("place.distance_m IS NOT NULL")
        .groupBy("called", "lat", "long")
        .agg(F.min("place").alias("place"))
    )
    return (
        airports.select("iata", "city", "lat", "long", called("city").alias("called"))
        .join(nearest, ["called", "lat", "long"], "left")
        .select("iata", "city", "place.geonameid", "place.place", "place.distance_m")
    )


AIRPORT_CITY_PLACES_SQL = """
WITH n AS (
  SELECT DISTINCT geonameid, name, latitude, longitude, lower(trim(called, ' ')) AS called
  FROM (SELECT *, unnest([name, asciiname] || coalesce(string_split(alternatenames, ','), [])) AS called
        FROM places WHERE feature_class = 'P')
), m AS (
  SELECT a.iata, n.geonameid, n.name, {dist} AS distance_m
  FROM airports a JOIN n ON n.called = lower(trim(a.city, ' ')) AND n.called <> ''
  WHERE distance_m IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.iata ORDER BY distance_m, geonameid) = 1
)
SELECT a.iata, a.city, m.geonameid, m.name AS place, m.distance_m FROM airports a LEFT JOIN m USING (iata)
""".format(dist=HAVERSINE_SQL.format(lat1="a.lat", lon1="a.long", lat2="n.latitude", lon2="n.longitude"))
