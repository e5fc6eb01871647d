"""Flight analytics over the on-time feed.

Every operator is a pure function of its DataFrame arguments and returns a lazy
DataFrame; nothing is registered or collected. Aggregations run partial on the
map side before their shuffle, lookups (carriers, airports) are joined after the
fact table has been reduced, and no operator needs a Python worker.

Beside several operators sits a DuckDB statement (``*_SQL``) that states the same
result over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrail import schemas
from skytrail.functions.dates import calendar_date, iso_date


def _count_where(cond: Column) -> Column:
    return F.count_if(cond)


# ---------------------------------------------------------------------------
# Counts and lookups
# ---------------------------------------------------------------------------

def flights_per_aircraft(flights: DataFrame) -> DataFrame:
    """Flights per tail number, busiest first.

    Counts the grouping column itself, so the NULL tail-number group reports 0.
    """
    return (
        flights.groupBy("TailNum")
        .agg(F.count("TailNum").alias("count"))
        .orderBy(F.col("count").desc(), F.col("TailNum").asc_nulls_last())
    )


FLIGHTS_PER_AIRCRAFT_SQL = """
SELECT TailNum, count(TailNum) AS count
FROM flights GROUP BY TailNum
ORDER BY count DESC, TailNum ASC NULLS LAST
"""


def cancellations_by_reason(flights: DataFrame, code: str = "D") -> DataFrame:
    """Flight number and destination of every record cancelled for ``code`` (D = security)."""
    return flights.where(F.col("CancellationCode") == F.lit(code)).select("FlightNum", "Dest")


SECURITY_CANCELLATIONS_SQL = """
SELECT FlightNum, Dest FROM flights WHERE CancellationCode = 'D'
"""


def max_weather_delay(flights: DataFrame, first_month: int = 1, last_month: int = 3) -> DataFrame:
    """Longest weather delay in months ``first_month``..``last_month`` of any year; one row."""
    return flights.where(F.col("Month").between(first_month, last_month)).agg(
        F.max("WeatherDelay").cast("int").alias("max_weather_delay")
    )


FIRST_QUARTER_MAX_WEATHER_DELAY_SQL = """
SELECT CAST(max(WeatherDelay) AS INTEGER) AS max_weather_delay
FROM flights WHERE Month BETWEEN 1 AND 3
"""


def idle_carriers(flights: DataFrame, carriers: DataFrame, null_aware: bool = False) -> DataFrame:
    """Carriers in the lookup whose code is on no flight.

    The flight side is first reduced to its distinct codes, so the anti join reads
    a handful of rows instead of the fact table. With ``null_aware`` the join has
    SQL ``NOT IN`` semantics: one flight with a NULL carrier empties the result
    (Spark plans this as a null-aware anti join).
    """
    codes = flights.select(F.col("UniqueCarrier").alias("flown_code")).distinct()
    match = F.col("Code") == F.col("flown_code")
    cond = (match | match.isNull()) if null_aware else match
    return (
        carriers.join(codes, cond, "left_anti")
        .select("Description")
        .orderBy("Description")
    )


IDLE_CARRIERS_SQL = """
SELECT Description FROM carriers c
WHERE NOT EXISTS (SELECT 1 FROM flights f WHERE f.UniqueCarrier = c.Code)
"""


def route_carriers(flights: DataFrame, carriers: DataFrame, origin: str = "LAS", dest: str = "JFK") -> DataFrame:
    """Flights per carrier on one route, named from the lookup, most first.

    Counting happens per code before the join, so only one row per carrier meets
    the lookup; codes missing from the lookup drop out.
    """
    per_code = (
        flights.where((F.col("Origin") == F.lit(origin)) & (F.col("Dest") == F.lit(dest)))
        .groupBy("UniqueCarrier")
        .agg(F.count(F.lit(1)).alias("Num"))
    )
    return (
        per_code.join(carriers, per_code["UniqueCarrier"] == carriers["Code"], "inner")
        .select("Description", "Num")
        .orderBy(F.col("Num").desc(), F.col("Description").asc())
    )


def busiest_route(flights: DataFrame) -> DataFrame:
    """The (Origin, Dest) pair with the most records, ties to the smaller codes; one row at most."""
    return (
        flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
        .groupBy("Origin", "Dest")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), "Origin", "Dest")
        .limit(1)
        .select("Origin", "Dest")
    )


BUSIEST_ROUTE_CARRIERS_SQL = """
WITH route AS (
  SELECT Origin, Dest FROM flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL
  GROUP BY Origin, Dest ORDER BY count(*) DESC, Origin, Dest LIMIT 1
)
SELECT c.Description, count(*) AS Num
FROM flights f JOIN route r ON f.Origin = r.Origin AND f.Dest = r.Dest
JOIN carriers c ON c.Code = f.UniqueCarrier
GROUP BY c.Code, c.Description
ORDER BY Num DESC, c.Description
"""


def airport_taxi_time(flights: DataFrame) -> DataFrame:
    """Mean taxi time per airport over pooled (Origin, TaxiIn) and (Dest, TaxiOut) observations.

    Both observations come out of one scan through a generator, and the mean is
    over all pooled values, not a mean of two means.
    """
    obs = flights.select(
        F.inline(
            F.array(
                F.struct(F.col("Origin").alias("airport"), F.col("TaxiIn").alias("taxi")),
                F.struct(F.col("Dest").alias("airport"), F.col("TaxiOut").alias("taxi")),
            )
        )
    )
    return (
        obs.groupBy("airport")
        .agg(F.avg("taxi").alias("taxi"))
        .orderBy(F.col("taxi").asc_nulls_last(), F.col("airport").asc_nulls_last())
    )


AIRPORT_TAXI_TIME_SQL = """
SELECT airport, avg(taxi) AS taxi FROM (
  SELECT Origin AS airport, TaxiIn AS taxi FROM flights
  UNION ALL
  SELECT Dest AS airport, TaxiOut AS taxi FROM flights
) GROUP BY airport
ORDER BY taxi ASC NULLS LAST, airport ASC NULLS LAST
"""


# ---------------------------------------------------------------------------
# Percentiles
# ---------------------------------------------------------------------------

def median_distance(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median distance, an observed value (2 for 1, 2, 3, 10); one row.

    ``percentile_approx`` keeps a bounded sketch per partition; its rank error is
    at most n / ``accuracy``.
    """
    return flights.agg(
        F.percentile_approx("Distance", 0.5, accuracy).cast("double").alias("median_distance")
    )


MEDIAN_DISTANCE_SQL = """
SELECT CAST(quantile_disc(Distance, 0.5) AS DOUBLE) AS median_distance FROM flights
"""


# Width of the coarse value buckets used to locate a discrete percentile.
PERCENTILE_BUCKET = 4096


def discrete_percentile_of(df: DataFrame, column: str, p: float, descending: bool = False,
                           alias: str = "value") -> DataFrame:
    """Exact discrete percentile of an integer column; one row, NULL when it has no values.

    In ascending (or descending) order of the non-NULL values, the result is the
    first value whose cumulative share reaches ``p``. The values are reduced to a
    histogram (combined map-side), then located in two bounded ordered steps: a
    running sum over coarse buckets of PERCENTILE_BUCKET consecutive values finds
    the bucket that holds the target rank, and a running sum inside that bucket
    finds the value. Neither ordered step sees more than the number of buckets or
    PERCENTILE_BUCKET rows, however many records or distinct values there are.
    """
    key = F.col(column).cast("long")
    key = -key if descending else key
    hist = (
        df.where(F.col(column).isNotNull())
        .groupBy(key.alias("k"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("b", F.floor(F.col("k") / PERCENTILE_BUCKET))
    )
    # Shares are compared, not ranks: n * p can round up past a whole rank.
    reached = F.col("cum") / hist.select(F.sum("n")).scalar() >= F.lit(float(p))
    upto = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = hist.groupBy("b").agg(F.sum("n").alias("bn")).select(
        "b", "bn", F.sum("bn").over(upto).alias("cum")
    )
    chosen = buckets.where(reached).orderBy("b").limit(1).select(
        "b", (F.col("cum") - F.col("bn")).alias("before")
    )
    inside = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = (
        hist.where(F.col("b") == chosen.select("b").scalar())
        .select("k", (chosen.select("before").scalar() + F.sum("n").over(inside)).alias("cum"))
        .where(reached)
    )
    value = F.min("k")
    value = -value if descending else value
    return located.agg(value.cast("double").alias(alias))


def carrier_delay_percentile(flights: DataFrame, p: float = 0.95, accuracy: int = 10_000_000,
                             method: str = "histogram") -> DataFrame:
    """95th percentile of carrier-caused delay minutes at very high accuracy; one row.

    The default computes the exact answer from a value histogram, which meets any
    accuracy and whose size depends on the distinct minute values only. ``method=
    "sketch"`` uses ``percentile_approx`` with ``accuracy`` instead; its partial
    sketches grow with the accuracy, which is costly at 10⁷ on large inputs.
    """
    if method == "sketch":
        return flights.agg(
            F.percentile_approx("CarrierDelay", p, accuracy).cast("double").alias("carrier_delay")
        )
    return discrete_percentile_of(flights, "CarrierDelay", p, alias="carrier_delay")


CARRIER_DELAY_P95_SQL = """
SELECT CAST(quantile_disc(CarrierDelay, 0.95) AS DOUBLE) AS carrier_delay FROM flights
"""


def discrete_percentile(flights: DataFrame, p: float = 0.95, descending: bool = False) -> DataFrame:
    """Exact discrete percentile of CarrierDelay, upper tail by default; one row ``value``."""
    return discrete_percentile_of(flights, "CarrierDelay", p, descending=descending, alias="value")


CARRIER_DELAY_DISCRETE_P95_SQL = """
WITH h AS (
  SELECT CarrierDelay AS v, count(*) AS n FROM flights WHERE CarrierDelay IS NOT NULL GROUP BY 1
), c AS (
  SELECT v, sum(n) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(n) OVER () AS total FROM h
)
SELECT CAST(min(v) AS DOUBLE) AS value FROM c WHERE cum >= 0.95 * total
"""


# ---------------------------------------------------------------------------
# Rates and fits
# ---------------------------------------------------------------------------

def airport_cancellation_rate(flights: DataFrame, airports: DataFrame,
                              keep_uncancelled: bool = False) -> DataFrame:
    """Share of each origin's departures that were cancelled, with airport name and city.

    One conditional aggregate over one scan gives both counts (no second scan and
    outer join); only the per-origin result meets the airport lookup.
    """
    per_origin = flights.groupBy("Origin").agg(
        F.count(F.lit(1)).alias("departures"),
        _count_where(F.col("Cancelled") == 1).alias("cancelled"),
    )
    if not keep_uncancelled:
        per_origin = per_origin.where(F.col("cancelled") > 0)
    rate = F.when(F.col("cancelled") > 0, F.col("cancelled") / F.col("departures"))
    return (
        per_origin.join(airports, per_origin["Origin"] == airports["iata"], "inner")
        .select("airport", "city", rate.cast("double").alias("percentage"))
        .orderBy(F.col("percentage").desc_nulls_last(), F.col("airport").desc())
    )


AIRPORT_CANCELLATION_RATE_SQL = """
SELECT a.airport, a.city, CAST(s.cancelled AS DOUBLE) / s.departures AS percentage
FROM (
  SELECT Origin, count(*) AS departures, count(*) FILTER (WHERE Cancelled = 1) AS cancelled
  FROM flights GROUP BY Origin
) s JOIN airports a ON a.iata = s.Origin
WHERE s.cancelled > 0
ORDER BY percentage DESC, a.airport DESC
"""


def delay_points(flights: DataFrame) -> DataFrame:
    """One point per non-negative DepDelay value: (x = DepDelay, y = mean WeatherDelay).

    Points whose mean is NULL are dropped. The table has one row per distinct delay
    minute, whatever the number of flights.
    """
    return (
        flights.where(F.col("DepDelay") >= 0)
        .groupBy(F.col("DepDelay").alias("x"))
        .agg(F.avg("WeatherDelay").alias("y"))
        .where(F.col("y").isNotNull())
    )


def delay_trend(flights: DataFrame) -> DataFrame:
    """Least-squares line of mean WeatherDelay (y) on DepDelay (x) over the delay points; one row.

    Each point weighs the same. With one point the slope is 0 and the intercept its
    y; with none both are 0.
    """
    pts = delay_points(flights)
    stats = pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
    )
    slope = F.when((F.col("n") > 1) & (F.col("vx") > 0), F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))
    return stats.select(
        F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.col("my") - slope * F.col("mx")).cast("double").alias("intercept"),
        F.when(F.col("n") == 0, F.lit(0.0)).otherwise(slope).cast("double").alias("slope"),
    )


DELAY_TREND_SQL = """
WITH p AS (
  SELECT DepDelay AS x, avg(WeatherDelay) AS y FROM flights
  WHERE DepDelay >= 0 GROUP BY DepDelay HAVING avg(WeatherDelay) IS NOT NULL
), s AS (
  SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, covar_pop(x, y) AS cxy, var_pop(x) AS vx FROM p
)
SELECT CASE WHEN n = 0 THEN 0.0
            WHEN n > 1 AND vx > 0 THEN my - (cxy / vx) * mx ELSE my END AS intercept,
       CASE WHEN n > 1 AND vx > 0 THEN cxy / vx ELSE 0.0 END AS slope
FROM s
"""


def delay_elastic_net(flights: DataFrame, reg_param: float = 0.3, elastic_net: float = 0.8,
                      solver: str = "closed_form", max_iter: int = 10) -> DataFrame:
    """Elastic-net fit of DepDelay (label) on mean WeatherDelay (feature) over the delay points.

    With one feature and standardised feature and label, the fit has a closed form
    in the points' moments, computed here as one aggregate:
    slope = sign(r)·max(|r| − λα/σy, 0) / (1 + λ(1−α)/σy) · σy/σx, intercept = ȳ − slope·x̄,
    with population deviations. ``solver="mllib"`` fits ``pyspark.ml``'s
    LinearRegression with the same settings instead (iterative, so approximate).
    """
    pts = delay_points(flights).select(F.col("y").alias("feature"), F.col("x").cast("double").alias("label"))
    if solver == "mllib":
        return _elastic_net_mllib(pts, reg_param, elastic_net, max_iter)
    l1 = reg_param * elastic_net
    l2 = reg_param * (1 - elastic_net)
    s = pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("feature").alias("mx"),
        F.avg("label").alias("my"),
        F.stddev_pop("feature").alias("sx"),
        F.stddev_pop("label").alias("sy"),
        F.covar_pop("feature", "label").alias("covariance"),
    )
    sx, sy = F.col("sx"), F.col("sy")
    r = F.try_divide("covariance", sx * sy)  # NULL if all features or all labels are equal
    shrunk = F.greatest(F.abs(r) - F.try_divide(F.lit(l1), sy), F.lit(0.0)) / (F.lit(1.0) + F.try_divide(F.lit(l2), sy))
    slope = F.when((F.col("n") > 0) & (sx > 0) & (sy > 0), F.signum(r) * shrunk * sy / sx).otherwise(F.lit(0.0))
    return s.select(
        F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.col("my") - slope * F.col("mx")).cast("double").alias("intercept"),
        F.when(F.col("n") == 0, F.lit(0.0)).otherwise(slope).cast("double").alias("slope"),
    )


def _elastic_net_mllib(points: DataFrame, reg_param: float, elastic_net: float, max_iter: int) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    spark = points.sparkSession
    data = VectorAssembler(inputCols=["feature"], outputCol="features").transform(points)
    model = LinearRegression(
        maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net, labelCol="label"
    ).fit(data)
    return spark.createDataFrame(
        [(float(model.intercept), float(model.coefficients[0]))], "intercept double, slope double"
    )


DELAY_ELASTIC_NET_SQL = """
WITH p AS (
  SELECT avg(WeatherDelay) AS x, CAST(DepDelay AS DOUBLE) AS y FROM flights
  WHERE DepDelay >= 0 GROUP BY DepDelay HAVING avg(WeatherDelay) IS NOT NULL
), s AS (
  SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy,
         corr(x, y) AS r FROM p
), k AS (
  SELECT n, mx, my, CASE WHEN n > 0 AND sx > 0 AND sy > 0
    THEN sign(r) * greatest(abs(r) - 0.24 / sy, 0) / (1 + 0.06 / sy) * sy / sx ELSE 0.0 END AS slope
  FROM s
)
SELECT CASE WHEN n = 0 THEN 0.0 ELSE my - slope * mx END AS intercept,
       CASE WHEN n = 0 THEN 0.0 ELSE slope END AS slope
FROM k
"""


# ---------------------------------------------------------------------------
# Moving averages
# ---------------------------------------------------------------------------

def _daily_delay(flights: DataFrame, keys: list[str]) -> DataFrame:
    day = calendar_date()
    return (
        flights.select(*keys, day.alias("day"), "DepDelay")
        .where(F.col("day").isNotNull())
        .groupBy(*keys, "day")
        .agg(F.sum("DepDelay").alias("s"), F.count("DepDelay").alias("c"))
    )


def _moving(daily: DataFrame, keys: list[str], frame: str, half_width: int) -> DataFrame:
    if frame == "rows":
        w = Window.partitionBy(*keys).orderBy("day").rowsBetween(-half_width, half_width)
    elif frame == "range":
        w = Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-half_width, half_width)
    else:
        raise ValueError(f"frame must be 'range' or 'rows', not {frame!r}")
    avg = F.try_divide(F.sum("s").over(w), F.sum("c").over(w)).cast("double")
    return daily.select(*keys, "day", avg.alias("moving_average"))


def moving_average_delay(flights: DataFrame, frame: str = "range", half_width: int = 5) -> DataFrame:
    """Centred moving average of DepDelay, one row per day with records, in date order.

    Records are first reduced to a daily sum and count, so the window sees one row
    per day (a few hundred a year) however many flights there are; every flight
    weighs the same. ``frame="range"`` spans ±``half_width`` calendar days,
    ``frame="rows"`` the ``half_width`` days with records on either side.
    """
    daily = _daily_delay(flights, [])
    return (
        _moving(daily, [], frame, half_width)
        .orderBy("day")
        .select(iso_date(F.col("day")).alias("date"), "moving_average")
    )


MOVING_AVERAGE_DELAY_SQL = """
WITH d AS (
  SELECT try_strptime(printf('%04d-%02d-%02d', Year, Month, DayofMonth), '%Y-%m-%d')::DATE AS day,
         DepDelay FROM flights
), daily AS (
  SELECT day, sum(DepDelay) AS s, count(DepDelay) AS c FROM d WHERE day IS NOT NULL GROUP BY day
)
SELECT strftime(day, '%Y-%m-%d') AS date,
       CAST(sum(s) OVER w AS DOUBLE) / nullif(sum(c) OVER w, 0) AS moving_average
FROM daily
WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 5 DAY PRECEDING AND INTERVAL 5 DAY FOLLOWING)
ORDER BY date
"""


def moving_average_delay_by_origin(flights: DataFrame, frame: str = "range", half_width: int = 5) -> DataFrame:
    """The centred moving average of DepDelay computed separately for every origin airport.

    The window is partitioned by origin after the daily reduction, so even the
    busiest hub contributes only one row per day to its window.
    """
    daily = _daily_delay(flights.where(F.col("Origin").isNotNull()), ["Origin"])
    return _moving(daily, ["Origin"], frame, half_width).select(
        "Origin", iso_date(F.col("day")).alias("date"), "moving_average"
    )


MOVING_AVERAGE_DELAY_BY_ORIGIN_SQL = """
WITH d AS (
  SELECT Origin, try_strptime(printf('%04d-%02d-%02d', Year, Month, DayofMonth), '%Y-%m-%d')::DATE AS day,
         DepDelay FROM flights WHERE Origin IS NOT NULL
), daily AS (
  SELECT Origin, day, sum(DepDelay) AS s, count(DepDelay) AS c FROM d WHERE day IS NOT NULL
  GROUP BY Origin, day
)
SELECT Origin, strftime(day, '%Y-%m-%d') AS date,
       CAST(sum(s) OVER w AS DOUBLE) / nullif(sum(c) OVER w, 0) AS moving_average
FROM daily
WINDOW w AS (PARTITION BY Origin ORDER BY day
             RANGE BETWEEN INTERVAL 5 DAY PRECEDING AND INTERVAL 5 DAY FOLLOWING)
"""


# ---------------------------------------------------------------------------
# Summaries
# ---------------------------------------------------------------------------

def carrier_delay_summary(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per carrier code: flights, cancellations, mean delays, on-time share and the carrier's name."""
    per_code = (
        flights.where(F.col("UniqueCarrier").isNotNull())
        .groupBy("UniqueCarrier")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            _count_where(F.col("Cancelled") == 1).alias("cancelled"),
            F.avg("DepDelay").alias("mean_dep_delay"),
            F.avg("ArrDelay").alias("mean_arr_delay"),
            F.avg(F.when(F.col("ArrDelay").isNotNull(), (F.col("ArrDelay") < 15).cast("double"))).alias("on_time_rate"),
        )
    )
    names = carriers.groupBy(F.col("Code")).agg(F.min("Description").alias("Description"))
    return per_code.join(names, per_code["UniqueCarrier"] == names["Code"], "left").select(
        "UniqueCarrier", "Description", "flights", "cancelled", "mean_dep_delay", "mean_arr_delay", "on_time_rate"
    )


CARRIER_DELAY_SUMMARY_SQL = """
SELECT f.UniqueCarrier, c.Description, count(*) AS flights,
       count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       avg(DepDelay) AS mean_dep_delay, avg(ArrDelay) AS mean_arr_delay,
       avg(CASE WHEN ArrDelay IS NOT NULL THEN CASE WHEN ArrDelay < 15 THEN 1.0 ELSE 0.0 END END) AS on_time_rate
FROM flights f LEFT JOIN carriers c ON c.Code = f.UniqueCarrier
WHERE f.UniqueCarrier IS NOT NULL
GROUP BY f.UniqueCarrier, c.Description
"""


def route_traffic(flights: DataFrame) -> DataFrame:
    """Traffic and punctuality of every directed (Origin, Dest) route.

    The distinct-carrier count is done in two aggregation steps: first per
    (route, carrier), which collapses records map-side, then per route over the
    already small result. This avoids Spark's row-expanding plan for a distinct
    aggregate mixed with ordinary ones.
    """
    per_carrier = (
        flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
        .groupBy("Origin", "Dest", "UniqueCarrier")
        .agg(
            F.count(F.lit(1)).alias("n"),
            _count_where(F.col("Cancelled") == 1).alias("cx"),
            F.sum("ArrDelay").alias("sa"),
            F.count("ArrDelay").alias("ca"),
            F.max("Distance").alias("dmax"),
        )
    )
    return per_carrier.groupBy("Origin", "Dest").agg(
        F.sum("n").alias("flights"),
        F.sum("cx").alias("cancelled"),
        F.count("UniqueCarrier").alias("carriers"),
        F.try_divide(F.sum("sa"), F.sum("ca")).cast("double").alias("mean_arr_delay"),
        F.max("dmax").cast("int").alias("distance"),
    )


ROUTE_TRAFFIC_SQL = """
SELECT Origin, Dest, count(*) AS flights, count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       count(DISTINCT UniqueCarrier) AS carriers, avg(ArrDelay) AS mean_arr_delay,
       CAST(max(Distance) AS INTEGER) AS distance
FROM flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL
GROUP BY Origin, Dest
"""


def monthly_cancellations(flights: DataFrame) -> DataFrame:
    """Per (Year, Month): records, cancellations, cancellations by reason code and the rate."""
    cancelled = F.col("Cancelled") == 1
    code = F.col("CancellationCode")
    return (
        flights.where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
        .groupBy("Year", "Month")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            _count_where(cancelled).alias("cancelled"),
            *[_count_where(cancelled & (code == c)).alias(f"code_{c.lower()}") for c in "ABCD"],
        )
        .withColumn("rate", (F.col("cancelled") / F.col("flights")).cast("double"))
    )


MONTHLY_CANCELLATIONS_SQL = """
SELECT Year, Month, count(*) AS flights,
       count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'A') AS code_a,
       count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'B') AS code_b,
       count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'C') AS code_c,
       count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'D') AS code_d,
       CAST(count(*) FILTER (WHERE Cancelled = 1) AS DOUBLE) / count(*) AS rate
FROM flights WHERE Year IS NOT NULL AND Month IS NOT NULL
GROUP BY Year, Month
"""


def delay_cause_totals(flights: DataFrame) -> DataFrame:
    """Per carrier, total delay minutes by cause, and how many records carry any cause."""
    names = ["carrier_minutes", "weather_minutes", "nas_minutes", "security_minutes", "late_aircraft_minutes"]
    any_cause = F.lit(False)
    for c in schemas.DELAY_CAUSE_COLUMNS:
        any_cause = any_cause | F.col(c).isNotNull()
    return (
        flights.where(F.col("UniqueCarrier").isNotNull())
        .groupBy("UniqueCarrier")
        .agg(
            *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for c, n in zip(schemas.DELAY_CAUSE_COLUMNS, names)],
            _count_where(any_cause).alias("delayed_flights"),
        )
    )


DELAY_CAUSE_TOTALS_SQL = """
SELECT UniqueCarrier,
       CAST(coalesce(sum(CarrierDelay), 0) AS BIGINT) AS carrier_minutes,
       CAST(coalesce(sum(WeatherDelay), 0) AS BIGINT) AS weather_minutes,
       CAST(coalesce(sum(NASDelay), 0) AS BIGINT) AS nas_minutes,
       CAST(coalesce(sum(SecurityDelay), 0) AS BIGINT) AS security_minutes,
       CAST(coalesce(sum(LateAircraftDelay), 0) AS BIGINT) AS late_aircraft_minutes,
       count(*) FILTER (WHERE CarrierDelay IS NOT NULL OR WeatherDelay IS NOT NULL OR NASDelay IS NOT NULL
                         OR SecurityDelay IS NOT NULL OR LateAircraftDelay IS NOT NULL) AS delayed_flights
FROM flights WHERE UniqueCarrier IS NOT NULL
GROUP BY UniqueCarrier
"""


def busiest_airports(flights: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` airports with the most departures plus arrivals, named from the lookup.

    Movements come from one scan (a generator emits origin and destination), the
    top ``k`` is a bounded top-k (no global sort), and only those ``k`` rows meet
    the lookup.
    """
    moves = (
        flights.select(F.explode(F.array("Origin", "Dest")).alias("iata"))
        .where(F.col("iata").isNotNull())
        .groupBy("iata")
        .agg(F.count(F.lit(1)).alias("movements"))
        .orderBy(F.col("movements").desc(), F.col("iata").asc())
        .limit(k)
    )
    names = airports.groupBy("iata").agg(F.min("airport").alias("airport"))
    ranked = moves.join(names, "iata", "left")
    w = Window.orderBy(F.col("movements").desc(), F.col("iata").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "iata", "airport", "movements"
    ).orderBy("rank")


BUSIEST_AIRPORTS_SQL = """
WITH m AS (
  SELECT iata, count(*) AS movements FROM (
    SELECT Origin AS iata FROM flights UNION ALL SELECT Dest FROM flights
  ) WHERE iata IS NOT NULL GROUP BY iata
), top AS (
  SELECT iata, movements, row_number() OVER (ORDER BY movements DESC, iata ASC) AS rank FROM m
)
SELECT CAST(rank AS INTEGER) AS rank, t.iata, a.airport, t.movements
FROM top t LEFT JOIN airports a ON a.iata = t.iata
WHERE rank <= 10 ORDER BY rank
"""


def aircraft_utilisation(flights: DataFrame) -> DataFrame:
    """Per tail number of flown (not cancelled) records: flights, active days, distance, airborne minutes, carriers.

    Records are first summed per (tail, day, carrier), a partial aggregate that
    collapses an aircraft's repeated flights; the two distinct counts then expand
    those reduced rows rather than every record.
    """
    flown = flights.where(F.col("TailNum").isNotNull() & (F.col("Cancelled") == 0))
    per_day = flown.groupBy("TailNum", calendar_date().alias("day"), "UniqueCarrier").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Distance").alias("d"), F.sum("AirTime").alias("a")
    )
    return per_day.groupBy("TailNum").agg(
        F.sum("n").alias("flights"),
        F.countDistinct("day").alias("active_days"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("distance"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("air_minutes"),
        F.countDistinct("UniqueCarrier").alias("carriers"),
    )


AIRCRAFT_UTILISATION_SQL = """
SELECT TailNum, count(*) AS flights,
       count(DISTINCT try_strptime(printf('%04d-%02d-%02d', Year, Month, DayofMonth), '%Y-%m-%d')::DATE) AS active_days,
       CAST(coalesce(sum(Distance), 0) AS BIGINT) AS distance,
       CAST(coalesce(sum(AirTime), 0) AS BIGINT) AS air_minutes,
       count(DISTINCT UniqueCarrier) AS carriers
FROM flights WHERE TailNum IS NOT NULL AND Cancelled = 0
GROUP BY TailNum
"""


def approx_distinct_aircraft(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tail numbers per carrier (HyperLogLog++, relative s.d. ``rsd``).

    Each carrier's sketch has a fixed size, so the aggregate stays small however
    many aircraft there are; small counts are exact.
    """
    return (
        flights.where(F.col("UniqueCarrier").isNotNull())
        .groupBy("UniqueCarrier")
        .agg(F.approx_count_distinct("TailNum", rsd).alias("approx_aircraft"))
    )


DISTINCT_AIRCRAFT_PER_CARRIER_SQL = """
SELECT UniqueCarrier, count(DISTINCT TailNum) AS approx_aircraft
FROM flights WHERE UniqueCarrier IS NOT NULL GROUP BY UniqueCarrier
"""


def approx_delay_quantiles_by_carrier(flights: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ArrDelay per carrier.

    One bounded sketch per carrier (rank error at most n / ``accuracy``); the
    values returned are observed delays.
    """
    q = F.percentile_approx("ArrDelay", [0.5, 0.9, 0.99], accuracy)
    return (
        flights.where(F.col("UniqueCarrier").isNotNull())
        .groupBy("UniqueCarrier")
        .agg(F.count("ArrDelay").alias("flights_with_delay"), q.alias("q"))
        .where(F.col("flights_with_delay") >= 1)
        .select(
            "UniqueCarrier",
            "flights_with_delay",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


ARR_DELAY_QUANTILES_BY_CARRIER_SQL = """
SELECT UniqueCarrier, count(ArrDelay) AS flights_with_delay,
       CAST(quantile_disc(ArrDelay, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_disc(ArrDelay, 0.9) AS DOUBLE) AS p90,
       CAST(quantile_disc(ArrDelay, 0.99) AS DOUBLE) AS p99
FROM flights WHERE UniqueCarrier IS NOT NULL
GROUP BY UniqueCarrier HAVING count(ArrDelay) >= 1
"""


# ---------------------------------------------------------------------------
# Data quality
# ---------------------------------------------------------------------------

def flights_quality_report(flights: DataFrame) -> DataFrame:
    """For every column, how many records leave it NULL, and the record count; one scan."""
    cols = flights.columns
    wide = flights.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[_count_where(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', __n{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, null_count)", "__rows AS row_count")


def flights_exact_dedup(flights: DataFrame) -> DataFrame:
    """Drop records sent more than once, byte for byte (all columns equal, NULLs equal).

    ``dropDuplicates`` aggregates partially before its shuffle, so a record resent
    many times collapses map-side.
    """
    return flights.dropDuplicates()


EXACT_DISTINCT_FLIGHTS_SQL = """
SELECT DISTINCT * FROM flights
"""


# ---------------------------------------------------------------------------
# Current reports
# ---------------------------------------------------------------------------

def latest_report_per_flight(records: DataFrame) -> DataFrame:
    """Per flight (date, carrier, number, route), the record with the latest ReportedAt.

    Ties are broken by the other columns, NULL lowest. ``max`` over a struct led by
    ReportedAt combines map-side, so a flight reported many times costs one row per
    partition before the shuffle. Records with a NULL key field are dropped.
    """
    names = schemas.names_of(schemas.FLIGHT_RECORD_COLUMNS)
    values = [c for c in names if c not in schemas.FLIGHT_KEY and c != "ReportedAt"]
    best = F.max(F.struct(F.col("ReportedAt"), *[F.col(c) for c in values])).alias("best")
    return (
        records.dropna(subset=schemas.FLIGHT_KEY)
        .groupBy(*schemas.FLIGHT_KEY)
        .agg(best)
        .select(*[F.col(c) if c in schemas.FLIGHT_KEY else F.col(f"best.{c}").alias(c) for c in names])
    )


# ---------------------------------------------------------------------------
# Monthly punctuality
# ---------------------------------------------------------------------------

def carrier_monthly_on_time(flights: DataFrame) -> DataFrame:
    """Per carrier and month: records with an arrival delay, their on-time share (< 15 minutes)
    and its change from the carrier's previous month with such records (NULL for the first).

    Months are aggregated first, so the window per carrier holds one row per month.
    """
    monthly = (
        flights.where(F.col("UniqueCarrier").isNotNull() & F.col("Year").isNotNull() & F.col("Month").isNotNull()
                      & F.col("ArrDelay").isNotNull())
        .groupBy("UniqueCarrier", "Year", "Month")
        .agg(F.count(F.lit(1)).alias("arrivals"), F.avg((F.col("ArrDelay") < 15).cast("double")).alias("on_time_rate"))
    )
    w = Window.partitionBy("UniqueCarrier").orderBy("Year", "Month")
    return monthly.withColumn("change", F.col("on_time_rate") - F.lag("on_time_rate").over(w))


CARRIER_MONTHLY_ON_TIME_SQL = """
WITH m AS (
  SELECT UniqueCarrier, Year, Month, count(*) AS arrivals,
         avg(CASE WHEN ArrDelay < 15 THEN 1.0 ELSE 0.0 END) AS on_time_rate
  FROM flights
  WHERE UniqueCarrier IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL AND ArrDelay IS NOT NULL
  GROUP BY UniqueCarrier, Year, Month
)
SELECT *, on_time_rate - lag(on_time_rate) OVER (PARTITION BY UniqueCarrier ORDER BY Year, Month) AS change FROM m
"""


# ---------------------------------------------------------------------------
# Cancellations with subtotals
# ---------------------------------------------------------------------------

def cancellation_subtotals(flights: DataFrame) -> DataFrame:
    """Flights and cancellations by carrier, origin and month, with every subtotal and the grand total.

    ``all_carriers``, ``all_airports`` and ``all_months`` tell where a row sums over a dimension, whose columns
    are then null; other nulls are values of the records. Records are counted once per finest combination
    before the eight ways of summing are applied, so these read the counts and not the feed.
    """
    counts = flights.groupBy("UniqueCarrier", "Origin", "Year", "Month").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("Cancelled") == 1).alias("cancelled")
    )
    return flights.sparkSession.sql(
        """
        SELECT UniqueCarrier, Origin, Year, Month, grouping(UniqueCarrier) = 1 AS all_carriers,
               grouping(Origin) = 1 AS all_airports, grouping(Year) = 1 AS all_months,
               sum(flights) AS flights, sum(cancelled) AS cancelled, CAST(sum(cancelled) AS DOUBLE) / sum(flights) AS rate
        FROM {counts} GROUP BY CUBE(UniqueCarrier, Origin, (Year, Month))
        HAVING sum(flights) > 0
        """,
        counts=counts,
    )


CANCELLATION_SUBTOTALS_SQL = """
SELECT UniqueCarrier, Origin, Year, Month, grouping(UniqueCarrier) = 1 AS all_carriers,
       grouping(Origin) = 1 AS all_airports, grouping(Year) = 1 AS all_months, count(*) AS flights,
       count(*) FILTER (Cancelled = 1) AS cancelled,
       count(*) FILTER (Cancelled = 1) / count(*) AS rate
FROM flights GROUP BY CUBE(UniqueCarrier, Origin, (Year, Month)) HAVING count(*) > 0
"""
