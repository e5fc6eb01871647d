"""What an aircraft does next: turnarounds between its legs, and delays carried from one to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrail.functions.dates import calendar_date, clock_time_of_minute, is_clock_time

DAY_MINUTES = 24 * 60


def _minutes(hhmm: str) -> Column:
    return F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100


def with_leg_minutes(legs: DataFrame) -> DataFrame:
    """Legs with a real date and valid clock times, with scheduled ``departure`` and ``arrival`` in minutes since 1970.

    An arrival time below the departure time lies on the next day.
    """
    day = F.unix_date(calendar_date()) * DAY_MINUTES
    overnight = F.when(F.col("CRSArrTime") < F.col("CRSDepTime"), DAY_MINUTES).otherwise(0)
    return (
        legs.where(is_clock_time("CRSDepTime") & is_clock_time("CRSArrTime"))
        .withColumns({"departure": day + _minutes("CRSDepTime"), "arrival": day + overnight + _minutes("CRSArrTime")})
        .where("departure IS NOT NULL")
    )


def connections(legs: DataFrame) -> DataFrame:
    """Every leg whose aircraft next departs from where the leg has landed.

    The next departure is the aircraft's earliest scheduled one at or after the leg's scheduled arrival
    (ties: smallest leg_id). An arrival time below the departure time lies on the next day. Legs
    without aircraft, airports, a real date or valid clock times are left out. Returns the ``aircraft_id``, the ``airport``,
    the minutes since 1970 of ``arrival`` and ``departure``, the first leg's ``arr_delay``, and the next
    leg's ``next_carrier`` and ``next_late_aircraft``.

    Arrivals and departures of an aircraft are read once, latest first, so the work grows with the
    number of legs and not with its square.
    """
    timed = with_leg_minutes(legs).where("aircraft_id IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL")
    # Each leg is read twice: once as it leaves and once as it lands.
    leaving = F.struct(
        "leg_id",
        F.col("departure").alias("time"),
        F.col("Origin").alias("airport"),
        F.col("UniqueCarrier").alias("carrier"),
        F.col("LateAircraftDelay").alias("late_aircraft"),
    )
    landing = F.struct(
        F.col("arrival").alias("time"),
        F.col("Dest").alias("airport"),
        F.col("ArrDelay").alias("delay"),
    )
    events = (
        timed.select("aircraft_id", "leg_id", leaving.alias("leaving"), landing.alias("landing"))
        .withColumn("lands", F.explode(F.array(F.lit(False), F.lit(True))))
        .select(
            "aircraft_id",
            "leg_id",
            F.when(F.col("lands"), F.col("landing.time")).otherwise(F.col("leaving.time")).alias("time"),
            F.when(~F.col("lands"), F.col("leaving")).alias("leaving"),
            F.when(F.col("lands"), F.col("landing")).alias("landing"),
        )
    )
    # At the same minute departures come first in this backward order, so that a landing sees them.
    later = (
        Window.partitionBy("aircraft_id")
        .orderBy(F.col("time").desc(), F.col("landing").isNotNull(), F.col("leg_id").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    followed = events.withColumn("after", F.last("leaving", ignorenulls=True).over(later))
    # A leg of no duration departs in the minute it arrives: then its own successor is meant.
    paired = followed.withColumn(
        "own", F.last(F.when(F.col("leaving").isNotNull(), F.struct("leg_id", "after")), ignorenulls=True).over(later)
    ).where("landing is not null")
    next_leg = F.when(F.col("own.leg_id") == F.col("leg_id"), F.col("own.after")).otherwise(F.col("after"))
    return (
        paired.select("aircraft_id", "landing", next_leg.alias("next"))
        .where("next.airport = landing.airport")
        .select(
            "aircraft_id",
            F.col("landing.airport").alias("airport"),
            F.col("landing.time").alias("arrival"),
            F.col("next.time").alias("departure"),
            F.col("landing.delay").alias("arr_delay"),
            F.col("next.carrier").alias("next_carrier"),
            F.col("next.late_aircraft").alias("next_late_aircraft"),
        )
    )


def turnaround_times(legs: DataFrame) -> DataFrame:
    """Per airport, scheduled minutes on the ground between landing and leaving again the same day."""
    minutes = F.col("departure") - F.col("arrival")
    same_day = F.floor(F.col("arrival") / DAY_MINUTES) == F.floor(F.col("departure") / DAY_MINUTES)
    return (
        connections(legs)
        .where(same_day)
        .groupBy("airport")
        .agg(
            F.count(F.lit(1)).alias("turnarounds"),
            F.avg(minutes).alias("mean_minutes"),
            F.min(minutes).cast("long").alias("min_minutes"),
        )
    )


_CONNECTIONS_CTE = """
WITH t AS (
  SELECT *, epoch(try_strptime(printf('%04d-%02d-%02d', Year, Month, DayofMonth), '%Y-%m-%d')) // 60 AS day
  FROM aircraft_legs
  WHERE aircraft_id IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL
    AND CRSDepTime BETWEEN 0 AND 2359 AND CRSDepTime % 100 < 60
    AND CRSArrTime BETWEEN 0 AND 2359 AND CRSArrTime % 100 < 60
), l AS (
  SELECT *, day + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS dep,
         day + CRSArrTime // 100 * 60 + CRSArrTime % 100 + CASE WHEN CRSArrTime < CRSDepTime THEN 1440 ELSE 0 END AS arr
  FROM t WHERE day IS NOT NULL
), c AS (
  SELECT a.aircraft_id, a.Dest AS airport, a.arr, a.ArrDelay, a.Cancelled, b.dep, b.Origin, b.UniqueCarrier, b.LateAircraftDelay
  FROM l a JOIN l b ON a.aircraft_id = b.aircraft_id AND b.dep >= a.arr AND a.leg_id <> b.leg_id {flown}
  QUALIFY row_number() OVER (PARTITION BY a.leg_id ORDER BY b.dep, b.leg_id) = 1
)
"""

TURNAROUND_TIMES_SQL = _CONNECTIONS_CTE.format(flown="") + """
SELECT airport, count(*) AS turnarounds, avg(dep - arr) AS mean_minutes, CAST(min(dep - arr) AS BIGINT) AS min_minutes
FROM c WHERE Origin = airport AND floor(dep / 1440) = floor(arr / 1440) GROUP BY airport
"""


def peak_aircraft_on_ground(legs: DataFrame) -> DataFrame:
    """Per airport, the most aircraft that stand there at once by timetable, and when that is first so.

    An aircraft stands from a landing up to, but not including, the minute of its next departure from there,
    on whatever day. Overlapping stays of one aircraft count once. ``peak_at`` is the clock time at the airport.

    Counts run within each day and start from the balance of all days before, so a task holds a day of an
    airport and not its whole history.
    """
    stays = connections(legs).select("aircraft_id", "airport", "arrival", "departure")
    earlier = Window.partitionBy("aircraft_id", "airport").orderBy("arrival", "departure").rowsBetween(Window.unboundedPreceding, -1)
    stays = stays.withColumn("from", F.greatest("arrival", F.max("departure").over(earlier))).where(F.col("from") < F.col("departure"))
    changes = F.array(F.struct(F.col("from").alias("minute"), F.lit(1).alias("change")), F.struct(F.col("departure").alias("minute"), F.lit(-1).alias("change")))
    changes = (
        stays.select("airport", F.inline(changes))
        .groupBy("airport", "minute")
        .agg(F.sum("change").alias("change"))
        .withColumn("day", F.floor(F.col("minute") / DAY_MINUTES))
    )
    days = changes.groupBy("airport", "day").agg(F.sum("change").alias("change"))
    before = Window.partitionBy("airport").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("airport", "day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("airport", "day").orderBy("minute")
    standing = changes.withColumn("so_far", F.sum("change").over(so_far)).join(carried, ["airport", "day"])
    peak = F.max(F.struct((F.col("carried") + F.col("so_far")).alias("peak"), (-F.col("minute")).alias("minute"))).alias("top")
    return standing.groupBy("airport").agg(peak).select("airport", "top.peak", clock_time_of_minute(-F.col("top.minute")).alias("peak_at"))


PEAK_AIRCRAFT_ON_GROUND_SQL = _CONNECTIONS_CTE.format(flown="") + """, s AS (
  SELECT DISTINCT aircraft_id, airport, arr, dep FROM c WHERE Origin = airport AND dep > arr
), moments AS (SELECT DISTINCT airport, arr AS minute FROM s)
SELECT airport, count(DISTINCT aircraft_id) AS peak, make_timestamp(minute::BIGINT * 60000000) AS peak_at
FROM moments m JOIN s USING (airport) WHERE s.arr <= minute AND minute < s.dep
GROUP BY airport, minute
QUALIFY row_number() OVER (PARTITION BY airport ORDER BY peak DESC, minute) = 1
"""


def delay_propagation(legs: DataFrame, late_minutes: int = 15) -> DataFrame:
    """How often a late arrival is followed by a late-aircraft delay on the aircraft's connecting leg.

    Only legs that were flown count. Per carrier of the second leg: pairs whose first leg arrived
    ``late_minutes`` or more late, those whose second leg records a LateAircraftDelay above 0, and
    their ratio.
    """
    return (
        connections(legs.where("Cancelled = 0"))
        .where((F.col("arr_delay") >= late_minutes) & F.col("next_carrier").isNotNull())
        .groupBy(F.col("next_carrier").alias("UniqueCarrier"))
        .agg(F.count(F.lit(1)).alias("late_pairs"), F.count_if(F.col("next_late_aircraft") > 0).alias("propagated"))
        .withColumn("propagation_rate", (F.col("propagated") / F.col("late_pairs")).cast("double"))
    )


DELAY_PROPAGATION_SQL = _CONNECTIONS_CTE.format(flown="AND a.Cancelled = 0 AND b.Cancelled = 0") + """
SELECT UniqueCarrier, count(*) AS late_pairs, count(*) FILTER (WHERE LateAircraftDelay > 0) AS propagated,
       CAST(count(*) FILTER (WHERE LateAircraftDelay > 0) AS DOUBLE) / count(*) AS propagation_rate
FROM c WHERE Origin = airport AND ArrDelay >= 15 AND UniqueCarrier IS NOT NULL GROUP BY UniqueCarrier
"""


def missed_connections(legs: DataFrame, shortest: int = 30, longest: int = 180) -> DataFrame:
    """Per airport, timetabled connections for passengers and how many of them delays or cancellations break.

    A connection is a pair of legs: the second leaves ``shortest`` to ``longest`` minutes after the first is due
    to land there, and doesn't fly back to where the first came from. It is missed if either leg is
    cancelled or fewer than ``shortest`` minutes remain between the real landing and departure; an unknown delay counts as none.

    Legs with the same times are counted together before they are paired, and pairs are found hour by hour, so
    a busy airport is spread over many tasks. Flights back are counted in the same way and taken off.
    """
    timed = with_leg_minutes(legs).where("Origin IS NOT NULL AND Dest IS NOT NULL")
    real = lambda time, delay: F.expr(f"CASE WHEN Cancelled = 1 THEN NULL ELSE {time} + coalesce({delay}, 0) END")
    arrivals = timed.select(
        F.col("Dest").alias("airport"), F.col("Origin").alias("other"), "arrival", real("arrival", "ArrDelay").alias("landed")
    )
    departures = timed.select(
        F.col("Origin").alias("airport"), F.col("Dest").alias("other"), "departure", real("departure", "DepDelay").alias("left")
    )
    hour = lambda minute: F.floor(minute / 60)

    def pairs(keys: list[str], sign: int) -> DataFrame:
        hours = F.sequence(hour(F.col("arrival") + shortest), hour(F.col("arrival") + longest))
        first = arrivals.groupBy(*keys, "arrival", "landed").agg(F.count(F.lit(1)).alias("first_legs"))
        second = departures.groupBy(*keys, "departure", "left").agg(F.count(F.lit(1)).alias("second_legs"))
        number = F.col("first_legs") * F.col("second_legs") * sign
        missed = F.coalesce(F.col("left") - F.col("landed") < shortest, F.lit(True))
        return (
            first.withColumn("hour", F.explode(hours))
            .join(second.withColumn("hour", hour(F.col("departure"))), [*keys, "hour"])
            .where((F.col("departure") - F.col("arrival")).between(shortest, longest))
            .groupBy("airport")
            .agg(F.sum(number).alias("connections"), F.sum(F.when(missed, number).otherwise(0)).alias("missed"))
        )

    return (
        pairs(["airport"], 1)
        .union(pairs(["airport", "other"], -1))
        .groupBy("airport")
        .agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
        .where("connections > 0")
        .withColumn("missed_rate", F.col("missed") / F.col("connections"))
    )


MISSED_CONNECTIONS_SQL = """
WITH t AS (
  SELECT *, epoch(try_strptime(printf('%04d-%02d-%02d', Year, Month, DayofMonth), '%Y-%m-%d')) // 60 AS day
  FROM aircraft_legs
  WHERE Origin IS NOT NULL AND Dest IS NOT NULL
    AND CRSDepTime BETWEEN 0 AND 2359 AND CRSDepTime % 100 < 60
    AND CRSArrTime BETWEEN 0 AND 2359 AND CRSArrTime % 100 < 60
), l AS (
  SELECT Origin, Dest, coalesce(Cancelled = 1, false) AS off, coalesce(DepDelay, 0) AS dep_delay, coalesce(ArrDelay, 0) AS arr_delay,
         day + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS dep,
         day + CRSArrTime // 100 * 60 + CRSArrTime % 100 + CASE WHEN CRSArrTime < CRSDepTime THEN 1440 ELSE 0 END AS arr
  FROM t WHERE day IS NOT NULL
), c AS (
  SELECT a.Dest AS airport, a.off OR b.off OR b.dep - a.arr + b.dep_delay - a.arr_delay < 30 AS missed
  FROM l a JOIN l b ON b.Origin = a.Dest AND b.dep BETWEEN a.arr + 30 AND a.arr + 180 AND b.Dest <> a.Origin
)
SELECT airport, count(*) AS connections, count(*) FILTER (WHERE missed) AS missed,
       count(*) FILTER (WHERE missed) / count(*) AS missed_rate
FROM c GROUP BY airport
"""
