"""Connections between an aircraft's legs, on small rows."""

from skytrail import schemas
from skytrail.operators import aircraft


def legs_df(spark, rows):
    base = {"aircraft_id": 1, "Year": 2021, "Month": 5, "DayofMonth": 1, "UniqueCarrier": "AA", "Cancelled": 0}
    names = schemas.names_of(schemas.AIRCRAFT_LEG_COLUMNS)
    full = [{**base, "leg_id": i, **row} for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in full], schemas.struct_of(schemas.AIRCRAFT_LEG_COLUMNS))


def leg(origin, dest, dep, arr, **more):
    return {"Origin": origin, "Dest": dest, "CRSDepTime": dep, "CRSArrTime": arr, **more}


def test_turnarounds_stay_within_a_day_and_an_airport(spark):
    rows = [
        leg("A", "B", 2200, 10),  # lands after midnight
        leg("B", "C", 600, 700, DayofMonth=2),
        leg("D", "E", 800, 2350, DayofMonth=2),  # flown empty from C to D
        leg("E", "A", 10, 100, DayofMonth=3),  # leaves on the day after landing
        leg("A", "A", 200, 200, DayofMonth=3),  # no duration: not its own successor
        leg("A", "B", 230, 300, DayofMonth=3),
        leg("B", "C", 330, 2460, DayofMonth=3),  # no clock time
        leg("B", "C", 400, 500, DayofMonth=3, aircraft_id=None),
    ]
    got = {r.airport: (r.turnarounds, r.mean_minutes, r.min_minutes) for r in aircraft.turnaround_times(legs_df(spark, rows)).collect()}
    assert got == {"B": (1, 350.0, 350), "A": (2, 45.0, 30)}


def test_delays_are_followed_along_connecting_legs(spark):
    rows = [
        leg("A", "B", 600, 700, ArrDelay=30),
        leg("B", "C", 800, 900, ArrDelay=20, LateAircraftDelay=15, UniqueCarrier="BB"),
        leg("C", "D", 1000, 1100, Cancelled=1),
        leg("C", "D", 1200, 1300, ArrDelay=40, LateAircraftDelay=0),
        leg("E", "F", 1400, 1500, LateAircraftDelay=50),  # leaves from elsewhere
    ]
    got = {r.UniqueCarrier: (r.late_pairs, r.propagated) for r in aircraft.delay_propagation(legs_df(spark, rows)).collect()}
    assert got == {"BB": (1, 1), "AA": (1, 0)}


def test_missed_connections_count_every_pair(spark):
    rows = [
        leg("A", "H", 2200, 2330, ArrDelay=40, aircraft_id=None),
        leg("A", "H", 2200, 2330, ArrDelay=None),
        leg("H", "A", 30, 200, DayofMonth=2),  # back to where the first came from
        leg("H", "B", 0, 200, DayofMonth=2, DepDelay=39),  # 30 minutes later, across midnight
        leg("H", "B", 230, 400, DayofMonth=2, DepDelay=-5),  # 180 minutes later
        leg("H", "C", 231, 400, DayofMonth=2),
        leg("H", "C", 100, 400, DayofMonth=2, Cancelled=1),
    ]
    got = [tuple(r) for r in aircraft.missed_connections(legs_df(spark, rows)).collect()]
    assert got == [("H", 6, 3, 0.5)]
