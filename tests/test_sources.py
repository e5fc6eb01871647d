"""Text readers: typed round trips through files, NA handling and malformed fields."""

import os

from skytrail import schemas
from skytrail.sources import tables, text
from skytrail.sources.views import register_flight_views, registered_views


def write_lines(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_flight_csv_nulls_and_bad_numbers(spark, scratch):
    header = ",".join(schemas.names_of(schemas.FLIGHT_FEED_COLUMNS))
    row = ["2021", "1", "3", "7", "NA", "1200", "", "x12"] + ["AA", "12", "N1", "1", "2", "3", "4", "5", "LAS", "JFK",
                                                              "100", "1", "2", "0", "NA", "0", "NA", "NA", "NA", "NA", "NA"]
    path = write_lines(scratch, "f.csv", [header, ",".join(row)])
    r = text.read_flights_csv(spark, path).first()
    assert r.Year == 2021 and r.DepTime is None and r.ArrTime is None and r.CRSArrTime is None
    assert r.UniqueCarrier == "AA" and r.CancellationCode is None and r.Distance == 100


def test_flight_table_round_trip(spark, sf_dir, scratch):
    feed = tables.flight_feed(spark, sf_dir)
    text.write_csv(feed, scratch + "/feed", null_value="NA")
    back = text.read_flights_csv(spark, scratch + "/feed")
    assert back.schema == feed.schema
    assert back.exceptAll(feed).count() == 0 and feed.exceptAll(back).count() == 0


def test_places_tsv_has_no_quotes_and_keeps_na(spark, scratch):
    fields = ["7", '"Quoted', "ascii", "", "1.5", "bad", "P", "PPL", "NA", "", "", "", "", "", "10", "", "-9999",
              "Zone/X", "2020-01-02"]
    path = write_lines(scratch, "p.tsv", ["\t".join(fields)])
    r = text.read_places_tsv(spark, path).first()
    assert r.geonameid == 7 and r.name == '"Quoted' and r.country_code == "NA" and r.alternatenames is None
    assert r.longitude is None and r.dem == -9999 and str(r.modification_date) == "2020-01-02"


def test_countries_keep_namibia_and_quoted_commas(spark, scratch):
    path = write_lines(scratch, "c.csv", ['Namibia,NA', '"Korea, Republic of",KR', "Côte d'Ivoire,CI"])
    got = [tuple(r) for r in text.read_countries_csv(spark, path).collect()]
    assert got == [("Namibia", "NA"), ("Korea, Republic of", "KR"), ("Côte d'Ivoire", "CI")]


def test_players_positional_and_malformed(spark, scratch):
    # A made-up player record; the address and e-mail are invented for this test.
    line = "c1,Name,e@x.test,male,abc,N/A,USA,1565226283285,1,2,3,4,5,6,7.5,yes"
    r = text.read_players_csv(spark, write_lines(scratch, "p.csv", [line])).first()
    assert r.age is None and r.address == "N/A" and r.register_date == 1565226283285 and r.paid_customer_str == "yes"


def test_link_text_lines(spark, scratch):
    path = write_lines(scratch, "l.txt", ["1 2", "# note", "3\t4"])
    df = text.read_link_lines_text(spark, path)
    assert [r.line for r in df.collect()] == ["1 2", "# note", "3\t4"]
    assert df.select("line_no").distinct().count() == 3


def test_views_are_registered_with_counts(spark, sf_dir):
    register_flight_views(tables.flight_feed(spark, sf_dir), tables.carriers(spark, sf_dir), tables.airports(spark, sf_dir))
    got = {r.name: r.rows for r in registered_views(spark).collect()}
    assert got == {
        "airtraffic": spark.read.parquet(sf_dir + "/flights.parquet").count(),
        "carriers": 1500,
        "airports": 3400,
    }


def test_lookup_header_names_the_columns(spark, scratch):
    path = write_lines(scratch, "carriers.csv", ['Description,Code,Extra', '"Air, Inc. (""AI"")",AI,x', 'Same Name,S1,y',
                                                 'Same Name,S2,z'])
    got = [tuple(r) for r in text.read_carriers_csv(spark, path).collect()]
    assert got == [("AI", 'Air, Inc. ("AI")'), ("S1", "Same Name"), ("S2", "Same Name")]


def test_flight_views_exist_after_registration(spark, sf_dir):
    from skytrail.sources.views import flight_views_registered

    register_flight_views(tables.flight_feed(spark, sf_dir), tables.carriers(spark, sf_dir), tables.airports(spark, sf_dir))
    assert flight_views_registered(spark)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_places_tsv_round_trip(spark, sf_dir, scratch):
    from pyspark.sql import functions as F

    places = tables.places(spark, sf_dir)
    (places.write.option("sep", "\t").option("quote", "").option("emptyValue", "").option("header", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(scratch + "/places"))
    back = text.read_places_tsv(spark, scratch + "/places")
    assert back.schema == places.schema
    # Unquoted tab-separated text has no way to tell an empty field from a missing one.
    expected = places.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else c
                               for c, t in places.dtypes])
    assert _same(back, expected)


def test_players_and_countries_csv_round_trip(spark, sf_dir, scratch):
    players = tables.players(spark, sf_dir)
    keep = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    players.write.options(**keep).option("header", False).option("quote", '"').option("escape", '"').csv(
        scratch + "/players")
    assert _same(text.read_players_csv(spark, scratch + "/players"), players)
    countries = tables.countries(spark, sf_dir)
    countries.write.options(**keep).option("header", False).option("quote", '"').option("escape", '"').csv(
        scratch + "/countries")
    back = text.read_countries_csv(spark, scratch + "/countries")
    assert _same(back, countries) and back.where("code = 'NA'").count() == countries.where("code = 'NA'").count()
