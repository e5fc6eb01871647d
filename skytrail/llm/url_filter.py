"""Allow or block pages by rules on their address.

A rule names a host and the start of a path; it fits that host and all its subdomains. Every address is
expanded into the expressions that a rule could have: an ending of its host, label by label, followed by a
start of its path, folder by folder. Expressions meet the rules by the first four bytes of their digests,
so that the join handles short numbers; the full digest and the path then confirm a rule, and the longest
rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail.sources import tables

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE_SCHEMA = "host string, path string, verdict string"
ALLOW, BLOCK = "allow", "block"
#: Addresses under net are blocked except one host's English part; two more rules cover single languages.
RULES = [("net", "/", BLOCK), ("example.net", "/en/", ALLOW), ("example.com", "/de/", BLOCK), ("org", "/fr/", ALLOW)]


def _behind_scheme(url: Column) -> Column:
    start = F.locate("://", url)
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(_behind_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment."""
    return F.regexp_extract(_behind_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _count(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def _short(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def judged_pages(pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """The rule and verdict for every row of ``pages``.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. ``rules`` has ``host``, ``path`` and
    ``verdict``; rules with a null host or path are ignored. The rule with the most characters wins; among
    equals the one with the longer host, then ``block``. Pages that no rule fits, and null or malformed
    addresses, get ``otherwise`` and a null rule. Repeated rows get a row each.
    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.
    """
    pages = pages.select("page_id", "url")
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL")
    # A rule is found by its folders; what follows its last slash is compared afterwards.
    folders = F.regexp_extract("path", "(?s)^(.*/)?", 0)
    rank = F.struct(
        F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"), F.concat("host", "path").alias("rule"), "verdict",
    )
    listed = rules.select(
        rank.alias("best"), F.col("path").alias("rule_path"), F.sha2(F.concat("host", folders), 256).alias("rule_digest")
    ).withColumn("short", _short(F.col("rule_digest")))
    # Two numbers: no address needs expressions of more labels or folders than the rules have.
    labels, depth = rules.agg(F.max(_count(F.col("host"), ".") + 1), F.max(_count(F.col("path"), "/"))).first()

    url = F.col("url")
    addresses = pages.where(url.isNotNull()).select(url).distinct()
    addresses = addresses.select("url", url_host(url).alias("host"), url_path(url).alias("path"))
    endings = F.sequence(F.lit(1), F.least(F.lit(labels or 1), _count(F.col("host"), ".") + 1))
    starts = F.sequence(F.lit(0), F.least(F.lit(depth or 0), _count(F.col("path"), "/")))
    expanded = addresses.select("*", F.explode(endings).alias("labels")).select("*", F.explode(starts).alias("depth"))
    start = F.when(F.col("depth") > 0, F.concat(F.expr("substring_index(path, '/', depth)"), F.lit("/"))).otherwise("")
    expression = F.concat(F.expr("substring_index(host, '.', -labels)"), start)
    fitting = (
        expanded.select("url", "path", F.sha2(expression, 256).alias("digest"))
        .withColumn("short", _short(F.col("digest")))
        .join(listed, "short")
        .where((F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path"))
        .groupBy("url")
        .agg(F.max("best").alias("best"))
    )
    address = F.coalesce(url, F.lit(""))
    return pages.join(fitting, "url", "left").select(
        "page_id", url_host(address).alias("host"), url_path(address).alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page of a folder by the standard rules."""
    return judged_pages(tables.read_table(spark, data_dir, "pages"), spark.createDataFrame(RULES, RULE_SCHEMA))


PAGE_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
  VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
  SELECT row_number() OVER () AS row, page_id,
         CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
  FROM pages
), addresses AS (
  SELECT row, page_id, regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path,
         translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
  FROM parts
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses a LEFT JOIN rules r
  ON (a.host = r.host OR ends_with(a.host, '.' || r.host)) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row ORDER BY length(r.host || r.path) DESC NULLS LAST) = 1
"""
