r"""Find credentials in texts: known patterns, and strings that pass a battery of randomness tests.

Known patterns are assignments (``token = ...``), access keys and long hexadecimal strings. Any other
long unbroken string is tested against the alphabet of the encoding it seems to be in: a chi-squared
test of equal letter frequencies, a runs test around the middle of the alphabet, and a test of the
correlation between neighbouring letters. Strings that stand out as non-random are set aside with
false-discovery control among strings of similar length; what remains looks drawn at random and is
reported as kind ``random``. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrail.llm.stored import stored

ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEXADECIMAL = r"[0-9a-f]{16,}"
UNBROKEN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

#: Encodings from the smallest alphabet to the largest; a string is in the first that holds it.
ENCODINGS = (
    ("^[0-9]+$", "0123456789"),
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[a-z]+$", "abcdefghijklmnopqrstuvwxyz"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("^[A-Za-z0-9+/]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("^.+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_+/"),
)
#: Strings that could hold fewer random bits than this are too short to judge.
LEAST_BITS = 80
#: Share of wrongly set aside strings that is accepted among those set aside.
FALSE_DISCOVERY_RATE = 0.05
#: p values are counted in steps of a quarter of a power of ten, down to 10 ** -50.
STEPS_PER_POWER, MOST_STEPS = 4, 200


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs (start, end, hit), in code points."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"))
    none = F.expr("cast(array() as array<struct<start:int,end:int,hit:string>>)")

    def step(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        found = F.struct(start.alias("start"), end.alias("end"), piece["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(found)).alias("found"))

    walked = F.aggregate(
        F.filter(pieces, lambda p: p["hit"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("found")),
        step,
        lambda done: done["found"],
    )
    return F.when(F.size(hits) > 0, walked).otherwise(none)


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by a logistic approximation."""
    bounded = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * bounded + 0.07056 * bounded * bounded * bounded))


def randomness_p_value(hit: Column) -> Column:
    """How well a string agrees with letters drawn at random from its alphabet (small: badly)."""
    alphabet = F.coalesce(*[F.when(hit.rlike(pattern), F.lit(letters)) for pattern, letters in ENCODINGS])
    n, size = F.length(hit).cast("double"), F.length(alphabet).cast("double")
    letters = F.split(hit, "")
    squares = F.aggregate(
        F.array_distinct(letters),
        F.lit(0.0),
        lambda total, letter: total
        + F.pow((F.length(hit) - F.length(F.replace(hit, letter, F.lit("")))).cast("double"), F.lit(2.0)),
    )
    chi = size / n * squares - n
    spread = 2 / (9 * (size - 1))
    uniform = _tail((F.pow(chi / (size - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))

    places = F.transform(letters, lambda c: (F.instr(alphabet, c) - 1) / (size - 1) - 0.5)
    neighbours = F.zip_with(
        F.slice(places, F.lit(1), F.size(places) - 1),
        F.slice(places, F.lit(2), F.size(places) - 1),
        lambda a, b: F.struct(
            (a * b).alias("product"), F.when((a < 0) != (b < 0), 1.0).otherwise(0.0).alias("turn")
        ),
    )
    total = lambda values, of: F.aggregate(values, F.lit(0.0), lambda s, v: s + of(v))
    high = total(places, lambda v: F.when(v >= 0, 1.0).otherwise(0.0))
    expected = 2 * high * (n - high) / n + 1
    variance = (expected - 1) * (expected - 2) / (n - 1)
    runs = F.when(
        variance > 0, 2 * _tail(F.abs(total(neighbours, lambda v: v["turn"]) + 1 - expected) / F.sqrt(variance))
    ).otherwise(0.0)
    energy = total(places, lambda v: v * v)
    correlation = F.coalesce(
        F.try_divide(total(neighbours, lambda v: v["product"]), energy), F.lit(1.0)
    )
    serial = 2 * _tail(F.abs(correlation) * F.sqrt(n))
    p = F.least(F.lit(1.0), 3 * F.least(uniform, runs, serial))
    return F.when(n * F.log2(size) >= LEAST_BITS, p).otherwise(0.0)


def _p_step(p: Column) -> Column:
    """The p value as a number of steps; 0 is p = 1, MOST_STEPS a string that can't be judged."""
    return F.floor(-F.log10(F.greatest(p, F.lit(1e-50))) * STEPS_PER_POWER).cast("int")


def _of_kind(spans: Column, kind: str) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")
        ),
    )


def _joined(spans: Column) -> Column:
    """``kind:start:end`` by start, then kind as listed, joined with commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    written = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    return F.concat_ws(",", F.transform(F.sort_array(spans), written))


def _length_band(hit: Column) -> Column:
    return F.floor(F.log2(F.length(hit) / 10) * 2).cast("int")


def non_random_limits(tested: DataFrame) -> DataFrame:
    """Per length band, the step of the p value from which on strings are set aside as non-random.

    The Benjamini-Hochberg rule on counted steps: the largest p at which the expected number of random
    strings below it is at most the accepted share of all strings below it. ``tested`` has ``band`` and
    ``step``; only counts per band and step are brought together.
    """
    below = Window.partitionBy("band").orderBy(F.col("step").desc())
    p = F.pow(F.lit(10.0), -F.col("step") / STEPS_PER_POWER)
    return (
        tested.groupBy("band", "step")
        .agg(F.count("*").alias("strings"))
        .withColumn("as_small", F.sum("strings").over(below))
        .withColumn("all", F.sum("strings").over(Window.partitionBy("band")))
        .where(p * F.col("all") <= FALSE_DISCOVERY_RATE * F.col("as_small"))
        .groupBy("band")
        .agg(F.min("step").alias("limit"))
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``): counts of the known patterns and all spans found.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the spans of known patterns) and
    spans (those and ``random`` ones) as ``kind:start:end`` in code points. A null or empty text has no
    spans; repeated rows give repeated results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    long_value = lambda s: F.length(F.regexp_extract(s["hit"], ASSIGNMENT, 2)) >= 12
    overlaps = lambda s: F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    found = stored(
        docs.select(
            "doc_id",
            F.filter(matches(text, ASSIGNMENT), long_value).alias("assign"),
            matches(text, ACCESS_KEY).alias("access"),
            matches(text, HEXADECIMAL).alias("hex"),
            matches(text, UNBROKEN).alias("unbroken"),
        )
        .withColumn("known", F.concat(*[_of_kind(F.col(k), k) for k in KINDS[:3]]))
        .select(
            "doc_id",
            *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
            "known",
            F.filter("unbroken", lambda s: ~overlaps(s)).alias("others"),
        )
        .withColumn(
            "others",
            F.transform(
                "others",
                lambda s: F.struct(
                    s["start"].alias("start"),
                    s["end"].alias("end"),
                    _length_band(s["hit"]).alias("band"),
                    _p_step(randomness_p_value(s["hit"])).alias("step"),
                ),
            ),
        ),
        "secret_spans",
    )
    limits = non_random_limits(found.select(F.inline("others")).where(F.col("step") < MOST_STEPS))
    limits = limits.collect()  # one per length band: a few dozen at most
    limit_of = lambda s: F.coalesce(*[F.when(s["band"] == x.band, x.limit) for x in limits], F.lit(MOST_STEPS))
    looks_random = lambda s: s["step"] < limit_of(s)
    random = _of_kind(F.filter("others", looks_random), "random")
    return found.select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        F.sha2(_joined(F.col("known")), 256).alias("base_sha256"),
        _joined(F.concat("known", random)).alias("spans"),
    )


def secret_scan(spark, sf_dir: str) -> DataFrame:
    """Credentials in every document."""
    return find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
