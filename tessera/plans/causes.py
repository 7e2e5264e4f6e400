"""Why stored rows lack their counterpart, and why purge requests match nothing."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.common import load_stores
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

TRAITS = ("missing_group", "fragment", "vin_prefix", "reading_day")
LEAST_UNMATCHED, TIMES_AS_OFTEN = 5, 2


# ----- loss_patterns ------------------------------------------------------------------------
def _opened(which: tuple[bool, ...]) -> Column:
    """The traits with those that are not in ``which`` open, and the number of the combination."""
    number = sum(1 << i for i, fixed in enumerate(which) if fixed)
    traits = [(F.col(t) if fixed else F.lit(None)).alias(t) for t, fixed in zip(TRAITS, which, strict=True)]
    return F.struct(F.lit(number).alias("fixed"), *traits)


def loss_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combinations of missing group, range, vehicle make and day in which stored rows lack their
    counterpart at least twice as often as in any more general one.

    The stores are counted once by all four traits. Patterns are sums of those few counts, and each is
    compared with the patterns that open some of its traits.
    """
    checkpoint_root(spark)
    stores = load_stores(spark, data_dir)
    held = [df.select("fragment", "vin", "ts", F.lit(int(g == "Operational")).alias("o")) for g, df in stores.items()]
    keys = reduce(DataFrame.unionByName, held).groupBy("fragment", "vin", "ts").agg(F.sum("o").alias("o"), F.sum(1 - F.col("o")).alias("d"))
    side = lambda missing, own, other: F.struct(
        F.lit(missing).alias("missing_group"), F.col(own).alias("total"), F.when(F.col(other) == 0, F.col(own)).otherwise(0).alias("lost")
    )
    rows = keys.select(
        "fragment", F.substring("vin", 1, 3).alias("vin_prefix"), F.to_date("ts").alias("reading_day"),
        F.explode(F.array(side("Diagnostic", "o", "d"), side("Operational", "d", "o"))).alias("s"),
    ).select("fragment", "vin_prefix", "reading_day", "s.*").where("total > 0")
    sums = F.sum("lost").alias("lost"), F.sum("total").alias("total")
    finest = rows.groupBy(*TRAITS).agg(*sums)
    all_ways = list(product((False, True), repeat=len(TRAITS)))
    patterns = finest.select("lost", "total", F.explode(F.array(*map(_opened, all_ways))).alias("p"))
    patterns = patterns.select("lost", "total", "p.*").groupBy("fixed", *TRAITS).agg(*sums).checkpoint()

    often = patterns.where((F.col("lost") >= LEAST_UNMATCHED) & (F.col("fixed") > 0))
    wider = often.select(F.struct("fixed", *TRAITS).alias("own"), F.col("lost").alias("l"), F.col("total").alias("t"), *TRAITS, F.explode(F.array(*map(_opened, all_ways))).alias("w"))
    more_general = wider.where((F.col("w.fixed") != F.col("own.fixed")) & (F.col("w.fixed").bitwiseAND(F.col("own.fixed")) == F.col("w.fixed")))
    same = [F.col("w.fixed") == F.col("g.fixed"), *(F.col(f"w.{t}").eqNullSafe(F.col(f"g.{t}")) for t in TRAITS)]
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    enough = exact("l") * exact("g.total") >= TIMES_AS_OFTEN * exact("g.lost") * exact("t")
    judged = more_general.join(patterns.alias("g"), reduce(Column.__and__, same)).groupBy("own", "l", "t").agg(
        F.every(enough).alias("stands_out"), F.max(F.when(F.col("g.fixed") == 0, F.col("g.lost") / F.col("g.total"))).alias("usual")
    )
    return judged.where("stands_out").select(
        *(f"own.{t}" for t in TRAITS), F.col("l").alias("unmatched_rows"), F.col("t").alias("total_rows"),
        (F.col("l") / F.col("t") / F.col("usual")).alias("lift"),
    )


LOSS_PATTERNS_SQL = """
WITH s AS (
  SELECT 'Diagnostic' AS missing_group, fragment, vin[1:3] AS vin_prefix, ts::DATE AS reading_day, NOT EXISTS (
    SELECT 1 FROM diagnostic_store d WHERE d.fragment = o.fragment AND d.vin = o.vin AND d.ts = o.ts) AS lost FROM operational_store o
  UNION ALL SELECT 'Operational', fragment, vin[1:3], ts::DATE, NOT EXISTS (
    SELECT 1 FROM operational_store o WHERE o.fragment = d.fragment AND o.vin = d.vin AND o.ts = d.ts) FROM diagnostic_store d
),
p AS (
  SELECT missing_group, fragment, vin_prefix, reading_day, count(*) FILTER (WHERE lost) AS u, count(*) AS t
  FROM s GROUP BY CUBE (missing_group, fragment, vin_prefix, reading_day)
)
SELECT missing_group, fragment, vin_prefix, reading_day, u AS unmatched_rows, t AS total_rows,
       u / t / (SELECT count(*) FILTER (WHERE lost) / count(*) FROM s) AS lift
FROM p
WHERE u >= 5 AND coalesce(missing_group, fragment, vin_prefix, reading_day::VARCHAR) IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM p g
  WHERE (g.missing_group IS NULL OR g.missing_group = p.missing_group) AND (g.fragment IS NULL OR g.fragment = p.fragment)
    AND (g.vin_prefix IS NULL OR g.vin_prefix = p.vin_prefix) AND (g.reading_day IS NULL OR g.reading_day = p.reading_day)
    AND (g.missing_group, g.fragment, g.vin_prefix, g.reading_day) IS DISTINCT FROM (p.missing_group, p.fragment, p.vin_prefix, p.reading_day)
    AND p.u::HUGEINT * g.t < 2 * g.u::HUGEINT * p.t)
"""


# ----- find_intended_purge_keys -------------------------------------------------------------
NEAR_SECONDS = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _halves(vin: Column) -> Column:
    """Pieces of which two texts one edit apart share one: the edit lies in the first half of the
    shorter text or behind it, so the second half or the first is the same."""
    n = F.length(vin)
    lengths = F.array_distinct(F.array(F.floor(n / 2), F.floor(F.greatest(n - 1, F.lit(0)) / 2)))
    both = lambda h: F.array(F.concat(h, F.lit("<"), F.substring(vin, F.lit(1), h.cast("int"))), F.concat(h, F.lit(">"), F.right(vin, h)))
    return F.flatten(F.transform(lengths, both))


def find_intended_purge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every purge request that names no stored reading, the reading it most likely means: one whose
    vehicle number is at most one edit away and whose time differs by five seconds at most.

    Stored readings and requests meet on half a vehicle number and a span of time, never on time alone.
    """
    requests = read_table(spark, data_dir, "purge_requests").where("ts IS NOT NULL").select("request_id", "vin", "ts")
    held = reduce(DataFrame.unionByName, [df.select("vin", "ts") for df in load_stores(spark, data_dir).values()])
    found = held.join(requests.select("vin", "ts").distinct(), ["vin", "ts"], "left_semi").distinct()
    failed = requests.join(found, ["vin", "ts"], "left_anti")

    micros = lambda c: F.expr(f"timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', {c})")
    lower = lambda c: F.translate(F.col(c), _UPPER, _LOWER)
    span = lambda us: F.floor(us / (NEAR_SECONDS * 1_000_000))
    asked = failed.select(F.col("vin").alias("asked_vin"), F.col("ts").alias("asked_ts")).distinct()
    asked = asked.withColumns({"us": micros("asked_ts"), "low": lower("asked_vin")})
    asked = asked.withColumn("span", F.explode(F.array(*(span(F.col("us")) + i for i in (-1, 0, 1))))).withColumn("half", F.explode(_halves(F.col("low"))))
    stored = held.withColumns({"stored_us": micros("ts"), "stored_low": lower("vin")})
    stored = stored.withColumn("span", span(F.col("stored_us"))).withColumn("half", F.explode(_halves(F.col("stored_low"))))
    offset, edits = F.col("stored_us") - F.col("us"), F.levenshtein("stored_low", "low")
    close = stored.join(asked, ["span", "half"]).where((F.abs(offset) <= NEAR_SECONDS * 1_000_000) & (edits <= 1))
    choice = F.struct(edits.alias("edits"), F.abs(offset).alias("far"), "vin", "ts", offset.alias("offset_us"))
    best = close.groupBy("asked_vin", "asked_ts").agg(F.min(choice).alias("b"))
    same = (F.col("vin") == F.col("asked_vin")) & (F.col("ts") == F.col("asked_ts"))
    return failed.join(best, same, "left").select(
        "request_id", F.col("b.vin").alias("suggested_vin"), F.col("b.ts").alias("suggested_ts"), "b.edits", "b.offset_us"
    )


FIND_INTENDED_PURGE_KEYS_SQL = """
WITH h AS (SELECT DISTINCT vin, ts FROM (SELECT vin, ts FROM operational_store UNION ALL SELECT vin, ts FROM diagnostic_store)),
f AS (SELECT request_id, vin, ts FROM purge_requests WHERE ts IS NOT NULL AND (vin, ts) NOT IN (SELECT (vin, ts) FROM h)),
c AS (
  SELECT request_id, h.vin, h.ts, epoch_us(h.ts) - epoch_us(f.ts) AS offset_us,
         levenshtein(translate(h.vin, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     translate(f.vin, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS edits
  FROM f JOIN h ON h.ts BETWEEN f.ts - INTERVAL 5 SECOND AND f.ts + INTERVAL 5 SECOND
),
b AS (SELECT * FROM c WHERE edits <= 1 QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY edits, abs(offset_us), vin, ts) = 1)
SELECT f.request_id, b.vin AS suggested_vin, b.ts AS suggested_ts, b.edits::INT AS edits, b.offset_us FROM f LEFT JOIN b USING (request_id)
"""
