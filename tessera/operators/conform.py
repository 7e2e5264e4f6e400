"""Putting readings into the fixed log schema and enforcing the table's rules.

Parquet enforces neither ``NOT NULL`` nor a primary key, so the rules are checked here as
data-quality jobs: every rejected row is kept with the rule it breaks, never silently lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import LOG_COLUMNS

LOG_TYPES = {
    "ts": "timestamp_ntz",
    "vin": "string",
    "speed": "int",
    "fuel_level": "int",
    "location": "string",
    "engine_temp": "int",
}
MAX_LENGTH = {"vin": 20, "location": 100}
KEY = ("vin", "ts")
VALUES = ("speed", "fuel_level", "location", "engine_temp")


def conform(df: DataFrame, types: dict[str, str] = LOG_TYPES) -> DataFrame:
    """Select the log columns in their fixed order, cast to their declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])


def first_failing_rule(columns=LOG_COLUMNS, max_length=MAX_LENGTH) -> Column:
    """``'not_null:<col>'`` or ``'max_length:<col>'`` for the first rule a row breaks, else null."""
    rule = F.lit(None).cast("string")
    checks = [(F.col(c).isNull(), f"not_null:{c}") for c in columns]
    checks += [(F.length(c) > n, f"max_length:{c}") for c, n in max_length.items()]
    for cond, name in reversed(checks):
        rule = F.when(cond, F.lit(name)).otherwise(rule)
    return rule


def _values_struct() -> Column:
    return F.struct(*[F.col(c) for c in VALUES])


def validated_logs(logs: DataFrame, keep_received: bool = False) -> DataFrame:
    """Rows obeying every rule, identical rows once, keys with differing rows dropped.

    One aggregation per key: since every value is non-null after the row rules, a key's rows
    are all identical exactly when the least and greatest value tuples are equal, and both
    are map-side combinable. With ``keep_received`` each row keeps the latest ``received_at``
    of its copies.
    """
    rule = first_failing_rule()
    valid = logs.filter(rule.isNull())
    extra = [F.max("received_at").alias("received_at")] if keep_received else []
    per_key = valid.groupBy(*KEY).agg(
        F.min(_values_struct()).alias("lo"), F.max(_values_struct()).alias("hi"), *extra
    )
    cols = [F.col("ts").cast("timestamp_ntz").alias("ts"), F.col("vin").cast("string").alias("vin")]
    cols += [F.col(f"lo.{c}").cast(LOG_TYPES[c]).alias(c) for c in VALUES]
    return per_key.filter(F.col("lo") == F.col("hi")).select(*cols, *(["received_at"] if keep_received else []))


def ambiguous_keys(logs: DataFrame) -> DataFrame:
    """Keys ``(vin, ts)`` of valid rows that still differ in some value."""
    valid = conform(logs).filter(first_failing_rule().isNull())
    per_key = valid.groupBy(*KEY).agg(F.min(_values_struct()).alias("lo"), F.max(_values_struct()).alias("hi"))
    return per_key.filter(F.col("lo") != F.col("hi")).select(*KEY)


def quarantine(logs: DataFrame) -> DataFrame:
    """Rejected input rows with the rule each breaks: the first row rule, or ``primary_key``
    for a valid row whose key is ambiguous. Extra input columns are kept."""
    rule = first_failing_rule()
    bad_rows = logs.withColumn("rule", rule).filter(F.col("rule").isNotNull())
    valid = logs.filter(rule.isNull())
    ambiguous = valid.join(ambiguous_keys(logs), list(KEY), "left_semi").withColumn("rule", F.lit("primary_key"))
    return bad_rows.unionByName(ambiguous)


def constraint_audit(logs: DataFrame) -> DataFrame:
    """Nine rows ``(rule, target, violations)``: null counts per column, over-length values of
    vin and location, and surplus rows per ``(vin, ts)`` key.

    The table is first reduced per key, which also yields each key's surplus, and one global
    aggregate then sums everything; the result is unpivoted into rows.
    """
    null_cols = list(LOG_COLUMNS)
    per_key = logs.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in null_cols if c not in KEY],
        *[F.count_if(F.length(c) > n).alias(f"_long_{c}") for c, n in MAX_LENGTH.items()],
    )
    key_null = F.col("vin").isNull() | F.col("ts").isNull()
    totals = per_key.agg(
        *[
            (F.sum(F.when(F.col(c).isNull(), F.col("_rows")).otherwise(0)) if c in KEY else F.sum(f"_null_{c}"))
            .alias(f"not_null|{c}")
            for c in null_cols
        ],
        *[F.sum(f"_long_{c}").alias(f"max_length|{c}") for c in MAX_LENGTH],
        F.sum(F.when(~key_null, F.col("_rows") - 1).otherwise(0)).alias("primary_key|vin, ts"),
    )
    names = [f"not_null|{c}" for c in null_cols] + [f"max_length|{c}" for c in MAX_LENGTH] + ["primary_key|vin, ts"]
    stacked = totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("name"), F.coalesce(F.col(f"`{n}`"), F.lit(0)).alias("v")) for n in names])
        ).alias("s")
    )
    return stacked.select(
        F.split("s.name", r"\|")[0].alias("rule"),
        F.split("s.name", r"\|")[1].alias("target"),
        F.col("s.v").cast("bigint").alias("violations"),
    )

