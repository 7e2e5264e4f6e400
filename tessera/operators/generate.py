"""Seeded synthetic vehicle logs of any size, generated in parallel.

Rows are numbered by ``spark.range``, which splits the numbers over tasks with no shuffle,
and every value is a pure function of the seed, the column and the row number (an md5
draw), so the table is the same on every run and every partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.draws import DEFAULT_SEED, hex_draw

# Location names of the synthetic readings, by draw index 0..7.
LOCATIONS = (
    "Ho Chi Minh",
    "Dong Nai",
    "Binh Duong",
    "Long An",
    "Ba Ria Vung Tau",
    "Can Tho",
    "Tien Giang",
    "Vinh Long",
)

START = "2026-05-18 08:00:00"


def number_series(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """The integers ``1..n`` as column ``n``."""
    return spark.range(1, n + 1, numPartitions=partitions).select(F.col("id").alias("n"))


def vin_width(n: int) -> int:
    """Digits of the vehicle number: six, or more once six no longer fit ``n``."""
    return max(6, len(str(n)))


def _draw(seed: int, column: str, modulo: int) -> Column:
    text = F.concat(F.lit(f"{seed}|{column}|"), F.col("n").cast("string"))
    return hex_draw(text, modulo)


def generate_logs(spark: SparkSession, n: int, seed: int = DEFAULT_SEED, partitions: int | None = None) -> DataFrame:
    """An ``n``-row log table: row ``i`` taken ``i`` minutes after the start, vehicle
    ``VIN`` + ``i`` zero-padded, and seeded draws for speed, fuel, location and temperature."""
    width = vin_width(n)
    return number_series(spark, n, partitions).select(
        F.timestamp_add("MINUTE", F.col("n"), F.lit(START).cast("timestamp_ntz")).alias("ts"),
        F.concat(F.lit("VIN"), F.lpad(F.col("n").cast("string"), width, "0")).alias("vin"),
        _draw(seed, "speed", 121).cast("int").alias("speed"),
        (F.lit(5) + _draw(seed, "fuel_level", 96)).cast("int").alias("fuel_level"),
        F.element_at(F.array(*[F.lit(x) for x in LOCATIONS]), (_draw(seed, "location", 8) + 1).cast("int")).alias("location"),
        (F.lit(70) + _draw(seed, "engine_temp", 51)).cast("int").alias("engine_temp"),
    )
