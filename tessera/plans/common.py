"""Shared loading for the jobs: the raw logs, the declared layout, the stores, an output folder."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tessera.layout import Layout
from tessera.session import run_folder
from tessera.sources.tables import Warehouse, read_table

# Columns of the raw log table, in stored order.
RAW_COLUMNS = ("ts", "vin", "speed", "fuel_level", "location", "engine_temp", "received_at")

# The two stored column groups of the vehicle layout, by table name.
STORE_TABLES = {"Operational": "operational_store", "Diagnostic": "diagnostic_store"}


def load_layout(spark: SparkSession, data_dir: str) -> Layout:
    return Layout.from_tables(read_table(spark, data_dir, "fragment_ranges"), read_table(spark, data_dir, "column_groups"))


def load_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_logs")


def load_stores(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The stored column-group fragments, keyed by group name."""
    return {group: read_table(spark, data_dir, table) for group, table in STORE_TABLES.items()}


def store_layout(spark: SparkSession, data_dir: str) -> Layout:
    """The layout of the stored groups, ranges included when the ranges table is given."""
    return load_layout(spark, data_dir)


def warehouse(spark: SparkSession, job: str, out_dir: str | None) -> Warehouse:
    """The output folder of one job run: ``out_dir`` if given, else a fresh run folder under
    the session's shared checkpoint folder."""
    return Warehouse(spark, out_dir or run_folder(spark, job))


T = TypeVar("T")


def in_parallel(*steps: Callable[[], T]) -> list[T]:
    """Run independent steps (typically writes of different tables) as concurrent Spark jobs
    from driver threads, so a stage with few tasks does not leave the cluster idle; results
    come back in the order given, and the first failure is raised."""
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


# DuckDB reference text shared by several queries: the validated readings ``s``.
VALIDATED_SQL = """
valid AS (
  SELECT DISTINCT ts, vin, speed, fuel_level, location, engine_temp
  FROM vehicle_logs
  WHERE ts IS NOT NULL AND vin IS NOT NULL AND speed IS NOT NULL AND fuel_level IS NOT NULL
    AND location IS NOT NULL AND engine_temp IS NOT NULL
    AND length(vin) <= 20 AND length(location) <= 100
),
s AS (
  SELECT v.* FROM valid v
  JOIN (SELECT vin, ts FROM valid GROUP BY vin, ts HAVING count(*) = 1) k USING (vin, ts)
)"""

ASSIGNED_SQL = """
c AS (
  SELECT r.fragment, l.* FROM vehicle_logs l
  JOIN fragment_ranges r ON l.vin BETWEEN r.vin_from AND r.vin_to
)"""
