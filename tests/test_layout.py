"""Reading and validating a layout from its tables, and quarantining rule breakers."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tessera import layout as layout_module
from tessera.layout import Layout, LayoutError
from tessera.operators.conform import quarantine, validated_logs

RANGES = "fragment string, vin_from string, vin_to string"
GROUPS = "group_name string, column_name string, position int"


def test_groups_follow_position_and_copies_count_once(spark):
    ranges = spark.createDataFrame([("H2", "M", "Z"), ("H1", "A", "L")], RANGES)
    groups = spark.createDataFrame(
        [("Operational", "location", 3), ("Operational", "speed", 1), ("Operational", "speed", 1),
         ("Operational", "fuel_level", 2), ("Diagnostic", "engine_temp", 1)],
        GROUPS,
    )
    layout = Layout.from_tables(ranges, groups)
    assert layout.range_names == ("H1", "H2")
    assert layout.group("Operational").columns == ("speed", "fuel_level", "location")
    assert layout.group("Diagnostic").columns == ("engine_temp",)


def test_quarantine_names_the_rule_each_row_breaks(spark):
    base = datetime.datetime(2026, 3, 2, 8, 0)
    # Made-up readings: one clean, one of each broken rule, and a key with two versions.
    rows = [
        (base, "VINOK", 10, 50, "Depot", 80, base),
        (None, "VINA", 10, 50, "Depot", 80, base),
        (base, None, 10, 50, "Depot", 80, base),
        (base, "VINB", 10, 50, None, 80, base),
        (base, "V" * 21, 10, 50, "Depot", 80, base),
        (base, "VINC", 10, 50, "x" * 101, 80, base),
        (base, "VIND", 10, 50, "Depot", 80, base),
        (base, "VIND", 11, 50, "Depot", 80, base),
        (base, "VINOK", 10, 50, "Depot", 80, base),
    ]
    logs = spark.createDataFrame(
        rows, "ts timestamp_ntz, vin string, speed int, fuel_level int, location string, engine_temp int, "
        "received_at timestamp_ntz",
    )
    rules = sorted(r["rule"] for r in quarantine(logs).collect())
    assert rules == sorted([
        "not_null:ts", "not_null:vin", "not_null:location", "max_length:vin", "max_length:location",
        "primary_key", "primary_key",
    ])
    kept = validated_logs(logs).collect()
    assert [(r["vin"], r["speed"]) for r in kept] == [("VINOK", 10)]
    assert validated_logs(logs, keep_received=True).filter(F.col("received_at").isNull()).count() == 0
