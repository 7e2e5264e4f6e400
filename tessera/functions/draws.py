"""Reproducible pseudo-random draws.

A draw orders rows by the md5 of a seeded text built from the row's key. Unlike ``rand(seed)``
the order does not change with partitioning or with re-evaluation of a lazy plan, so an
exact-size sample is the same on every run, on every cluster, and when a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def ts_text(ts: Column | str) -> Column:
    """A ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, independent of the session time zone.

    Casting an NTZ value to string is zone free but drops trailing fraction zeros, so the
    fraction is padded back to six digits.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    text = col.cast("timestamp_ntz").cast("string")
    with_dot = F.when(F.instr(text, ".") > 0, text).otherwise(F.concat(text, F.lit(".")))
    return F.rpad(with_dot, 26, "0")


def draw_key(vin: Column | str = "vin", ts: Column | str = "ts", seed: int = DEFAULT_SEED) -> Column:
    """Lower-case md5 hex of ``'{seed}|' || vin || '|' || ts_text(ts)``."""
    vin_col = F.col(vin) if isinstance(vin, str) else vin
    return F.md5(F.concat(F.lit(f"{seed}|"), vin_col, F.lit("|"), ts_text(ts)))


def vehicle_draw_key(vin: Column | str = "vin", seed: int = DEFAULT_SEED) -> Column:
    """Lower-case md5 hex of ``'{seed}|' || vin``, for drawing whole vehicles."""
    vin_col = F.col(vin) if isinstance(vin, str) else vin
    return F.md5(F.concat(F.lit(f"{seed}|"), vin_col))


def hex_draw(text: Column, modulo: int) -> Column:
    """The first 8 hex digits of md5(text) as a number, reduced modulo ``modulo``."""
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint"), F.lit(modulo))
