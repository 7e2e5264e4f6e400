"""Canonical spellings of vehicle numbers and location names.

Vins are canonicalized with JVM string functions. Locations need Unicode NFC normalization,
which Spark has no built-in for, so a vectorized pandas UDF applies Python's ``unicodedata``;
callers apply it to distinct values only, after a map-side combined count.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def canonical_vin(vin: Column | str = "vin") -> Column:
    """White space removed at both ends, then upper case."""
    col = F.col(vin) if isinstance(vin, str) else vin
    return F.upper(F.regexp_replace(col, _EDGE_SPACE, ""))


def _canonical_location_udf():
    # Defined locally so the function travels to the Python workers by value.
    def nfc_strip_lower(values: pd.Series) -> pd.Series:
        return values.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())

    return F.pandas_udf(nfc_strip_lower, "string")


def canonical_location(location: Column | str = "location") -> Column:
    """Unicode NFC, white space removed at both ends, then the default lower-case mapping."""
    col = F.col(location) if isinstance(location, str) else location
    return _canonical_location_udf()(col)


def tidy_location(location: Column | str = "location") -> Column:
    """Unicode NFC without white space at both ends; case stays."""

    def nfc(values: pd.Series) -> pd.Series:
        return values.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))

    return F.regexp_replace(F.pandas_udf(nfc, "string")(location), _EDGE_SPACE, "")
