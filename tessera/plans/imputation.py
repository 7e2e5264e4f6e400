"""Estimating values lost from one stored column group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.impute import fit_temperature_model, predict_temperature
from tessera.plans.common import load_stores

KEYED = ["fragment", "vin", "ts"]


def impute_lost_engine_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored Operational row whose Diagnostic counterpart is missing, an engine
    temperature estimate learned from the rows present in both groups, with its method."""
    stores = load_stores(spark, data_dir)
    op, diag = stores["Operational"], stores["Diagnostic"]
    matched = op.join(diag, KEYED, "inner")
    lost = op.join(diag.select(*KEYED), KEYED, "left_anti")
    return predict_temperature(lost, fit_temperature_model(matched))
