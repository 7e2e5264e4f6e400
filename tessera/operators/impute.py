"""Estimating a lost column group's values from rows where both groups survive.

Engine temperature follows driving state far more than time: idling engines run cooler, and
each vehicle has its own level. The estimate is the mean temperature of the vehicle at the
same speed band, shrunk toward the fleet mean of that band when the vehicle has few such
rows, falling back to the band mean and then the overall mean. Training is three grouped
means over the matched rows; scoring is two equi-joins on small model tables, so neither
step gathers a vehicle's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

SPEED_BAND_WIDTH = 10
# Pseudo-count of the band mean in a vehicle's shrunken band mean.
SHRINK = 20.0


def speed_band(speed) -> F.Column:
    col = F.col(speed) if isinstance(speed, str) else speed
    return F.when(col <= 0, F.lit(-1)).otherwise(F.floor(col / SPEED_BAND_WIDTH)).cast("int")


def fit_temperature_model(matched: DataFrame) -> dict[str, DataFrame]:
    """Model tables from rows with both ``speed`` and ``engine_temp``: the overall mean, the
    mean per speed band, and count and sum per vehicle and band."""
    rows = matched.filter(F.col("engine_temp").isNotNull()).withColumn("band", speed_band("speed"))
    # One pass over the matched rows, saved once (one row per vehicle and band); the band and
    # overall means are sums of its sums.
    checkpoint_root(matched.sparkSession)
    per_vin_band = rows.groupBy("vin", "band").agg(
        F.count(F.lit(1)).alias("vb_n"), F.sum("engine_temp").alias("vb_sum")
    ).checkpoint(eager=True)
    per_band = per_vin_band.groupBy("band").agg((F.sum("vb_sum") / F.sum("vb_n")).alias("band_mean"))
    overall = per_vin_band.agg((F.sum("vb_sum") / F.sum("vb_n")).alias("overall_mean"))
    return {"overall": overall, "band": per_band, "vin_band": per_vin_band}


def predict_temperature(rows: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """``rows`` plus ``engine_temp_estimate`` and the ``method`` that produced it."""
    scored = (
        rows.withColumn("band", speed_band("speed"))
        .join(model["vin_band"], ["vin", "band"], "left")
        .join(F.broadcast(model["band"]), "band", "left")  # one row per speed band: bounded
    )
    prior = F.coalesce(F.col("band_mean"), model["overall"].scalar())
    shrunk = (F.col("vb_sum") + F.lit(SHRINK) * prior) / (F.col("vb_n") + F.lit(SHRINK))
    estimate = F.when(F.col("vb_n").isNotNull(), shrunk).otherwise(prior)
    method = (
        F.when(F.col("vb_n").isNotNull(), "vehicle_speed_band")
        .when(F.col("band_mean").isNotNull(), "speed_band")
        .otherwise("overall")
    )
    return scored.select(*rows.columns, estimate.cast("double").alias("engine_temp_estimate"), method.alias("method"))
