"""Column expressions shared by the operators: draw keys, timestamp text, canonical forms."""

from tessera.functions.draws import draw_key, ts_text, vehicle_draw_key
from tessera.functions.text import canonical_location, canonical_vin

__all__ = ["canonical_location", "canonical_vin", "draw_key", "ts_text", "vehicle_draw_key"]
