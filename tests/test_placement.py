"""Cells over vehicle and time against splitting lists of rows."""

from __future__ import annotations

from collections import Counter

from tessera.plans import placement
from tessera.plans.common import load_layout
from tessera.sources.tables import Warehouse, read_table


def cells(name: str, rows: list[tuple], most: float) -> dict[str, list[tuple]]:
    """The final cells of ``rows`` (vin, ts)."""
    if len(rows) <= most:
        return {name: rows} if rows else {}
    by = int(2 * max(Counter(r[0] for r in rows).values()) > len(rows))
    values = sorted(r[by] for r in rows)
    if values[0] == values[-1]:
        return {name: rows}
    border = values[(len(values) - 1) // 2]
    if border == values[-1]:
        border = max(v for v in values if v < border)
    first, others = [r for r in rows if r[by] <= border], [r for r in rows if r[by] > border]
    return cells(f"{name}a", first, most) | cells(f"{name}b", others, most)


def test_cells(spark, small_dir, odd_dir, scratch):
    for number, folder in enumerate((small_dir, odd_dir)):
        logs = [(r.vin, r.ts) for r in read_table(spark, folder, "vehicle_logs").collect() if r.vin is not None and r.ts is not None]
        ranges = {r.name: [x for x in logs if r.low <= x[0] <= r.high] for r in load_layout(spark, folder).ranges}
        most = sum(map(len, ranges.values())) / 64
        want = {cell: rows for name, some in ranges.items() for cell, rows in cells(name, some, most).items()}
        out = f"{scratch}/{number}"
        got = placement.layout_by_vehicle_and_time(spark, folder, out).collect()
        ends = lambda rows, i: (min(r[i] for r in rows), max(r[i] for r in rows))
        assert sorted(map(tuple, got)) == sorted((c, *ends(r, 0), *ends(r, 1), len(r)) for c, r in want.items())
        stored = Warehouse(spark, out).read("readings_by_cell").collect()
        assert Counter((r.cell, r.vin, r.ts) for r in stored) == Counter((c, *r) for c, rows in want.items() for r in rows)
