"""The declared fragmentation layout: key, range column, named closed ranges, column groups.

A layout is configuration, not data: it has a handful of ranges and groups. It is read from
its two small tables once, and then turned into column
expressions that every executor evaluates locally, so assigning rows to ranges needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class LayoutError(ValueError):
    """Raised for a layout that is not well formed."""


@dataclass(frozen=True)
class KeyRange:
    """A named closed range ``low <= value <= high`` of the range column."""

    name: str
    low: Any
    high: Any


@dataclass(frozen=True)
class ColumnGroup:
    """A named group of non-key columns, stored together with the key."""

    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Layout:
    key: tuple[str, ...]
    range_column: str
    ranges: tuple[KeyRange, ...]
    groups: tuple[ColumnGroup, ...]
    fragment_column: str = field(default="fragment")

    def __post_init__(self) -> None:
        problems = self.problems()
        if problems:
            raise LayoutError("; ".join(problems))

    def problems(self) -> list[str]:
        """Every reason the layout is not well formed; gaps between ranges are allowed."""
        out = []
        names = [r.name for r in self.ranges]
        if len(set(names)) != len(names):
            out.append("duplicate range name")
        for r in self.ranges:
            if r.low > r.high:
                out.append(f"inverted range {r.name}")
        ordered = sorted(self.ranges, key=lambda r: r.low)
        for a, b in zip(ordered, ordered[1:]):
            if b.low <= a.high:
                out.append(f"ranges {a.name} and {b.name} overlap")
        seen: dict[str, str] = {}
        for g in self.groups:
            if not g.columns:
                out.append(f"group {g.name} is empty")
            for c in g.columns:
                if c in self.key:
                    out.append(f"key column {c} inside group {g.name}")
                if c in seen:
                    out.append(f"column {c} in groups {seen[c]} and {g.name}")
                seen[c] = g.name
        if len({g.name for g in self.groups}) != len(self.groups):
            out.append("duplicate group name")
        if self.range_column not in self.key:
            out.append("range column must be part of the key")
        return out

    # ----- expressions -------------------------------------------------------------------
    def range_of(self, column: Column | str | None = None) -> Column:
        """The name of the range holding the value, or null when it is in none (or null)."""
        value = F.col(self.range_column) if column is None else (
            F.col(column) if isinstance(column, str) else column
        )
        expr = None
        for r in self.ranges:
            cond = (value >= F.lit(r.low)) & (value <= F.lit(r.high))
            expr = F.when(cond, F.lit(r.name)) if expr is None else expr.when(cond, F.lit(r.name))
        return F.lit(None).cast("string") if expr is None else expr

    def in_some_range(self, column: Column | str | None = None) -> Column:
        """True when the value lies in a declared range: an OR of simple comparisons, which
        Parquet scans can use against row-group statistics to skip data outside every range."""
        value = F.col(self.range_column) if column is None else (
            F.col(column) if isinstance(column, str) else column
        )
        cond = None
        for r in self.ranges:
            inside = (value >= F.lit(r.low)) & (value <= F.lit(r.high))
            cond = inside if cond is None else cond | inside
        return F.lit(False) if cond is None else cond

    def group(self, name: str) -> ColumnGroup:
        for g in self.groups:
            if g.name == name:
                return g
        raise KeyError(name)

    @property
    def data_columns(self) -> tuple[str, ...]:
        return tuple(c for g in self.groups for c in g.columns)

    @property
    def range_names(self) -> tuple[str, ...]:
        return tuple(r.name for r in self.ranges)

    def group_fragment_names(self) -> list[tuple[str, str, str]]:
        """``(range, group, range_group)`` for every pair, e.g. ``("H1", "Operational", "H1_Operational")``."""
        return [(r.name, g.name, f"{r.name}_{g.name}") for r in self.ranges for g in self.groups]

    def ranges_frame(self, spark: SparkSession) -> DataFrame:
        """The declared range names as a small DataFrame, to left-join counts from."""
        return spark.createDataFrame([(r.name,) for r in self.ranges], f"{self.fragment_column} string")

    def group_fragments_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.group_fragment_names(),
            f"{self.fragment_column} string, group_name string, group_fragment string",
        )

    # ----- construction ------------------------------------------------------------------
    @classmethod
    def from_tables(
        cls,
        ranges: DataFrame,
        groups: DataFrame,
        key: Sequence[str] = ("vin", "ts"),
        range_column: str = "vin",
    ) -> Layout:
        """Read a layout from a ranges table ``(fragment, vin_from, vin_to)`` and a groups table
        ``(group_name, column_name, position)``."""
        range_rows = ranges.select("fragment", "vin_from", "vin_to").collect()
        group_rows = groups.select("group_name", "column_name", "position").distinct().collect()
        by_group: dict[str, list[tuple[int, str]]] = {}
        for g in group_rows:
            by_group.setdefault(g["group_name"], []).append((g["position"], g["column_name"]))
        return cls(
            key=tuple(key),
            range_column=range_column,
            ranges=tuple(
                KeyRange(r["fragment"], r["vin_from"], r["vin_to"])
                for r in sorted(range_rows, key=lambda r: r["fragment"])
            ),
            groups=tuple(
                ColumnGroup(name, tuple(c for _, c in sorted(cols)))
                for name, cols in sorted(by_group.items())
            ),
        )


def equal_width_layout(
    key_column: str,
    max_key: int,
    groups: Sequence[ColumnGroup],
    parts: int = 4,
    prefix: str = "H",
) -> Layout:
    """``parts`` equal ranges over integer keys ``0 .. max_key``: width ``ceil((max_key + 1) / parts)``,
    range ``i`` (1-based) holding ``(i - 1) * w`` to ``i * w - 1``."""
    width = -(-(max_key + 1) // parts)
    return Layout(
        key=(key_column,),
        range_column=key_column,
        ranges=tuple(KeyRange(f"{prefix}{i}", (i - 1) * width, i * width - 1) for i in range(1, parts + 1)),
        groups=tuple(groups),
    )
