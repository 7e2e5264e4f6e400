"""Horizontal and vertical fragmentation, and rebuilding a table from its fragments.

Every range is assigned in one pass with a single ``CASE`` expression built from the layout,
so the base table is scanned once however many ranges there are. Groups are projections of
that one assignment. A rebuild is one equi-join on ``(fragment, *key)``: putting the fragment
in the join key keeps rows of different ranges apart without a join per range, and the join
spreads over the whole key, so a vehicle with a large share of rows still splits by time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.layout import ColumnGroup, Layout


def with_range(df: DataFrame, layout: Layout) -> DataFrame:
    """``df`` with the name of the range holding each row as the first column (null for none)."""
    return df.select(layout.range_of().alias(layout.fragment_column), *df.columns)


def assign_ranges(df: DataFrame, layout: Layout) -> DataFrame:
    """Rows that lie in a range, labelled with its name; rows in no range are left out. The
    range test is also stated as a plain filter, so it reaches the Parquet scan."""
    return with_range(df.filter(layout.in_some_range()), layout)


def unassigned(df: DataFrame, layout: Layout) -> DataFrame:
    """Rows that lie in no range, including those whose range column is null."""
    return df.filter(layout.range_of().isNull())


def split_columns(assigned: DataFrame, layout: Layout) -> dict[str, DataFrame]:
    """One DataFrame per column group: ``fragment``, the key, and the group's columns."""
    frag = layout.fragment_column
    return {g.name: assigned.select(frag, *layout.key, *g.columns) for g in layout.groups}


def range_counts(assigned: DataFrame, layout: Layout, spark: SparkSession | None = None) -> DataFrame:
    """``(fragment, record_count)`` for every declared range, 0 for ranges with no rows."""
    spark = spark or assigned.sparkSession
    frag = layout.fragment_column
    counts = assigned.groupBy(frag).agg(F.count(F.lit(1)).alias("record_count"))
    return (
        layout.ranges_frame(spark)
        .join(counts, frag, "left")
        .select(frag, F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"))
    )


def group_counts(groups: Mapping[str, DataFrame], layout: Layout, spark: SparkSession | None = None) -> DataFrame:
    """``(fragment, record_count)`` for every range-and-group pair, named ``{range}_{group}``."""
    frag = layout.fragment_column
    first = next(iter(groups.values()))
    spark = spark or first.sparkSession
    counted = reduce(
        DataFrame.unionByName,
        [
            df.groupBy(frag).agg(F.count(F.lit(1)).alias("record_count")).withColumn("group_name", F.lit(name))
            for name, df in groups.items()
        ],
    )
    return _pairs_with_counts(spark, layout, counted)


def replicated_group_counts(assigned: DataFrame, layout: Layout, spark: SparkSession | None = None) -> DataFrame:
    """Range-and-group counts of a fresh split: every group of a range has the range's rows,
    so the range is counted once and the count repeated per group."""
    spark = spark or assigned.sparkSession
    frag = layout.fragment_column
    counts = assigned.groupBy(frag).agg(F.count(F.lit(1)).alias("record_count"))
    pairs = layout.group_fragments_frame(spark)
    return pairs.join(counts, frag, "left").select(
        F.col("group_fragment").alias(frag),
        F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"),
    )


def _pairs_with_counts(spark: SparkSession, layout: Layout, counted: DataFrame) -> DataFrame:
    frag = layout.fragment_column
    pairs = layout.group_fragments_frame(spark)
    return pairs.join(counted, [frag, "group_name"], "left").select(
        F.col("group_fragment").alias(frag),
        F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"),
    )


def reconstruct(
    groups: Mapping[str, DataFrame],
    layout: Layout,
    output_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Rejoin the column groups within each range on the key and stack the ranges.

    Rows without a partner in every group give nothing; a key with ``a`` copies in one group
    and ``b`` in another gives ``a * b`` rows; a null key never matches.
    """
    frag = layout.fragment_column
    on = [frag, *layout.key]
    frames = [groups[g.name] for g in layout.groups]
    joined = reduce(lambda a, b: a.join(b, on, "inner"), frames)
    cols = output_columns or (*layout.key, *layout.data_columns)
    return joined.select(*cols)


def rebuilt_pairs_per_fragment(groups: Mapping[str, DataFrame], layout: Layout) -> DataFrame:
    """``(fragment, n)``: rows :func:`reconstruct` would give per range, without building them.

    Each group is first reduced to a copy count per key (map-side combined), so the join
    moves one row per key and a heavily repeated key costs nothing extra.
    """
    frag = layout.fragment_column
    on = [frag, *layout.key]
    per_key = []
    for i, g in enumerate(layout.groups):
        keyed = groups[g.name].filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in on]))
        per_key.append(keyed.groupBy(*on).agg(F.count(F.lit(1)).alias(f"c{i}")))
    joined = reduce(lambda a, b: a.join(b, on, "inner"), per_key)
    product = reduce(lambda a, b: a * b, [F.col(f"c{i}") for i in range(len(per_key))])
    return joined.groupBy(frag).agg(F.sum(product).cast("bigint").alias("n"))


def rebuilt_pair_count(groups: Mapping[str, DataFrame], layout: Layout) -> DataFrame:
    """One row ``n``: the number of rows :func:`reconstruct` would give."""
    return rebuilt_pairs_per_fragment(groups, layout).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))


def fresh_split_pair_count(assigned: DataFrame, layout: Layout) -> DataFrame:
    """One row ``n``: rows a rebuild of a fresh split of ``assigned`` gives. Every group of a
    fresh split holds the same keys, so a key with ``k`` rows rebuilds ``k`` to the power of
    the number of groups; one aggregation, no join."""
    frag = layout.fragment_column
    on = [frag, *layout.key]
    keyed = assigned.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in on]))
    per_key = keyed.groupBy(*on).agg(F.count(F.lit(1)).alias("k"))
    power = reduce(lambda a, b: a * b, [F.col("k")] * len(layout.groups))
    return per_key.agg(F.coalesce(F.sum(power), F.lit(0)).cast("bigint").alias("n"))


def store_layout(groups: Mapping[str, DataFrame], key: Sequence[str] = ("vin", "ts"), base: Layout | None = None) -> Layout:
    """The layout of stored group tables, read off their schemas: every column that is neither
    the fragment nor part of the key belongs to the table's group. Ranges come from ``base``."""
    frag = base.fragment_column if base else "fragment"
    cols = [ColumnGroup(name, tuple(c for c in df.columns if c != frag and c not in key)) for name, df in groups.items()]
    return Layout(
        key=tuple(key),
        range_column=base.range_column if base else key[0],
        ranges=base.ranges if base else (),
        groups=tuple(cols),
    )


def union_tagged(frames: Mapping[str, DataFrame], column: str = "fragment") -> DataFrame:
    """Stack separately stored fragments, labelling each row with the name it was stored under."""
    return reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias(column), *[c for c in df.columns if c != column]) for name, df in frames.items()],
    )


def count_frame(df: DataFrame) -> DataFrame:
    """One row ``n``: the row count of ``df``, as a lazy DataFrame."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"))
