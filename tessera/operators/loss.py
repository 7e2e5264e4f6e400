"""Locating rows that lost their counterpart in another column group, and the verdict.

Instead of a full outer join of the groups, all groups are stacked and counted per key in one
aggregation. The result is the same set of orphans, but the shuffle moves partial counts,
never a cross product of duplicated keys, and a key copied a million times costs one row.
A row with a null key part never matches anything: it is kept out of matching by grouping
it under its own group's name.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.layout import Layout

def key_presence(groups: Mapping[str, DataFrame], layout: Layout) -> DataFrame:
    """Copies of every key in every group: ``fragment, *key, _alone, _n0 .. _nk`` (``_ni`` for
    the i-th group of the layout). One aggregation over the stacked groups; ``_alone`` is set
    for rows with a null key part, which match nothing and so count alone per group."""
    frag = layout.fragment_column
    on = [frag, *layout.key]
    names = [g.name for g in layout.groups]
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in on])
    stacked = reduce(
        DataFrame.unionByName,
        [
            groups[name].select(*on, F.lit(name).alias("_group"))
            .withColumn("_alone", F.when(any_null, F.col("_group")))
            for name in names
        ],
    )
    return stacked.groupBy(*on, "_alone").agg(
        *[F.count_if(F.col("_group") == F.lit(n)).alias(f"_n{i}") for i, n in enumerate(names)]
    )


def pairs_from_presence(presence: DataFrame, layout: Layout) -> DataFrame:
    """One row ``n``: rebuilt rows, the product of the groups' copies summed over matchable keys."""
    product = reduce(lambda a, b: a * b, [F.col(f"_n{i}") for i in range(len(layout.groups))])
    return presence.filter(F.col("_alone").isNull()).agg(
        F.coalesce(F.sum(product), F.lit(0)).cast("bigint").alias("n")
    )


def orphans(groups: Mapping[str, DataFrame], layout: Layout) -> DataFrame:
    """Aggregated orphans: ``fragment, *key, present_group, missing_group, copies``.

    One row per key and pair of groups where the key has ``copies`` rows in ``present_group``
    and none in ``missing_group`` of the same fragment.
    """
    return orphans_from_presence(key_presence(groups, layout), layout)


def orphans_from_presence(presence: DataFrame, layout: Layout) -> DataFrame:
    frag = layout.fragment_column
    on = [frag, *layout.key]
    names = [g.name for g in layout.groups]
    pairs = [
        F.struct(
            F.lit(p).alias("present_group"),
            F.lit(m).alias("missing_group"),
            F.col(f"_n{i}").alias("copies"),
            ((F.col(f"_n{i}") > 0) & (F.col(f"_n{j}") == 0)).alias("_hit"),
        )
        for i, p in enumerate(names)
        for j, m in enumerate(names)
        if i != j
    ]
    hits = F.filter(F.array(*pairs), lambda x: x["_hit"])
    return (
        presence.select(*on, F.explode(hits).alias("_o"))
        .select(*on, "_o.present_group", "_o.missing_group", F.col("_o.copies").cast("bigint").alias("copies"))
    )


def _labels(layout: Layout) -> tuple:
    frag = layout.fragment_column
    missing_cols = F.lit(None).cast("string")
    for g in layout.groups:
        missing_cols = F.when(F.col("missing_group") == g.name, F.lit(", ".join(g.columns))).otherwise(missing_cols)
    return (
        F.concat(F.lit("Missing "), F.col("missing_group"), F.lit(" Record")).alias("error_type"),
        F.concat(F.col(frag), F.lit("_"), F.col("missing_group")).alias("missing_fragment"),
        missing_cols.alias("missing_columns"),
        F.concat(
            F.col("present_group"),
            F.lit(" record exists, but matching "),
            F.col("missing_group"),
            F.lit(" record is missing."),
        ).alias("description"),
    )


def loss_report(groups: Mapping[str, DataFrame], layout: Layout) -> DataFrame:
    """One row per unmatched row (each copy separately): ``fragment, *key, error_type,
    missing_fragment, missing_columns, description``."""
    return report_from_orphans(orphans(groups, layout), layout)


def report_from_orphans(orphan_rows: DataFrame, layout: Layout) -> DataFrame:
    frag = layout.fragment_column
    return orphan_rows.select(
        frag, *layout.key, *_labels(layout), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")
    ).drop("_copy")


def loss_summary(orphan_rows: DataFrame, layout: Layout) -> DataFrame:
    """``(missing_fragment, error_type, missing_records)`` for every place and kind with losses."""
    error_type, missing_fragment, _, _ = _labels(layout)
    return (
        orphan_rows.select(missing_fragment, error_type, "copies")
        .groupBy("missing_fragment", "error_type")
        .agg(F.sum("copies").cast("bigint").alias("missing_records"))
    )


def losses_per_fragment(orphan_rows: DataFrame, layout: Layout) -> DataFrame:
    """``(missing_fragment, missing_records)``: losses counted per missing group fragment."""
    _, missing_fragment, _, _ = _labels(layout)
    return (
        orphan_rows.select(missing_fragment, "copies")
        .groupBy("missing_fragment")
        .agg(F.sum("copies").cast("bigint").alias("missing_records"))
    )


def location_text(per_fragment: DataFrame) -> DataFrame:
    """One row ``missing_location``: ``'{name} = {n} records'`` sorted by name and joined by
    ``'; '``, or ``'No missing records'``. The input has one row per group fragment, a
    number bounded by the layout, so folding it into one line is a bounded aggregate."""
    return per_fragment.filter(F.col("missing_records") > 0).agg(
        F.coalesce(
            F.expr(
                "listagg(concat(missing_fragment, ' = ', cast(missing_records as string), ' records'), '; ') "
                "WITHIN GROUP (ORDER BY missing_fragment)"
            ),
            F.lit("No missing records"),
        ).alias("missing_location")
    )


def loss_locations(orphan_rows: DataFrame, layout: Layout) -> DataFrame:
    return location_text(losses_per_fragment(orphan_rows, layout))


def losses_from_report(report: DataFrame) -> DataFrame:
    """``(missing_fragment, missing_records)`` counted from a written row-level report."""
    return report.groupBy("missing_fragment").agg(F.count(F.lit(1)).cast("bigint").alias("missing_records"))


def verdict(original: DataFrame, before: DataFrame, after: DataFrame, orphan_rows: DataFrame, layout: Layout) -> DataFrame:
    """The six-metric table ``(ord, metric, result)``.

    ``original``, ``before`` and ``after`` are one-row frames with a count ``n``. The losses
    are reduced once per missing group fragment (a number bounded by the layout) and folded
    into one row together with the three counts; that row is then unpivoted, so each input is
    computed once.
    """
    return verdict_from_losses(original, before, after, losses_per_fragment(orphan_rows, layout))


def verdict_from_losses(original: DataFrame, before: DataFrame, after: DataFrame, per_fragment: DataFrame) -> DataFrame:
    """:func:`verdict` from losses already counted per missing group fragment."""
    per_fragment = per_fragment.filter(F.col("missing_records") > 0)
    folded = per_fragment.agg(
        F.coalesce(F.sum("missing_records"), F.lit(0)).cast("bigint").alias("losses"),
        F.coalesce(
            F.expr(
                "listagg(concat(missing_fragment, ' = ', cast(missing_records as string), ' records'), '; ') "
                "WITHIN GROUP (ORDER BY missing_fragment)"
            ),
            F.lit("No missing records"),
        ).alias("location"),
    )
    one = folded.select(
        original.select("n").scalar().cast("string").alias("m1"),
        before.select("n").scalar().cast("string").alias("m2"),
        after.select("n").scalar().cast("string").alias("m3"),
        F.col("losses").cast("string").alias("m4"),
        F.col("location").alias("m5"),
        F.when(F.col("losses") == 0, "PASS").otherwise("FAIL").alias("m6"),
    )
    metrics = [
        "Original records",
        "Reconstructed records before failure",
        "Reconstructed records after failure",
        "Missing records",
        "Missing location",
        "Validation result",
    ]
    rows = F.array(*[
        F.struct(F.lit(i + 1).cast("int").alias("ord"), F.lit(m).alias("metric"), F.col(f"m{i + 1}").alias("result"))
        for i, m in enumerate(metrics)
    ])
    return one.select(F.explode(rows).alias("r")).select("r.ord", "r.metric", "r.result")


def count_check(source: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """One row ``(source_records, rebuilt_records, validation_result)`` from two one-row
    count frames ``n``; only counts are compared."""
    both = source.select(F.col("n").alias("source_records"), rebuilt.select("n").scalar().alias("rebuilt_records"))
    return both.withColumn(
        "validation_result",
        F.when(F.col("source_records") == F.col("rebuilt_records"), "PASS").otherwise("FAIL"),
    )
