"""Layouts that follow the data: tables that belong together, and cells over vehicle and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import fragments as fr
from tessera.operators.keys import smallest_keys
from tessera.operators.ordering import running_totals
from tessera.plans.common import RAW_COLUMNS, load_layout, load_logs, warehouse
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

UNPLACED = "UNPLACED"


# ----- fragment_orders_with_customers -------------------------------------------------------
def fragment_orders_with_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write customers by region, with their orders and line items in the same fragment, and check that
    joining each fragment on its own gives as many rows as it should.

    Rows whose customer or region is unknown are kept in a fragment of their own.
    """
    wh = warehouse(spark, "fragment_orders_with_customers", out_dir)
    table = lambda name: read_table(spark, data_dir, name)
    regions = table("region").groupBy(F.col("r_regionkey").alias("n_regionkey")).agg(F.min("r_name").alias("fragment"))
    nations = table("nation").join(regions, "n_regionkey").groupBy(F.col("n_nationkey").alias("c_nationkey")).agg(F.min("fragment").alias("fragment"))

    def follow(name: str, key: str, leader: DataFrame) -> DataFrame:
        rows = table(name)
        placed = rows.join(leader, key, "left").select(F.coalesce("fragment", F.lit(UNPLACED)).alias("fragment"), *rows.columns)
        return wh.replace(name, placed, ["fragment"])

    customers = follow("customer", "c_nationkey", nations)
    orders = follow("orders", "o_custkey", customers.select(F.col("c_custkey").alias("o_custkey"), "fragment"))
    items = follow("lineitem", "l_orderkey", orders.select(F.col("o_orderkey").alias("l_orderkey"), "fragment"))

    own = orders.join(customers.select("fragment", F.col("c_custkey").alias("o_custkey")), ["fragment", "o_custkey"])
    joined = items.join(own.select("fragment", F.col("o_orderkey").alias("l_orderkey")), ["fragment", "l_orderkey"])
    names = table("region").select(F.col("r_name").alias("fragment")).where("fragment IS NOT NULL")
    out = names.unionByName(spark.createDataFrame([(UNPLACED,)], "fragment string")).distinct()
    counts = {"customer_rows": customers, "order_rows": orders, "lineitem_rows": items, "joined_rows": joined}
    for name, rows in counts.items():
        out = out.join(rows.groupBy("fragment").agg(F.count("*").alias(name)), "fragment", "left")
    return out.fillna(0, list(counts))


FRAGMENT_ORDERS_WITH_CUSTOMERS_SQL = """
WITH c AS (
  SELECT c_custkey, coalesce(r_name, 'UNPLACED') AS fragment
  FROM customer LEFT JOIN (SELECT DISTINCT * FROM nation) n ON c_nationkey = n_nationkey
  LEFT JOIN (SELECT DISTINCT * FROM region) r ON n_regionkey = r_regionkey
),
o AS (SELECT o_orderkey, c_custkey, coalesce(fragment, 'UNPLACED') AS fragment FROM orders LEFT JOIN c ON o_custkey = c_custkey),
l AS (SELECT o_orderkey, c_custkey, coalesce(fragment, 'UNPLACED') AS fragment FROM lineitem LEFT JOIN o ON l_orderkey = o_orderkey)
SELECT fragment, (SELECT count(*) FROM c WHERE c.fragment = f.fragment) AS customer_rows,
       (SELECT count(*) FROM o WHERE o.fragment = f.fragment) AS order_rows,
       (SELECT count(*) FROM l WHERE l.fragment = f.fragment) AS lineitem_rows,
       (SELECT count(c_custkey) FROM l WHERE l.fragment = f.fragment) AS joined_rows
FROM (SELECT DISTINCT r_name AS fragment FROM region WHERE r_name IS NOT NULL UNION SELECT 'UNPLACED') f
"""


# ----- layout_by_vehicle_and_time -----------------------------------------------------------
#: A cell may hold up to this fraction of all covered rows.
CELL_SHARE = 64


def _borders(rows: DataFrame, most: float) -> list:
    """For each cell of over ``most`` rows that can be split, its ``cell`` and the greatest ``vin`` or ``ts``
    of the first half (the other one is null)."""
    vins = rows.groupBy("cell", "vin").agg(F.count("*").alias("c"))
    large = vins.groupBy("cell").agg(F.sum("c").alias("n"), (2 * F.max("c") > F.sum("c")).alias("by_time")).where(F.col("n") > most)
    large = F.broadcast(large.checkpoint())  # fewer than CELL_SHARE
    value = F.struct("cell", F.when(~F.col("by_time"), F.col("vin")).alias("vin"), F.when(F.col("by_time"), F.col("ts")).alias("ts"))
    counts = rows.join(large, "cell").groupBy(value.alias("v"), "n").agg(F.count("*").alias("c"))
    placed = running_totals(counts, "v", ["c"]).withColumn("cell", F.col("v.cell"))
    ends = placed.groupBy("cell").agg(F.min("c_before").alias("start"), F.max("v").alias("last"))
    halves = placed.join(F.broadcast(ends), "cell")
    half = 2 * (F.col("c_before") - F.col("start") + F.col("c")) >= F.col("n")
    inner = F.col("v") < F.col("last")
    border = F.coalesce(F.min(F.when(half & inner, F.col("v"))), F.max(F.when(inner, F.col("v"))))
    return halves.groupBy("cell").agg(border.alias("v")).where("v IS NOT NULL").select("v.*").collect()


def layout_by_vehicle_and_time(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the declared ranges into cells of nearly equal size, by vehicle, or by time where one vehicle
    has most of the rows; write the covered readings by cell and list the cells.

    A few rounds halve all cells that are too large at once. Borders come from running totals over
    counts, so no task gets a cell's rows; the few borders then place every row by an expression.
    """
    checkpoint_root(spark)
    wh, layout = warehouse(spark, "layout_by_vehicle_and_time", out_dir), load_layout(spark, data_dir)
    covered = fr.assign_ranges(load_logs(spark, data_dir).where("ts IS NOT NULL"), layout)
    most, borders = covered.count() / CELL_SHARE, {}

    def cell(name: str) -> Column:
        if name not in borders:
            return F.lit(name)
        b = borders[name]
        below = F.col("vin") <= b.vin if b.vin is not None else F.col("ts") <= F.lit(b.ts)
        return F.when(below, cell(f"{name}a")).otherwise(cell(f"{name}b"))

    while True:
        place = F.lit(None)
        for name in layout.range_names:
            place = F.when(F.col("fragment") == name, cell(name)).otherwise(place)
        rows = covered.withColumn("cell", place)
        if not (found := _borders(rows.select("cell", "vin", "ts"), most)):
            break
        borders |= {b.cell: b for b in found}
    stored = wh.replace("readings_by_cell", rows.select("cell", *RAW_COLUMNS), ["cell"])
    ends = [f(c).alias(f"{c}_{name}") for c in ("vin", "ts") for name, f in (("from", F.min), ("to", F.max))]
    return stored.groupBy("cell").agg(*ends, F.count("*").alias("record_count"))


# ----- find_layout_keys ---------------------------------------------------------------------
def find_layout_keys(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The smallest column sets that identify line items, but for one in a thousand: what the table can be
    fragmented by, since its order number alone repeats. Repeated line items count once."""
    items = read_table(spark, data_dir, "lineitem").distinct()
    return smallest_keys(warehouse(spark, "find_layout_keys", out_dir).replace("distinct_items", items))


FIND_LAYOUT_KEYS_SQL = """
WITH t AS (SELECT DISTINCT * FROM lineitem),
g AS (
  SELECT concat_ws(',',
           CASE WHEN grouping(l_discount) = 0 THEN 'l_discount' END, CASE WHEN grouping(l_extendedprice) = 0 THEN 'l_extendedprice' END,
           CASE WHEN grouping(l_linenumber) = 0 THEN 'l_linenumber' END, CASE WHEN grouping(l_linestatus) = 0 THEN 'l_linestatus' END,
           CASE WHEN grouping(l_orderkey) = 0 THEN 'l_orderkey' END, CASE WHEN grouping(l_partkey) = 0 THEN 'l_partkey' END,
           CASE WHEN grouping(l_quantity) = 0 THEN 'l_quantity' END, CASE WHEN grouping(l_returnflag) = 0 THEN 'l_returnflag' END,
           CASE WHEN grouping(l_shipdate) = 0 THEN 'l_shipdate' END, CASE WHEN grouping(l_suppkey) = 0 THEN 'l_suppkey' END,
           CASE WHEN grouping(l_tax) = 0 THEN 'l_tax' END) AS names
  FROM t
  GROUP BY CUBE (l_discount, l_extendedprice, l_linenumber, l_linestatus, l_orderkey, l_partkey, l_quantity, l_returnflag,
                 l_shipdate, l_suppkey, l_tax)
),
k AS (
  SELECT string_split(names, ',') AS cols, (SELECT count(*) FROM t) - count(*) AS surplus
  FROM g WHERE names <> '' GROUP BY names HAVING surplus * 1000 <= (SELECT count(*) FROM t)
)
SELECT array_to_string(cols, ',') AS key_columns, len(cols)::INT AS column_count, surplus AS surplus_rows
FROM k WHERE NOT EXISTS (SELECT 1 FROM k s WHERE len(s.cols) < len(k.cols) AND list_has_all(k.cols, s.cols))
"""
