"""A stand-in yearly panel built from order tables: order value per customer,
per region, and in total, in the same layout as the GDP panel.

Orders are first reduced to one row per customer and year (partial
aggregation before the shuffle), then joined to the small customer, nation
and region dimensions, and the three levels come from one grouping-sets
aggregate over that reduced table. Prices are taken to the cent and summed
as decimals, so totals are exact and independent of row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneldash import presets
from paneldash.operators.ranking import detail_order, top_overall
from paneldash.functions.formats import dollars_trillions

PANEL_COLS = ("entity_code", "entity_name", "region", "segment", "period", "value")


def _customer_years(orders: DataFrame, customer: DataFrame, nation: DataFrame,
                    region: DataFrame, start: int, end: int) -> DataFrame:
    """Order value per customer and year, with the customer's region."""
    per_customer = (orders
                    .where((F.col("o_orderdate") >= F.make_date(F.lit(start), F.lit(1), F.lit(1)))
                           & (F.col("o_orderdate") < F.make_date(F.lit(end + 1), F.lit(1), F.lit(1))))
                    .select(F.col("o_custkey").alias("c_custkey"),
                            F.year("o_orderdate").cast("int").alias("period"),
                            F.col("o_totalprice").cast("decimal(18,2)").alias("price"))
                    .groupBy("c_custkey", "period")
                    .agg(F.sum("price").alias("price")))
    dims = (customer.select("c_custkey", "c_name", "c_nationkey", "c_mktsegment")
            .join(nation.select(F.col("n_nationkey").alias("c_nationkey"), "n_regionkey"),
                  "c_nationkey")
            .join(region.select(F.col("r_regionkey").alias("n_regionkey"), "r_name"),
                  "n_regionkey"))
    return per_customer.join(dims, "c_custkey")


def _segment() -> F.Column:
    no_segment = F.col("c_custkey") % presets.ORDER_PANEL_NO_SEGMENT_MOD == 0
    return F.when(~no_segment, F.col("c_mktsegment"))


def customer_rows(orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame,
                  start: int = presets.ORDER_PANEL_START,
                  end: int = presets.ORDER_PANEL_END) -> DataFrame:
    """The panel's customer rows that have a segment, without building the other levels."""
    keys = ["period", "n_regionkey", "r_name", "c_custkey", "c_name", "c_mktsegment"]
    rows = (_customer_years(orders, customer, nation, region, start, end)
            .groupBy(*keys).agg(F.sum("price").alias("price")))
    rows = rows.select(
        F.concat(F.lit("C"), F.col("c_custkey").cast("string")).alias("entity_code"),
        F.col("c_name").alias("entity_name"), F.col("r_name").alias("region"),
        _segment().alias("segment"), "period", F.col("price").cast("double").alias("value"))
    return rows.where(F.col("segment").isNotNull() & (F.col("value") > 0))


def build_order_panel(orders: DataFrame, customer: DataFrame, nation: DataFrame,
                      region: DataFrame, start: int = presets.ORDER_PANEL_START,
                      end: int = presets.ORDER_PANEL_END) -> DataFrame:
    """Yearly order value per customer, per region and in total."""
    rows = _customer_years(orders, customer, nation, region, start, end)
    levels = (rows.groupingSets(
        [["period", "n_regionkey", "r_name", "c_custkey", "c_name", "c_mktsegment"],
         ["period", "n_regionkey", "r_name"],
         ["period"]],
        "period", "n_regionkey", "r_name", "c_custkey", "c_name", "c_mktsegment")
        .agg(F.sum("price").alias("price"),
             F.grouping_id().alias("_level")))
    suffix = F.element_at(F.array(*[F.lit(s) for s in presets.ORDER_PANEL_SUFFIXES]),
                          (F.col("n_regionkey") % 3 + 1).cast("int"))
    is_customer = F.col("c_custkey").isNotNull() & (F.col("_level") == 0)
    is_region = F.col("c_custkey").isNull() & F.col("n_regionkey").isNotNull()
    out = levels.select(
        F.when(is_customer, F.concat(F.lit("C"), F.col("c_custkey").cast("string")))
         .when(is_region, F.concat(F.lit("R"), F.col("n_regionkey").cast("string")))
         .otherwise(F.lit("WLD")).alias("entity_code"),
        F.when(is_customer, F.col("c_name"))
         .when(is_region, F.concat(F.col("r_name"), suffix))
         .otherwise(F.lit("World")).alias("entity_name"),
        F.when(is_customer, F.col("r_name")).alias("region"),
        F.when(is_customer, _segment()).alias("segment"),
        F.col("period"),
        F.col("price").cast("double").alias("value"))
    return out.where(F.col("value") > 0)


def order_top_entities(customers: DataFrame, n: int = presets.TOP_N) -> DataFrame:
    """The ``n`` largest of the given customer rows, labelled in trillions."""
    top = top_overall(customers, detail_order(), n)
    return top.select("period", F.col("position").cast("int").alias("position"),
                      "entity_name", "entity_code", "value",
                      dollars_trillions(F.col("value")).alias("label"))


def order_segment_totals(customers: DataFrame) -> DataFrame:
    """Yearly order value per market segment, summed exactly."""
    return customers.groupBy("period", "segment").agg(
        F.sum(F.col("value").cast("decimal(38,2)")).cast("double").alias("value"),
        F.count(F.lit(1)).alias("entities"))
