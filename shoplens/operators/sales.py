"""Sales reports: order totals, best sellers, category and monthly sales.

An order has no stored total; its total is always the sum of
``quantity * price_per_unit`` over its own lines, at sale-time prices. Lines are
aggregated per order (or per product) *before* any join, so the large line
table is reduced by partial aggregation on the map side and never fans out
against payments or deliveries.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import MONEY_SUM, amount, full_name, money_sum, month_key, or_zero
from shoplens.sources.tables import Tables

COMPLETED = "Completed"
DEFAULT_DAYS = 30


def line_totals(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    """Per order id present in the lines: total, line count and units; with
    ``orders``, only for those, so that no other order's lines are summed."""
    shared = t.derived("line_totals")
    if shared is not None:
        return shared
    lines = t.order_lines
    if orders is not None:
        lines = lines.join(orders.select("order_id"), "order_id", "left_semi")
    return (
        lines
        .groupBy("order_id")
        .agg(
            F.sum(amount("quantity", "price_per_unit")).cast(MONEY_SUM).alias("total"),
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").cast("bigint").alias("units"),
        )
    )


def with_totals(orders: DataFrame, t: Tables, selected: bool = False) -> DataFrame:
    """Left-join order-level totals onto ``orders``; 0 for orders without lines.

    ``selected`` says that ``orders`` are a small part of all orders: their
    lines are then picked out before the sum.
    """
    return (
        orders.join(line_totals(t, orders if selected else None), "order_id", "left")
        .withColumn("total", or_zero("total", MONEY_SUM))
        .withColumn("line_count", or_zero("line_count"))
        .withColumn("units", or_zero("units"))
    )


def order_totals(t: Tables) -> DataFrame:
    """Every order with its total, line count and units; zeros without lines."""
    return with_totals(t.sales_orders.select("order_id"), t).select("order_id", "total", "line_count", "units")


def completed_product_sales(t: Tables, orders_filter: Column | None = None) -> DataFrame:
    """Units and revenue per existing product over lines of Completed orders.

    Lines are first reduced to one row per (product) by a partial aggregate,
    then joined to the small product table, so a best seller holding a large
    share of all lines costs no more than any other product.
    """
    orders = t.sales_orders.filter(F.col("status") == COMPLETED)
    if orders_filter is not None:
        orders = orders.filter(orders_filter)
    per_product = (
        t.order_lines.join(orders.select("order_id"), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum(amount("quantity", "price_per_unit")).alias("revenue"),
        )
    )
    return per_product.join(
        t.products.select("product_id", "product_name", "category_name"), "product_id", "inner"
    )


def top_products(t: Tables, k: int = 5) -> DataFrame:
    """The k products with most units sold in Completed orders, with revenue.

    Ranked by units descending, ties by smaller product id; grouped by id, never
    by name, since product names repeat.
    """
    top = (
        completed_product_sales(t)
        .orderBy(F.col("units").desc(), F.col("product_id").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("units").desc(), F.col("product_id").asc()))
    return top.select(
        rank.alias("rank"), "product_id", "product_name", "units",
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
    )


def sales_by_category(t: Tables) -> DataFrame:
    """Completed revenue and units by each product's current category as stored.

    NULL and '' are separate groups; spellings differing in case or spaces too.
    """
    return (
        completed_product_sales(t)
        .groupBy("category_name")
        .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("units").cast("bigint").alias("units"))
    )


def monthly_sales(t: Tables, months: int = 6) -> DataFrame:
    """Completed order count and sales for the latest months having a completed order.

    Months without a completed order are skipped, not zero-filled; orders without
    lines still count with a total of 0.
    """
    completed = t.sales_orders.filter(F.col("status") == COMPLETED).select(
        "order_id", month_key("order_date").alias("month"))
    per_month = (
        with_totals(completed, t)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("orders"), money_sum("total").alias("sales"))
    )
    return per_month.orderBy(F.col("month").desc()).limit(int(months))


def business_summary(t: Tables) -> DataFrame:
    """One row: Completed revenue and units, the top category by revenue and the
    top product by units.

    Computed as one global aggregate over per-category rows, each of which
    carries its own best-selling product, so no one-row frames need joining.
    Ties: category ascending with NULL last; smaller product id.
    """
    sales = completed_product_sales(t)
    best_in_category = F.min_by(
        F.struct("product_id", "units"), F.struct((-F.col("units")).alias("u"), F.col("product_id")))
    per_category = sales.groupBy("category_name").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
        best_in_category.alias("best"),
    )
    category_order = F.struct(
        (-F.col("revenue")).alias("r"), F.col("category_name").isNull().alias("n"), F.col("category_name"))
    product_order = F.struct((-F.col("best.units")).alias("u"), F.col("best.product_id"))
    summary = per_category.agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
        F.min_by("category_name", category_order).alias("top_category"),
        F.min_by(F.col("best.product_id"), product_order).alias("top_product_id"),
    )
    return summary.select(
        or_zero("revenue", MONEY_SUM).alias("revenue"),
        or_zero("units").alias("units"),
        F.when(F.col("groups") == 0, F.lit("N/A")).otherwise(F.col("top_category")).alias("top_category"),
        F.col("top_product_id").cast("bigint").alias("top_product_id"),
    )


def parse_iso_date(text: str | None) -> dt.date | None:
    """A report argument as a real YYYY-MM-DD date, else None."""
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(text)):
        return None
    try:
        return dt.date.fromisoformat(str(text))
    except ValueError:
        return None


def products_sold_between(t: Tables, start: str | None, end: str | None) -> DataFrame:
    """Completed units and revenue per product for orders dated in [start, end].

    Empty when either bound is missing, malformed or the range is reversed.
    """
    lo, hi = parse_iso_date(start), parse_iso_date(end)
    valid = lo is not None and hi is not None and lo <= hi
    window = F.col("order_date").between(F.lit(lo), F.lit(hi)) if valid else F.lit(False)
    sales = completed_product_sales(t, window)
    return sales.select(
        "product_id", "product_name", "units", F.col("revenue").cast(MONEY_SUM).alias("revenue"))


def normalise_days(days: object) -> int:
    """Window length argument: anything but a positive integer means 30."""
    try:
        text = str(days).strip()
        value = int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None
    except (TypeError, ValueError):
        value = None
    return value if value is not None and value > 0 else DEFAULT_DAYS


def recent_orders(t: Tables, as_of: dt.date, days: object = DEFAULT_DAYS) -> DataFrame:
    """Orders of any status dated ``as_of - days`` or later (no upper bound),
    with total and customer; orders without a matching customer are left out."""
    n = normalise_days(days)
    orders = t.sales_orders.filter(F.col("order_date") >= F.date_sub(F.lit(as_of), n))
    named = orders.join(
        t.customers.select("customer_id", full_name("first_name", "last_name").alias("customer_name")),
        "customer_id", "inner")
    return with_totals(named, t, selected=True).select(
        "order_id", "order_date", "status", "total", "customer_id", "customer_name")


def latest_orders(t: Tables, k: int = 5) -> DataFrame:
    """The k newest orders with a matching customer, with name and total.

    The top k are chosen first; only their lines are then summed (k is a
    parameter, so the k-row key set is safe to broadcast).
    """
    order = [F.col("order_date").desc(), F.col("order_id").desc()]
    top = (
        t.sales_orders.join(
            t.customers.select("customer_id", full_name("first_name", "last_name").alias("customer_name")),
            "customer_id", "inner")
        .orderBy(*order).limit(int(k))
    )
    keys = F.broadcast(top.select("order_id"))
    totals = (
        t.order_lines.join(keys, "order_id", "left_semi")
        .groupBy("order_id").agg(F.sum(amount("quantity", "price_per_unit")).alias("total"))
    )
    ranked = top.join(totals, "order_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        "rank", "order_id", "order_date", "status", "customer_name", or_zero("total", MONEY_SUM).alias("total"))


def store_kpis(t: Tables) -> DataFrame:
    """One row of staff dashboard counts: products, low stock, pending and all orders.

    Both tables feed one global aggregate through a union, so no one-row
    frames are joined.
    """
    products = t.products.select(
        F.lit(1).alias("is_product"), F.col("stock_quantity").alias("stock"),
        F.lit(None).cast("string").alias("status"))
    orders = t.sales_orders.select(
        F.lit(0).alias("is_product"), F.lit(None).cast("int").alias("stock"), F.col("status"))
    both = products.unionByName(orders)
    return both.agg(
        F.count_if(F.col("is_product") == 1).cast("bigint").alias("product_count"),
        F.count_if((F.col("is_product") == 1) & (F.col("stock") < 10)).cast("bigint").alias("low_stock_products"),
        F.count_if((F.col("is_product") == 0) & (F.col("status") == "Pending")).cast("bigint").alias("pending_orders"),
        F.count_if(F.col("is_product") == 0).cast("bigint").alias("total_orders"),
    )
