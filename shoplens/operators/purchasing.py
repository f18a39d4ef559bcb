"""Suppliers and restocking: supplier lists and statistics, purchase lists and details."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import MONEY_SUM, amount, availability, full_name, matches, or_zero
from shoplens.operators.sales import normalise_days
from shoplens.sources.tables import Tables


def _product_counts(t: Tables) -> DataFrame:
    return t.products.filter(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("product_count"))


def supplier_search(t: Tables, search: str = "") -> DataFrame:
    """Suppliers whose name, contact, email or phone contain ``search``, with product counts."""
    found = t.suppliers.filter(matches(search, "supplier_name", "contact_person", "email", "phone_number"))
    return found.join(_product_counts(t), "supplier_id", "left").select(
        "supplier_id", "supplier_name", "contact_person", "phone_number", "email",
        or_zero("product_count").alias("product_count"))


def supplier_stats(t: Tables) -> DataFrame:
    """Per supplier: products supplied, purchases made and the last purchase date."""
    purchases = t.purchases.filter(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("purchase_count"), F.max("purchase_date").alias("last_purchase_date"))
    return (
        t.suppliers.select("supplier_id")
        .join(_product_counts(t), "supplier_id", "left")
        .join(purchases, "supplier_id", "left")
        .select("supplier_id", or_zero("product_count").alias("product_count"),
                or_zero("purchase_count").alias("purchase_count"), "last_purchase_date")
    )


def last_purchase_dates(t: Tables) -> DataFrame:
    """Per product: the latest date of any purchase having a line for it."""
    return (
        t.purchase_lines.select("purchase_id", "product_id")
        .join(t.purchases.select("purchase_id", "purchase_date"), "purchase_id", "inner")
        .groupBy("product_id").agg(F.max("purchase_date").alias("last_purchase_date"))
    )


def supplier_products(t: Tables) -> DataFrame:
    """Each supplier's products with availability and last purchase date from any supplier."""
    return (
        t.products.join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id", "inner")
        .join(last_purchase_dates(t), "product_id", "left")
        .select("supplier_id", "supplier_name", "product_id", "product_name", "selling_price",
                "stock_quantity", availability("stock_quantity").alias("availability"), "last_purchase_date")
    )


def recent_suppliers(t: Tables, as_of: dt.date, days: object = 30) -> DataFrame:
    """Suppliers bought from since ``as_of - days`` (no upper bound): count and last date."""
    n = normalise_days(days)
    counted = t.purchases.filter(F.col("purchase_date") >= F.date_sub(F.lit(as_of), n)).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("purchase_count"), F.max("purchase_date").alias("last_purchase_date"))
    return t.suppliers.select("supplier_id", "supplier_name").join(counted, "supplier_id", "inner").select(
        "supplier_id", "supplier_name", "purchase_count", "last_purchase_date")


def _receivers(t: Tables) -> DataFrame:
    return t.employees.select(
        F.col("employee_id").alias("received_by"), full_name("first_name", "last_name").alias("receiver_name"))


def purchase_search(t: Tables, state: str = "", search: str = "") -> DataFrame:
    """Purchases with supplier, receiver and line count, by state and search term.

    ``state`` is 'pending' (not received), 'received' or empty for all; the
    term matches the purchase id as text or the supplier name.
    """
    lines = t.purchase_lines.groupBy("purchase_id").agg(F.count(F.lit(1)).alias("line_count"))
    p = t.purchases
    if state == "pending":
        p = p.filter(F.col("received_by").isNull())
    elif state == "received":
        p = p.filter(F.col("received_by").isNotNull())
    joined = p.join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left")
    found = joined.filter(matches(search, "purchase_id", "supplier_name"))
    return (
        found.join(_receivers(t), "received_by", "left")
        .join(lines, "purchase_id", "left")
        .select("purchase_id", "purchase_date", "total_cost", "supplier_id", "supplier_name", "received_by",
                "receiver_name", or_zero("line_count").alias("line_count"),
                F.col("received_by").isNull().alias("is_pending"))
    )


def purchase_details(t: Tables) -> DataFrame:
    """One nested record per purchase: header, sorted lines with amounts, lines total,
    and whether it can still be received."""
    line = F.struct(
        "purchase_line_id", "product_id", "product_name", "quantity_purchased", "cost_per_unit",
        amount("quantity_purchased", "cost_per_unit").alias("amount"))
    sort_key = F.struct(F.col("product_name").isNull().alias("n"), F.col("product_name").alias("name"),
                        F.col("purchase_line_id").alias("id"))
    lines = (
        t.purchase_lines.join(t.products.select("product_id", "product_name"), "product_id", "left")
        .groupBy("purchase_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(sort_key.alias("k"), line.alias("v")))).alias("items"),
            F.sum(amount("quantity_purchased", "cost_per_unit")).alias("lines_total"),
        )
    )
    empty = F.array().cast("array<struct<purchase_line_id:bigint,product_id:bigint,product_name:string,"
                           "quantity_purchased:int,cost_per_unit:decimal(10,2),amount:decimal(21,2)>>")
    return (
        t.purchases
        .join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left")
        .join(_receivers(t), "received_by", "left")
        .join(lines, "purchase_id", "left")
        .select(
            "purchase_id", "purchase_date", "supplier_name", "receiver_name", "total_cost",
            or_zero("lines_total", MONEY_SUM).alias("lines_total"),
            F.col("received_by").isNull().alias("can_receive"),
            F.coalesce(F.transform("items", lambda x: x["v"]), empty).alias("lines"),
        )
    )


def reconcile_purchases(t: Tables) -> DataFrame:
    """Each purchase's stored total against the sum of its lines."""
    lines = t.purchase_lines.groupBy("purchase_id").agg(
        F.sum(amount("quantity_purchased", "cost_per_unit")).alias("lines_total"))
    joined = t.purchases.select("purchase_id", "total_cost").join(lines, "purchase_id", "left")
    stored = F.col("total_cost").cast(MONEY_SUM)
    lines_total = or_zero("lines_total", MONEY_SUM)
    return joined.select(
        "purchase_id", stored.alias("stored_total"), lines_total.alias("lines_total"),
        (stored - lines_total).cast(MONEY_SUM).alias("difference"), (stored == lines_total).alias("matches"))
