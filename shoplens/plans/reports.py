"""Reporting jobs: the wide order fact table and the manager's report set."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import MONEY_SUM, month_key, or_zero, strip
from shoplens.operators import customers, purchasing, sales, staff
from shoplens.sources.io import write_table_set
from shoplens.sources.tables import Tables

ORDER_FACTS_COLUMNS = [
    "order_id", "order_date", "order_month", "status", "customer_id", "customer_name", "employee_id", "line_count",
    "units", "total", "paid", "payment_count", "courier_id", "scheduled_date", "delivery_date",
]


def order_facts(t: Tables) -> DataFrame:
    """One wide row per order: customer, seller, lines, money paid and delivery.

    Lines and payments are each reduced to one row per order before joining,
    so neither multiplies the other.
    """
    paid = t.payments.groupBy("order_id").agg(
        F.sum("amount_paid").alias("paid"), F.count(F.lit(1)).alias("payment_count"))
    names = t.customers.select(
        "customer_id", F.concat(strip("first_name"), F.lit(" "), strip("last_name")).alias("customer_name"))
    deliveries = t.deliveries.select("order_id", F.col("employee_id").alias("courier_id"), "scheduled_date",
                                     "delivery_date")
    facts = (
        sales.with_totals(t.sales_orders, t)
        .join(names, "customer_id", "left")
        .join(paid, "order_id", "left")
        .join(deliveries, "order_id", "left")
        .withColumn("order_month", month_key("order_date"))
        .withColumn("paid", or_zero("paid", MONEY_SUM))
        .withColumn("payment_count", or_zero("payment_count"))
    )
    return facts.select(*ORDER_FACTS_COLUMNS)


def write_order_facts(t: Tables, folder: str) -> DataFrame:
    """Write ``order_facts`` partitioned by ``order_month``; return it read back."""
    spark = t.spark
    facts = order_facts(t)
    facts.write.partitionBy("order_month").parquet(folder)
    return spark.read.schema(facts.schema).parquet(folder).select(*ORDER_FACTS_COLUMNS)


def manager_report_set(t: Tables, as_of: dt.date, days: int = 30, min_spent: object = 2000,
                       sold_from: str | None = None, sold_to: str | None = None) -> dict[str, DataFrame]:
    """The manager's reports page as DataFrames, all built on one shared order-total
    aggregate, which is checkpointed once so every report reuses it."""
    totals = sales.line_totals(t).checkpoint(eager=True)
    shared = t.with_derived(line_totals=totals)
    reports = {
        "top_products": sales.top_products(shared, 5),
        "sales_by_category": sales.sales_by_category(shared),
        "monthly_sales": sales.monthly_sales(shared, 6),
        "employee_performance": staff.employee_performance(shared),
        "recent_orders": sales.recent_orders(shared, as_of, days),
        "recent_suppliers": purchasing.recent_suppliers(shared, as_of, days),
        "customer_order_counts": customers.customer_order_counts(shared),
        "customers_over_amount": customers.customers_over_amount(shared, min_spent),
        "business_summary": sales.business_summary(shared),
    }
    if sold_from and sold_to:
        reports["products_sold_between"] = sales.products_sold_between(shared, sold_from, sold_to)
    return reports


def write_manager_reports(t: Tables, as_of: dt.date, folder: str, **options) -> DataFrame:
    """Write every report of the set to ``folder`` as one table set; return its manifest."""
    return write_table_set(manager_report_set(t, as_of, **options), folder)
