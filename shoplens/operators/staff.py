"""Staff views: who handles which order, performance and statistics, search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import (
    COURIER_POSITION, MONEY_SUM, SALES_POSITIONS, full_name, matches, or_zero,
)
from shoplens.operators.sales import COMPLETED, with_totals
from shoplens.sources.tables import Tables

ACTIVE_DELIVERY = ("Ready to Deliver", "Scheduled for Delivery")


def _is_courier() -> F.Column:
    return F.col("position").eqNullSafe(COURIER_POSITION)


def employee_assignments(t: Tables) -> DataFrame:
    """(employee, order) pairs: couriers through deliveries, everyone else,
    NULL position included, through the orders they own."""
    couriers = t.employees.filter(_is_courier()).select("employee_id")
    others = t.employees.filter(~_is_courier()).select("employee_id")
    via_delivery = t.deliveries.select("employee_id", "order_id").join(couriers, "employee_id", "left_semi") \
        .withColumn("via", F.lit("delivery"))
    via_order = t.sales_orders.select("employee_id", "order_id").join(others, "employee_id", "left_semi") \
        .withColumn("via", F.lit("order"))
    return via_delivery.unionByName(via_order)


def employee_performance(t: Tables) -> DataFrame:
    """Per employee: orders owned and their sales (any status), Completed deliveries
    and their value, purchases received and their stored cost."""
    orders = with_totals(t.sales_orders.select("order_id", "employee_id", "status"), t)
    owned = orders.filter(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total").alias("total_sales"))
    delivered = (
        t.deliveries.filter(F.col("employee_id").isNotNull()).select("order_id", "employee_id")
        .join(orders.filter(F.col("status") == COMPLETED).select("order_id", "total"), "order_id", "inner")
        .groupBy("employee_id").agg(F.count(F.lit(1)).alias("delivered_orders"),
                                    F.sum("total").alias("delivered_value"))
    )
    received = t.purchases.filter(F.col("received_by").isNotNull()).groupBy(
        F.col("received_by").alias("employee_id")).agg(
        F.count(F.lit(1)).alias("received_purchases"), F.sum("total_cost").alias("received_cost"))
    return (
        t.employees.select("employee_id", "first_name", "last_name")
        .join(owned, "employee_id", "left").join(delivered, "employee_id", "left").join(received, "employee_id", "left")
        .select(
            "employee_id", "first_name", "last_name",
            or_zero("order_count").alias("order_count"), or_zero("total_sales", MONEY_SUM).alias("total_sales"),
            or_zero("delivered_orders").alias("delivered_orders"),
            or_zero("delivered_value", MONEY_SUM).alias("delivered_value"),
            or_zero("received_purchases").alias("received_purchases"),
            or_zero("received_cost", MONEY_SUM).alias("received_cost"),
            (or_zero("order_count") + or_zero("delivered_orders")).alias("activity"),
        )
    )


def handled_orders(t: Tables) -> DataFrame:
    """Assignments joined to existing orders, with status, date, customer and total."""
    return with_totals(
        employee_assignments(t).join(
            t.sales_orders.select("order_id", "order_date", "status", "customer_id"), "order_id", "inner"), t)


def employee_stats(t: Tables) -> DataFrame:
    """Per employee: orders handled and their sales, pending and completed counts,
    purchases received and their cost. Couriers' pending means ready or scheduled."""
    pending = F.when(F.col("via") == "delivery", F.col("status").isin(*ACTIVE_DELIVERY)) \
        .otherwise(F.col("status") == "Pending")
    handled = handled_orders(t).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("orders_handled"), F.sum("total").alias("sales"),
        F.count_if(pending).alias("pending"), F.count_if(F.col("status") == COMPLETED).alias("completed"))
    received = t.purchases.filter(F.col("received_by").isNotNull()).groupBy(
        F.col("received_by").alias("employee_id")).agg(
        F.count(F.lit(1)).alias("purchases_received"), F.sum("total_cost").alias("received_cost"))
    return (
        t.employees.select("employee_id", "position")
        .join(handled, "employee_id", "left").join(received, "employee_id", "left")
        .select("employee_id", "position", or_zero("orders_handled").alias("orders_handled"),
                or_zero("sales", MONEY_SUM).alias("sales"), or_zero("pending").alias("pending"),
                or_zero("completed").alias("completed"), or_zero("purchases_received").alias("purchases_received"),
                or_zero("received_cost", MONEY_SUM).alias("received_cost"))
    )


def employee_search(t: Tables, search: str = "") -> DataFrame:
    """Staff whose names, email, position or phone contain ``search``."""
    return t.employees.filter(
        matches(search, "first_name", "last_name", "email", "position", "phone_number")
    ).select("employee_id", "first_name", "last_name", "position", "phone_number", "email")


def employee_order_counts(t: Tables, search: str = "") -> DataFrame:
    """``employee_search`` with deliveries counted for couriers and orders for others."""
    counts = employee_assignments(t).groupBy("employee_id").agg(F.count(F.lit(1)).alias("order_count"))
    return employee_search(t, search).join(counts, "employee_id", "left").select(
        "employee_id", "first_name", "last_name", "position", or_zero("order_count").alias("order_count"))


def employee_recent_orders(t: Tables, n: int = 10) -> DataFrame:
    """Each employee's n most recent handled orders, with total and customer name."""
    w = Window.partitionBy("employee_id").orderBy(F.col("order_date").desc(), F.col("order_id").desc())
    ranked = (
        employee_assignments(t)
        .join(t.sales_orders.select("order_id", "order_date", "status", "customer_id"), "order_id", "inner")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= int(n))
    )
    return (
        with_totals(ranked, t)
        .join(t.customers.select("customer_id", full_name("first_name", "last_name").alias("customer_name")),
              "customer_id", "left")
        .select("employee_id", "rank", "order_id", "order_date", "status", "total", "customer_name")
    )


def sales_staff(t: Tables) -> DataFrame:
    """Employees who may own an order: exactly 'Sales Associate' or 'Manager'."""
    return t.employees.filter(F.col("position").isin(*SALES_POSITIONS)).select(
        "employee_id", "first_name", "last_name", "position")


def name_directory(t: Tables) -> DataFrame:
    """Id and display name of every supplier, customer and employee."""
    suppliers = t.suppliers.select(F.lit("supplier").alias("kind"), F.col("supplier_id").alias("id"),
                                   F.col("supplier_name").alias("name"))
    customers = t.customers.select(F.lit("customer").alias("kind"), F.col("customer_id").alias("id"),
                                   full_name("first_name", "last_name").alias("name"))
    employees = t.employees.select(F.lit("employee").alias("kind"), F.col("employee_id").alias("id"),
                                   full_name("first_name", "last_name").alias("name"))
    return suppliers.unionByName(customers).unionByName(employees)
