"""Delivery views: the shared queue, couriers' work lists and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import COURIER_POSITION, full_name, or_zero
from shoplens.operators.sales import COMPLETED, with_totals
from shoplens.sources.tables import Tables

READY = "Ready to Deliver"
SCHEDULED = "Scheduled for Delivery"


def delivery_queue(t: Tables) -> DataFrame:
    """Orders ready to deliver, assigned or not, with total, customer and delivery."""
    ready = t.sales_orders.filter(F.col("status") == READY).select("order_id", "order_date", "customer_id")
    customers = t.customers.select("customer_id", full_name("first_name", "last_name").alias("customer_name"),
                                   "phone_number")
    deliveries = t.deliveries.select("order_id", "delivery_address", F.col("employee_id").alias("courier_id"),
                                     "scheduled_date")
    return (
        with_totals(ready, t, selected=True).join(customers, "customer_id", "left").join(deliveries, "order_id", "left")
        .select("order_id", "order_date", "total", "customer_id", "customer_name", "phone_number",
                "delivery_address", "courier_id", "scheduled_date",
                F.col("courier_id").isNotNull().alias("is_assigned"))
    )


def courier_worklist(t: Tables) -> DataFrame:
    """Each courier's open deliveries: orders ready or scheduled, with total and customer."""
    open_orders = t.sales_orders.filter(F.col("status").isin(READY, SCHEDULED)).select(
        "order_id", "status", "order_date", "customer_id")
    assigned = t.deliveries.filter(F.col("employee_id").isNotNull()).select(
        F.col("employee_id").alias("courier_id"), "order_id", "scheduled_date", "delivery_address")
    return (
        with_totals(assigned.join(open_orders, "order_id", "inner"), t, selected=True)
        .join(t.customers.select("customer_id", full_name("first_name", "last_name").alias("customer_name")),
              "customer_id", "left")
        .select("courier_id", "order_id", "status", "order_date", "scheduled_date", "delivery_address", "total",
                "customer_name")
    )


def delivery_details(t: Tables, courier_id: int) -> DataFrame:
    """Delivery view of every order for one courier: addresses, dates, total, lines,
    units and whether the order is assigned to that courier."""
    orders = t.sales_orders.select("order_id", "status", "order_date", "customer_id")
    return (
        with_totals(orders, t)
        .join(t.customers.select("customer_id", F.col("address").alias("home_address")), "customer_id", "left")
        .join(t.deliveries.select("order_id", "employee_id", "delivery_address", "scheduled_date", "delivery_date"),
              "order_id", "left")
        .select("order_id", "status", "order_date", "home_address", "delivery_address", "scheduled_date",
                "delivery_date", "total", "line_count", "units",
                F.coalesce(F.col("employee_id") == F.lit(courier_id), F.lit(False)).alias("is_assigned"))
    )


def courier_stats(t: Tables) -> DataFrame:
    """Per courier: completed and active deliveries, plus the shop-wide queue size.

    Courier rows, their deliveries and the ready orders feed one aggregate by
    courier (ready orders under a NULL key); the queue size is then spread over
    that small per-courier result, whose size is bounded by the staff table.
    """
    couriers = t.employees.filter(F.col("position") == COURIER_POSITION).select(
        "employee_id", F.lit(None).cast("string").alias("status"), F.lit(0).alias("kind"))
    delivered = t.deliveries.filter(F.col("employee_id").isNotNull()).select("order_id", "employee_id").join(
        t.sales_orders.select("order_id", "status"), "order_id", "inner").select(
        "employee_id", "status", F.lit(1).alias("kind"))
    queue = t.sales_orders.filter(F.col("status") == READY).select(
        F.lit(None).cast("bigint").alias("employee_id"), "status", F.lit(2).alias("kind"))
    per_key = couriers.unionByName(delivered).unionByName(queue).groupBy("employee_id").agg(
        F.max(F.col("kind") == 0).alias("is_courier"),
        F.count_if((F.col("kind") == 1) & (F.col("status") == COMPLETED)).alias("completed"),
        F.count_if((F.col("kind") == 1) & F.col("status").isin(READY, SCHEDULED)).alias("active"),
        F.count_if(F.col("kind") == 2).alias("queued"),
    )
    queue_size = F.sum("queued").over(Window.partitionBy(F.lit(0)))
    return per_key.withColumn("queue_size", queue_size).filter(F.col("is_courier")).select(
        "employee_id", or_zero("completed").alias("completed"), or_zero("active").alias("active"),
        or_zero("queue_size").alias("queue_size"))
