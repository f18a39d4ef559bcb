"""Physical plans of the batch reports: no Python in the plan, no cartesian
products, aggregation before the line table is joined, per-partition top-n."""

from __future__ import annotations

import pytest

from shoplens.plans import jobs

READ_ONLY_JOBS = [
    "order_totals", "top_products", "sales_by_category", "monthly_sales", "business_summary",
    "products_sold_between", "recent_orders", "latest_orders", "store_kpis", "customer_order_counts",
    "customers_over_amount", "top_customers", "customer_stats", "customer_search", "customer_recent_orders",
    "catalog", "product_search", "categories", "price_extremes", "inventory_status", "inventory_summary",
    "inventory_by_category", "supplier_search", "supplier_stats", "supplier_products", "recent_suppliers",
    "purchase_search", "purchase_details", "reconcile_purchases", "order_search", "order_search_summary",
    "order_line_details", "order_details", "payment_details", "orders_in_category", "owned_by",
    "lookup_submitted_orders", "reconcile_payments", "employee_assignments", "employee_performance",
    "employee_stats", "employee_search", "employee_order_counts", "employee_recent_orders", "sales_staff",
    "name_directory", "delivery_queue", "courier_worklist", "delivery_details", "courier_stats",
    "validate_customers", "validate_suppliers", "validate_employees", "validate_products", "validate_payments",
    "validate_purchases", "constraint_violations", "build_carts", "price_carts",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_and_no_cartesian(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad} in plan"


def test_top_products_aggregates_before_joining(spark, sf0001):
    plan = _plan(jobs.top_products(spark, sf0001))
    assert "partial_sum" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", [
    "recent_orders", "delivery_queue", "courier_worklist", "order_search", "order_search_summary"])
def test_only_lines_of_selected_orders_are_summed(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    sums = plan.index("quantity", plan.index("Aggregate [order_id"))
    assert "LeftSemi" in plan[sums:], name


def test_recent_orders_per_customer_cut_before_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.customer_recent_orders(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan
