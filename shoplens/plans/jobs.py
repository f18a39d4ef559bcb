"""Runnable jobs: one function of ``(spark, path)`` per job.

Each job reads the shop tables under ``path`` (``<path>/<table>.parquet``)
and returns its result as a DataFrame. Report parameters default to the values
below; call the operators in ``shoplens.operators`` directly for other values.
Jobs that persist tables write them to a new folder under the session's work
folder (see ``shoplens.session.work_dir``) and return their outcome table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import catalog as catalog_ops
from shoplens.operators import (
    back_office, baskets, carts, customers, delivery, fulfilment, order_desk, orders, purchasing, quality, records,
    restocking, sales, staff, stock,
)
from shoplens.plans.changes import run_change
from shoplens.session import new_folder, work_dir
from shoplens.sources import io
from shoplens.sources.schemas import SHOP_TABLES
from shoplens.sources.tables import Tables

# The business day the reports are run for.
AS_OF = dt.date(2025, 12, 31)
# The business day the change forms are applied on (the day after the log ends).
FORMS_AS_OF = dt.date(2026, 1, 1)
# Date range of the products-sold report.
SOLD_FROM, SOLD_TO = "2025-01-01", "2025-06-30"
# Search arguments of the search jobs.
CUSTOMER_SEARCH = "an"


def _t(spark: SparkSession, path: str) -> Tables:
    return Tables.at(spark, path)


# --- sales reports -----------------------------------------------------------

def order_totals(spark: SparkSession, path: str) -> DataFrame:
    return sales.order_totals(_t(spark, path))


def top_products(spark: SparkSession, path: str) -> DataFrame:
    return sales.top_products(_t(spark, path), k=5)


def sales_by_category(spark: SparkSession, path: str) -> DataFrame:
    return sales.sales_by_category(_t(spark, path))


def monthly_sales(spark: SparkSession, path: str) -> DataFrame:
    return sales.monthly_sales(_t(spark, path), months=6)


def business_summary(spark: SparkSession, path: str) -> DataFrame:
    return sales.business_summary(_t(spark, path))


def products_sold_between(spark: SparkSession, path: str) -> DataFrame:
    return sales.products_sold_between(_t(spark, path), SOLD_FROM, SOLD_TO)


def recent_orders(spark: SparkSession, path: str) -> DataFrame:
    return sales.recent_orders(_t(spark, path), AS_OF, 30)


def latest_orders(spark: SparkSession, path: str) -> DataFrame:
    return sales.latest_orders(_t(spark, path), k=5)


def store_kpis(spark: SparkSession, path: str) -> DataFrame:
    return sales.store_kpis(_t(spark, path))


# --- customer reports --------------------------------------------------------

def customer_order_counts(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_order_counts(_t(spark, path))


def customers_over_amount(spark: SparkSession, path: str) -> DataFrame:
    return customers.customers_over_amount(_t(spark, path), 2000)


def top_customers(spark: SparkSession, path: str) -> DataFrame:
    return customers.top_customers(_t(spark, path), k=1)


def customer_stats(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_stats(_t(spark, path))


def customer_search(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_search(_t(spark, path), CUSTOMER_SEARCH)


def customer_recent_orders(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_recent_orders(_t(spark, path), n=10)


# --- catalogue and inventory -------------------------------------------------

CATALOG_SEARCH, CATALOG_CATEGORY = "oak", "living room"
PRODUCT_SEARCH = "chair"
SUPPLIER_SEARCH = "workshop"
PURCHASE_STATE, PURCHASE_SEARCH = "pending", "1"


def catalog(spark: SparkSession, path: str) -> DataFrame:
    return catalog_ops.catalog(_t(spark, path), CATALOG_SEARCH, CATALOG_CATEGORY)


def product_search(spark: SparkSession, path: str) -> DataFrame:
    return catalog_ops.product_search(_t(spark, path), PRODUCT_SEARCH, "")


def categories(spark: SparkSession, path: str) -> DataFrame:
    return catalog_ops.categories(_t(spark, path))


def price_extremes(spark: SparkSession, path: str) -> DataFrame:
    return catalog_ops.price_extremes(_t(spark, path))


def inventory_status(spark: SparkSession, path: str) -> DataFrame:
    return catalog_ops.inventory_status(_t(spark, path))


def inventory_summary(spark: SparkSession, path: str) -> DataFrame:
    return catalog_ops.inventory_summary(_t(spark, path))


def inventory_by_category(spark: SparkSession, path: str) -> DataFrame:
    return catalog_ops.inventory_by_category(_t(spark, path))


# --- suppliers and restocking ------------------------------------------------

def supplier_search(spark: SparkSession, path: str) -> DataFrame:
    return purchasing.supplier_search(_t(spark, path), SUPPLIER_SEARCH)


def supplier_stats(spark: SparkSession, path: str) -> DataFrame:
    return purchasing.supplier_stats(_t(spark, path))


def supplier_products(spark: SparkSession, path: str) -> DataFrame:
    return purchasing.supplier_products(_t(spark, path))


def recent_suppliers(spark: SparkSession, path: str) -> DataFrame:
    return purchasing.recent_suppliers(_t(spark, path), AS_OF, 30)


def purchase_search(spark: SparkSession, path: str) -> DataFrame:
    return purchasing.purchase_search(_t(spark, path), PURCHASE_STATE, PURCHASE_SEARCH)


def purchase_details(spark: SparkSession, path: str) -> DataFrame:
    return purchasing.purchase_details(_t(spark, path))


def reconcile_purchases(spark: SparkSession, path: str) -> DataFrame:
    return purchasing.reconcile_purchases(_t(spark, path))


# --- orders ------------------------------------------------------------------

ORDER_STATUS, ORDER_SEARCH = "Completed", "an"
ORDER_CATEGORY = "bedroom"
EMPLOYEE_SEARCH = "an"
COURIER_ID = 4


def order_search(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_search(_t(spark, path), ORDER_STATUS, ORDER_SEARCH)


def order_search_summary(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_search_summary(_t(spark, path), ORDER_STATUS, ORDER_SEARCH)


def order_line_details(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_line_details(_t(spark, path))


def order_details(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_details(_t(spark, path))


def payment_details(spark: SparkSession, path: str) -> DataFrame:
    return orders.payment_details(_t(spark, path))


def orders_in_category(spark: SparkSession, path: str) -> DataFrame:
    return orders.orders_in_category(_t(spark, path), ORDER_CATEGORY)


def owned_by(spark: SparkSession, path: str) -> DataFrame:
    """Orders and payments of every customer who sent a form as a customer."""
    t = _t(spark, path)
    senders = t.form_submissions.filter(F.col("actor_role") == "customer").select(
        F.col("actor_id").alias("customer_id")).distinct()
    return orders.owned_by(t, senders)


def lookup_submitted_orders(spark: SparkSession, path: str) -> DataFrame:
    return orders.lookup_submitted_orders(_t(spark, path))


def reconcile_payments(spark: SparkSession, path: str) -> DataFrame:
    return orders.reconcile_payments(_t(spark, path))


# --- staff and delivery ------------------------------------------------------

def employee_assignments(spark: SparkSession, path: str) -> DataFrame:
    return staff.employee_assignments(_t(spark, path))


def employee_performance(spark: SparkSession, path: str) -> DataFrame:
    return staff.employee_performance(_t(spark, path))


def employee_stats(spark: SparkSession, path: str) -> DataFrame:
    return staff.employee_stats(_t(spark, path))


def employee_search(spark: SparkSession, path: str) -> DataFrame:
    return staff.employee_search(_t(spark, path), EMPLOYEE_SEARCH)


def employee_order_counts(spark: SparkSession, path: str) -> DataFrame:
    return staff.employee_order_counts(_t(spark, path), EMPLOYEE_SEARCH)


def employee_recent_orders(spark: SparkSession, path: str) -> DataFrame:
    return staff.employee_recent_orders(_t(spark, path), n=10)


def sales_staff(spark: SparkSession, path: str) -> DataFrame:
    return staff.sales_staff(_t(spark, path))


def name_directory(spark: SparkSession, path: str) -> DataFrame:
    return staff.name_directory(_t(spark, path))


def delivery_queue(spark: SparkSession, path: str) -> DataFrame:
    return delivery.delivery_queue(_t(spark, path))


def courier_worklist(spark: SparkSession, path: str) -> DataFrame:
    return delivery.courier_worklist(_t(spark, path))


def delivery_details(spark: SparkSession, path: str) -> DataFrame:
    return delivery.delivery_details(_t(spark, path), COURIER_ID)


def courier_stats(spark: SparkSession, path: str) -> DataFrame:
    return delivery.courier_stats(_t(spark, path))


# --- requests and validation -------------------------------------------------

def ingest_form_submissions(spark: SparkSession, path: str) -> DataFrame:
    """Typed request tables per form plus a quarantine, written to a new folder;
    returns the per-submission summary read back from what was written."""
    from shoplens.plans.ingest import write_form_requests

    t = _t(spark, path)
    return write_form_requests(t.form_submissions, new_folder(spark, "form-requests"))


def validate_customers(spark: SparkSession, path: str) -> DataFrame:
    return quality.validate_customers(_t(spark, path))


def validate_suppliers(spark: SparkSession, path: str) -> DataFrame:
    return quality.validate_suppliers(_t(spark, path))


def validate_employees(spark: SparkSession, path: str) -> DataFrame:
    return quality.validate_employees(_t(spark, path), AS_OF)


def validate_products(spark: SparkSession, path: str) -> DataFrame:
    return quality.validate_products(_t(spark, path))


def validate_payments(spark: SparkSession, path: str) -> DataFrame:
    return quality.validate_payments(_t(spark, path), FORMS_AS_OF)


def validate_purchases(spark: SparkSession, path: str) -> DataFrame:
    return quality.validate_purchases(_t(spark, path), FORMS_AS_OF)


def constraint_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.constraint_violations(_t(spark, path))


# --- carts and stock ---------------------------------------------------------

STOCK_SINCE = dt.date(2025, 7, 1)


def build_carts(spark: SparkSession, path: str) -> DataFrame:
    return carts.build_carts(_t(spark, path).cart_events)


def price_carts(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return carts.price_carts(carts.build_carts(t.cart_events), t)


def cart_outcomes(spark: SparkSession, path: str) -> DataFrame:
    return carts.cart_outcomes(_t(spark, path))


def bought_together(spark: SparkSession, path: str) -> DataFrame:
    return baskets.bought_together(_t(spark, path))


def apply_stock_movements(spark: SparkSession, path: str) -> DataFrame:
    """Replay movements since STOCK_SINCE; writes the updated products table."""
    t = _t(spark, path)
    return run_change(spark, "stock-movements", lambda: (
        lambda report, products: (report, {"products": products}))(*stock.apply_stock_movements(t, STOCK_SINCE)))


# --- bulk changes from the form log ------------------------------------------

def _change(spark: SparkSession, path: str, name: str, fn, *args) -> DataFrame:
    t = _t(spark, path)
    return run_change(spark, name, lambda: fn(t, *args))


def cancel_orders(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "cancel-orders", fulfilment.cancel_orders)


def claim_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "claim-deliveries", fulfilment.claim_deliveries, FORMS_AS_OF)


def update_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "update-deliveries", fulfilment.update_deliveries, FORMS_AS_OF)


def update_order_status(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "order-status", fulfilment.update_order_status)


def edit_orders(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "edit-orders", fulfilment.edit_orders)


def add_payments(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "add-payments", fulfilment.add_payments, FORMS_AS_OF)


def update_payments(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "update-payments", fulfilment.update_payments, FORMS_AS_OF)


def void_orders_by_payment(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "void-orders", fulfilment.void_orders_by_payment)


def merge_customers(spark: SparkSession, path: str) -> DataFrame:
    """Merge customers with the same email; writes the merged customers and orders."""
    return _change(spark, path, "merge-customers", customers.merge_customers)


def run_order_desk(spark: SparkSession, path: str) -> DataFrame:
    """Apply all forms about existing orders as one history; writes the five tables they change."""
    return _change(spark, path, "order-desk", order_desk.run_order_desk)


def run_back_office(spark: SparkSession, path: str) -> DataFrame:
    """Apply all supplier, product and restocking forms as one history; writes the four tables they change."""
    return _change(spark, path, "back-office", back_office.run_back_office)


def create_staff_orders(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "staff-orders", fulfilment.create_staff_orders, FORMS_AS_OF)


def checkout_orders(spark: SparkSession, path: str) -> DataFrame:
    work_dir(spark)
    return _change(spark, path, "checkout", fulfilment.checkout_orders, FORMS_AS_OF)


def create_purchases(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "create-purchases", restocking.create_purchases, FORMS_AS_OF)


def update_purchases(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "update-purchases", restocking.update_purchases, FORMS_AS_OF)


def delete_purchases(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "delete-purchases", restocking.delete_purchases)


def receive_purchases(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "receive-purchases", restocking.receive_purchases)


def upsert_products(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "upsert-products", records.upsert_products, FORMS_AS_OF)


def upsert_customers(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "upsert-customers", records.upsert_customers, FORMS_AS_OF)


def upsert_suppliers(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "upsert-suppliers", records.upsert_suppliers)


def upsert_employees(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "upsert-employees", records.upsert_employees, FORMS_AS_OF)


def delete_products(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "delete-products", records.delete_products)


def delete_customers(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "delete-customers", records.delete_customers)


def delete_suppliers(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "delete-suppliers", records.delete_suppliers)


def delete_employees(spark: SparkSession, path: str) -> DataFrame:
    return _change(spark, path, "delete-employees", records.delete_employees)


# --- loading and writing -----------------------------------------------------

def load_shop_tables(spark: SparkSession, path: str) -> DataFrame:
    return io.load_shop_tables(spark, path, "parquet", new_folder(spark, "shop-tables"))


def write_shop_tables(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    frames = {name: t[name] for name in SHOP_TABLES}
    return io.write_shop_tables(frames, new_folder(spark, "shop-tables"))


# --- composite jobs ----------------------------------------------------------

def order_facts(spark: SparkSession, path: str) -> DataFrame:
    """The wide order table, written by order month; returns it read back."""
    from shoplens.plans.reports import write_order_facts

    return write_order_facts(_t(spark, path), new_folder(spark, "order-facts"))


def manager_reports(spark: SparkSession, path: str) -> DataFrame:
    """The manager's full report set in one run; returns the written set's manifest."""
    from shoplens.plans.reports import write_manager_reports

    return write_manager_reports(_t(spark, path), AS_OF, new_folder(spark, "manager-reports"),
                                 sold_from=SOLD_FROM, sold_to=SOLD_TO)


def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_folder(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def ingest_cart_events(spark: SparkSession, path: str) -> DataFrame:
    """Stream the cart log into the deduplicated event table; returns the table."""
    from shoplens.streaming.ingest import ingest_cart_events as ingest

    sink, checkpoint = _stream_folders(spark, "cart-events")
    return ingest(spark, path, sink, checkpoint, file_glob="cart_events.parquet")


def stream_carts(spark: SparkSession, path: str) -> DataFrame:
    """Stream the cart log into live carts; returns the current carts."""
    from shoplens.streaming.carts import stream_carts as run

    sink, checkpoint = _stream_folders(spark, "live-carts")
    return run(spark, path, sink, checkpoint, file_glob="cart_events.parquet")


def stream_cart_totals(spark: SparkSession, path: str) -> DataFrame:
    """Stream the cart log into a table of what every cart is worth; returns the table."""
    from shoplens.streaming.carts import stream_cart_totals as run

    sink, checkpoint = _stream_folders(spark, "cart-totals")
    return run(spark, _t(spark, path), path, sink, checkpoint, file_glob="cart_events.parquet")


def stream_stock_levels(spark: SparkSession, path: str) -> DataFrame:
    """Stream sale and receipt lines into live stock levels since STOCK_SINCE."""
    from shoplens.streaming.stock import stream_stock_levels as run

    sink, checkpoint = _stream_folders(spark, "live-stock")
    t = _t(spark, path)
    return run(spark, t, path, sink, checkpoint, STOCK_SINCE, ("order_lines.parquet", "purchase_lines.parquet"))


def stream_order_status(spark: SparkSession, path: str) -> DataFrame:
    """Stream the form log into live order state; returns the current state."""
    from shoplens.streaming.order_status import stream_order_status as run

    sink, checkpoint = _stream_folders(spark, "live-orders")
    return run(spark, _t(spark, path), path, sink, checkpoint, file_glob="form_submissions.parquet")


def inventory_charts(spark: SparkSession, path: str) -> DataFrame:
    """Chart data of the inventory page as JSON maps."""
    return catalog_ops.inventory_charts(_t(spark, path))
