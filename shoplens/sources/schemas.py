"""Fixed schemas of the shop tables and raw logs.

Types are never inferred: ids are bigint, quantities int, money decimal(10,2),
dates date and log times UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
INT = T.IntegerType()
MONEY = T.DecimalType(10, 2)
TEXT = T.StringType()
DATE = T.DateType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SUPPLIERS = _schema(
    ("supplier_id", ID), ("supplier_name", TEXT), ("contact_person", TEXT),
    ("phone_number", TEXT), ("email", TEXT),
)
PRODUCTS = _schema(
    ("product_id", ID), ("product_name", TEXT), ("dimensions", TEXT), ("color", TEXT),
    ("material", TEXT), ("selling_price", MONEY), ("stock_quantity", INT),
    ("category_name", TEXT), ("supplier_id", ID), ("date_added", DATE),
)
EMPLOYEES = _schema(
    ("employee_id", ID), ("first_name", TEXT), ("last_name", TEXT), ("position", TEXT),
    ("hire_date", DATE), ("salary", MONEY), ("phone_number", TEXT), ("email", TEXT),
)
CUSTOMERS = _schema(
    ("customer_id", ID), ("first_name", TEXT), ("last_name", TEXT), ("email", TEXT),
    ("phone_number", TEXT), ("address", TEXT), ("registration_date", DATE),
)
SALES_ORDERS = _schema(
    ("order_id", ID), ("customer_id", ID), ("employee_id", ID), ("order_date", DATE),
    ("status", TEXT),
)
ORDER_LINES = _schema(
    ("order_line_id", ID), ("order_id", ID), ("product_id", ID), ("quantity", INT),
    ("price_per_unit", MONEY),
)
PAYMENTS = _schema(
    ("payment_id", ID), ("order_id", ID), ("payment_date", DATE), ("amount_paid", MONEY),
    ("payment_method", TEXT),
)
DELIVERIES = _schema(
    ("order_id", ID), ("employee_id", ID), ("delivery_address", TEXT),
    ("scheduled_date", DATE), ("delivery_date", DATE),
)
PURCHASES = _schema(
    ("purchase_id", ID), ("supplier_id", ID), ("purchase_date", DATE),
    ("total_cost", MONEY), ("received_by", ID),
)
PURCHASE_LINES = _schema(
    ("purchase_line_id", ID), ("purchase_id", ID), ("product_id", ID),
    ("quantity_purchased", INT), ("cost_per_unit", MONEY),
)
CART_EVENTS = _schema(
    ("seq", ID), ("ts", TS), ("customer_id", ID), ("action", TEXT), ("product_id", ID),
    ("quantity", INT),
)
FORM_SUBMISSIONS = _schema(
    ("seq", ID), ("ts", TS), ("actor_id", ID), ("actor_role", TEXT), ("form", TEXT),
    ("payload", TEXT),
)

# The ten shop tables in dependency order (parents first).
SHOP_TABLES: dict[str, T.StructType] = {
    "suppliers": SUPPLIERS,
    "products": PRODUCTS,
    "employees": EMPLOYEES,
    "customers": CUSTOMERS,
    "sales_orders": SALES_ORDERS,
    "order_lines": ORDER_LINES,
    "payments": PAYMENTS,
    "deliveries": DELIVERIES,
    "purchases": PURCHASES,
    "purchase_lines": PURCHASE_LINES,
}

LOG_TABLES: dict[str, T.StructType] = {
    "cart_events": CART_EVENTS,
    "form_submissions": FORM_SUBMISSIONS,
}

ALL_TABLES: dict[str, T.StructType] = {**SHOP_TABLES, **LOG_TABLES}

# Column defaults applied when a source file lacks the column entirely.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "products": {"stock_quantity": 0},
    "sales_orders": {"status": "Pending"},
}

# Order statuses, in the life cycle of an order.
ORDER_STATUSES = (
    "Pending", "Processing", "Ready to Deliver", "Scheduled for Delivery", "Completed", "Cancelled",
)
