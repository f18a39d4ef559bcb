"""Small hand-built shops for the edge cases of the reports.

All names, emails and phone numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.functions.exprs import like_pattern
from shoplens.operators import catalog, customers, delivery, sales, staff
from shoplens.sources import schemas
from shoplens.sources.tables import Tables

D = Decimal
day = dt.date


@pytest.fixture(scope="module")
def shop(spark):
    def df(schema, rows):
        return spark.createDataFrame(rows, schema)

    products = df(schemas.PRODUCTS, [
        (0, "Oak Table", None, None, "Oak", D("100.00"), 5, "Dining", 1, None),
        (1, "50% Off_Chair", None, None, "Pine", D("300.00"), None, "", 1, None),
        (2, "Back\\slash Lamp", None, None, None, D("300.00"), -1, None, None, None),
        (3, "oak table", None, None, "OAK", D("20.00"), 19, "dining", 2, None),
        (4, "Sofa", None, None, "Velvet", D("5.00"), 20, "Other", 9, None),
    ])
    suppliers = df(schemas.SUPPLIERS, [(1, "Alder Works", "Kim Ray", "021", "a@example.test"),
                                       (2, "Birch Co", None, None, None)])
    customers_ = df(schemas.CUSTOMERS, [
        (0, "Ana", "Lee", "ana@example.test", "0512", "1 Elm Rd", day(2020, 1, 1)),
        (10, "Bo", "Kay", None, None, None, day(2020, 1, 1)),
        (110, "Cy", "Moe", "cy@example.test", "+99 5", "2 Ash Rd", day(2020, 1, 1)),
    ])
    employees = df(schemas.EMPLOYEES, [
        (1, "Dee", "Fox", "Manager", None, None, None, None),
        (2, "Eli", "Gun", "Delivery Staff", None, None, None, None),
        (3, "Fay", "Hex", None, None, None, None, None),
    ])
    sales_orders = df(schemas.SALES_ORDERS, [
        (1, 0, 1, day(2025, 12, 1), "Completed"),
        (2, 0, 3, day(2025, 12, 1), "Completed"),
        (3, 10, None, day(2025, 11, 30), "Completed"),
        (4, None, 1, day(2026, 2, 1), "Pending"),
        (5, 999, None, day(2025, 12, 31), "Ready to Deliver"),
        (6, 110, 1, day(2025, 10, 5), "Cancelled"),
    ])
    lines = df(schemas.ORDER_LINES, [
        (10, 1, 0, 2, D("100.00")), (11, 1, 0, 1, D("50.00")), (12, 2, 1, 1, D("250.00")),
        (13, 3, 3, 5, D("10.00")), (14, 3, 7, 3, D("1.00")), (15, 6, 4, 1, D("5.00")),
        (16, 99, 0, 4, D("1.00")),
    ])
    deliveries = df(schemas.DELIVERIES, [(1, 2, "x", day(2025, 12, 2), day(2025, 12, 3)),
                                         (5, None, "y", None, None)])
    payments = df(schemas.PAYMENTS, [(1, 1, day(2025, 12, 1), D("250.00"), "Card"),
                                     (2, 2, day(2025, 12, 1), D("100.00"), "card")])
    return Tables.of(spark, products=products, suppliers=suppliers, customers=customers_, employees=employees,
                     sales_orders=sales_orders, order_lines=lines, deliveries=deliveries, payments=payments)


def ids(df, col):
    return sorted(r[col] for r in df.collect())


def test_like_pattern_keeps_wildcards_and_literal_backslash():
    assert like_pattern("a\\b") == "%a\\\\b%"
    assert like_pattern("50%") == "%50%%"


def test_search_wildcards_case_and_backslash(shop):
    assert ids(catalog.product_search(shop, "OAK", ""), "product_id") == [0, 3]
    assert ids(catalog.product_search(shop, "k\\s", ""), "product_id") == [2]
    assert ids(catalog.product_search(shop, "50%off", ""), "product_id") == [1]
    assert ids(catalog.product_search(shop, "50_off", ""), "product_id") == []
    assert ids(catalog.product_search(shop, "50__off", ""), "product_id") == [1]
    assert ids(catalog.product_search(shop, "", "DINING"), "product_id") == [0, 3]


def test_catalog_only_in_stock(shop):
    assert ids(catalog.catalog(shop, "", ""), "product_id") == [0, 3, 4]


def test_customer_search_matches_part_of_id(shop):
    assert ids(customers.customer_search(shop, "10"), "customer_id") == [10, 110]
    assert ids(customers.customer_search(shop, "+99"), "customer_id") == [110]


def test_top_products_tie_goes_to_smaller_id(shop):
    rows = [(r["rank"], r.product_id, r.units) for r in sales.top_products(shop, 5).collect()]
    # product 0 has 3 units; 3 has 5; 1 has 1; product 7 is unknown and left out
    assert rows == [(1, 3, 5), (2, 0, 3), (3, 1, 1)]


def test_order_totals_lineless_and_unknown_orders(shop):
    got = {r.order_id: (r.total, r.line_count, r.units) for r in sales.order_totals(shop).collect()}
    assert got[4] == (D("0.00"), 0, 0)
    assert got[1] == (D("250.00"), 2, 3)
    assert 99 not in got


def test_customers_over_amount_is_strict(shop):
    assert ids(customers.customers_over_amount(shop, 500), "customer_id") == []
    assert ids(customers.customers_over_amount(shop, "499.99"), "customer_id") == [0]
    assert ids(customers.customers_over_amount(shop, -5), "customer_id") == [0, 10]
    assert ids(customers.customers_over_amount(shop, "words"), "customer_id") == []


def test_recent_orders_window_has_no_upper_bound(shop):
    got = ids(sales.recent_orders(shop, day(2025, 12, 31), 30), "order_id")
    assert got == [1, 2]  # order 4 has no customer, order 5 an unknown one
    assert ids(sales.recent_orders(shop, day(2025, 12, 31), "x"), "order_id") == [1, 2]
    assert ids(sales.recent_orders(shop, day(2025, 12, 31), 31), "order_id") == [1, 2, 3]


def test_inventory_bands_with_null_and_negative_stock(shop):
    bands = {r.product_id: (r.stock_band, r.stock_value) for r in catalog.inventory_status(shop).collect()}
    assert bands[1] == ("Good", D("0.00"))
    assert bands[2] == ("Low", D("-300.00"))
    assert bands[3] == ("Medium", D("380.00"))
    s = catalog.inventory_summary(shop).first()
    assert (s.low_count, s.medium_count, s.good_count) == (2, 1, 2)
    assert s.low_count + s.medium_count + s.good_count == s.product_count


def test_inventory_by_category_gathers_missing_under_other(shop):
    got = {r.category: r.product_count for r in catalog.inventory_by_category(shop).collect()}
    assert got == {"Dining": 1, "dining": 1, "Other": 3}


def test_categories_keep_spellings_drop_missing(shop):
    assert ids(catalog.categories(shop), "category_name") == ["Dining", "Other", "dining"]


def test_price_extremes_ties_to_smaller_id(shop):
    got = {r.kind: r.product_id for r in catalog.price_extremes(shop).collect()}
    assert got == {"max": 1, "min": 4}


def test_business_summary_and_empty_shop(shop, spark):
    s = sales.business_summary(shop).first()
    assert (s.revenue, s.units, s.top_category, s.top_product_id) == (D("550.00"), 9, "", 3)
    empty = shop.replace(sales_orders=shop.sales_orders.limit(0))
    e = sales.business_summary(empty).first()
    assert (e.revenue, e.units, e.top_category, e.top_product_id) == (D("0.00"), 0, "N/A", None)


def test_assignments_and_courier_stats(shop):
    pairs = sorted((r.employee_id, r.order_id, r.via) for r in staff.employee_assignments(shop).collect())
    assert pairs == [(1, 1, "order"), (1, 4, "order"), (1, 6, "order"), (2, 1, "delivery"), (3, 2, "order")]
    stats = {r.employee_id: (r.completed, r.active, r.queue_size) for r in delivery.courier_stats(shop).collect()}
    assert stats == {2: (1, 0, 1)}


def test_monthly_sales_skips_empty_months(shop):
    got = [(r.month, r.orders, r.sales) for r in sales.monthly_sales(shop, 6).collect()]
    assert sorted(got) == [("2025-11", 1, D("53.00")), ("2025-12", 2, D("500.00"))]
