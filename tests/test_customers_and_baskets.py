"""Merged customers stay merged, and large orders are paired in blocks without loss. All rows are made up."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from shoplens.operators import customers
from shoplens.operators.baskets import bought_together
from shoplens.sources.schemas import ALL_TABLES
from shoplens.sources.tables import Tables


def table(spark, name, rows):
    """Rows of a shop table from dicts; columns that are left out are NULL."""
    schema = ALL_TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_merging_twice_changes_nothing(spark):
    emails = [None, " ", "", "a@x.example", " A@X.EXAMPLE\n", "á@x.example", "a@x.example", "b@x.example"]
    people = [{"customer_id": i, "first_name": "A", "last_name": "B", "email": e} for i, e in enumerate(emails)]
    orders = [{"order_id": i, "customer_id": c, "order_date": dt.date(2025, 1, 1), "status": "Pending"}
              for i, c in enumerate([None, 3, 4, 4, 6, 7, 99])]
    t = Tables.of(spark, customers=table(spark, "customers", people), sales_orders=table(spark, "sales_orders", orders))
    outcomes, merged = customers.merge_customers(t)
    got = sorted(map(tuple, outcomes.collect()))
    assert got == [(0, 0, 0), (1, 1, 0), (2, 2, 0), (3, 3, 1), (4, 3, 2), (5, 5, 0), (6, 3, 1), (7, 7, 1)]
    assert sorted(r.customer_id for r in merged["customers"].collect()) == [0, 1, 2, 3, 5, 7]
    assert {r.order_id: r.customer_id for r in merged["sales_orders"].collect()} == {
        0: None, 1: 3, 2: 3, 3: 3, 4: 3, 5: 7, 6: 99}
    _, again = customers.merge_customers(t.replace(**merged))
    for name, df in merged.items():
        assert sorted(map(str, df.collect())) == sorted(map(str, again[name].collect()))


def test_pairs_of_a_large_order_do_not_depend_on_blocks(spark):
    orders = [{"order_id": i, "order_date": dt.date(2025, 1, 1), "status": s}
              for i, s in enumerate(["Completed", "Completed", "Pending"])]
    products = [list(range(40)), [3, 3, None, 7], [1, 2]]
    lines = [{"order_line_id": 100 * o + i, "order_id": o, "product_id": p, "quantity": 1}
             for o, own in enumerate(products) for i, p in enumerate(own)]
    t = Tables.of(spark, sales_orders=table(spark, "sales_orders", orders), order_lines=spark.createDataFrame(
        [(r["order_line_id"], r["order_id"], r["product_id"]) for r in lines],
        "order_line_id long, order_id long, product_id long"))
    got = {(r.product_a, r.product_b): (r.orders_together, r.lift) for r in bought_together(t, 7).collect()}
    assert got == {pair: (2, 1.0) if pair == (3, 7) else (1, 2 / ((1 + (pair[0] in (3, 7))) * (1 + (pair[1] in (3, 7)))))
                   for pair in combinations(range(40), 2)}
