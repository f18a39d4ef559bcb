"""One odd form gets its own outcome and never keeps its neighbours from theirs.

All forms here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shoplens.operators import assets, customers, quality, restocking
from shoplens.sources.tables import Tables

AS_OF = dt.date(2026, 1, 1)
HUGE = "9" * 25


@pytest.fixture(scope="module")
def shop(spark, sf0001):
    return Tables.at(spark, sf0001)


def with_forms(shop, *forms):
    """The shop with only these (actor_id, role, form, body) submissions, seq from 1 on."""
    rows = [(k + 1, None, actor, role, form, json.dumps(body)) for k, (actor, role, form, body) in enumerate(forms)]
    return shop.replace(form_submissions=shop.spark.createDataFrame(rows, shop.form_submissions.schema))


def results(change):
    out, tables = change
    for df in tables.values():
        df.write.format("noop").mode("overwrite").save()
    return {r.seq: (r.accepted, r.reason) for r in out.collect()}


def product_of(shop):
    return shop.products.filter("supplier_id is not null and stock_quantity > 2 and selling_price > 0").orderBy(
        "product_id").first()


def purchase(shop, quantity, **more):
    p = product_of(shop)
    return {"supplier_id": str(p.supplier_id), "purchase_date": "2025-12-01", "product_ids": [str(p.product_id)],
            "quantities": [quantity], **more}


@pytest.mark.parametrize("quantity", ["99999999999", HUGE, "2000000000"])
def test_purchases_too_large_to_store(shop, quantity):
    t = with_forms(shop, (1, "manager", "add_purchase", purchase(shop, quantity)),
                   (1, "manager", "add_purchase", purchase(shop, "1")))
    assert quality.validate_purchases(t, AS_OF).filter("reason is not null").isEmpty()
    assert results(restocking.create_purchases(t, AS_OF)) == {1: (False, "too_large"), 2: (True, None)}
    open_id = str(shop.purchases.filter("received_by is null").first().purchase_id)
    t = with_forms(shop, (1, "manager", "update_purchase", purchase(shop, quantity, purchase_id=open_id)),
                   (1, "manager", "update_purchase", purchase(shop, "1", purchase_id=open_id)))
    assert results(restocking.update_purchases(t, AS_OF)) == {1: (False, "too_large"), 2: (True, None)}


def test_card_code_with_a_newline(shop):
    card = {"payment_method": "Card", "card_number": "1" * 16, "card_expiry": "05/27", "card_name": "Ann"}
    t = with_forms(shop, *((1, "customer", "checkout", {**card, "card_cvv": cvv}) for cvv in ("123", "123\n")))
    assert {r.seq: r.reason for r in quality.validate_payments(t, AS_OF).collect()} == {1: None, 2: "card_cvv"}


def test_a_spend_threshold_between_cents(shop):
    spend = customers.customers_over_amount(shop, 0).select("spend").first().spend
    over = customers.customers_over_amount(shop, f"{spend}").filter(F.col("spend") == spend)
    assert over.isEmpty()
    just_below = f"{float(spend) - 0.005:.3f}"
    assert not customers.customers_over_amount(shop, just_below).filter(F.col("spend") == spend).isEmpty()


def test_pictures_by_name_then_category_then_default(spark):
    products = spark.createDataFrame(
        [(1, " Oak  Desk", "Office"), (2, "Lamp", " office "), (3, "Rug", None), (4, None, "garden")],
        "product_id long, product_name string, category_name string")
    listing = spark.createDataFrame([("DESK.JPG",), ("office.png",), (None,)], "file_name string")
    names = spark.createDataFrame([("oak desk", "desk.png"), ("rug", "missing.png")], "name string, picture string")
    categories = spark.createDataFrame([("office", "office.png")], "name string, picture string")
    got = assets.match_product_assets(products, listing, names, categories, "none.png")
    assert {r.product_id: (r.image_file, r.matched_by) for r in got.collect()} == {
        1: ("DESK.JPG", "name"), 2: ("office.png", "category"), 3: ("none.png", "default"), 4: ("none.png", "default")}


def test_numbers_beyond_any_id_are_not_one_product(shop):
    form = {**purchase(shop, "1"), "product_ids": ["1" * 20, "2" * 20], "quantities": ["1", "1"]}
    t = with_forms(shop, (1, "manager", "add_purchase", form))
    assert [r.reason for r in quality.validate_purchases(t, AS_OF).collect()] == ["product_unknown"]
