"""All changes of suppliers, products and restock purchases as one history.

A purchase form is judged by the products, prices and suppliers of its own
moment. Suppliers depend on nothing else, products on suppliers, and purchases
on products, so the history is settled in this order. Each row's versions keep
the seq from which they hold, and a request finds the one in force before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import MONEY_SUM, parse_int
from shoplens.operators.change_rules import (
    decide, last_accepted, lookup, max_key, new_key, new_line_key, overwrite, role_in, settle, stride_for,
    with_running_last,
)
from shoplens.operators.quality import first_failure, purchase_form_checks
from shoplens.operators.records import (
    PRODUCT_FIELDS, STAFF, SUPPLIER_FIELDS, apply_upserts, check_products, check_suppliers, decide_deletes, detach,
    product_requests, upsert_requests,
)
from shoplens.operators.requests import field, requests_of, text, utc_day
from shoplens.operators.restocking import line_totals, priced_lines, too_large
from shoplens.operators.stock import restock
from shoplens.sources.io import appended, replaced
from shoplens.sources.tables import Tables

#: The seq of rows that were there before the first request.
FROM_START = -1


def _ends(deletes: DataFrame, key: str, name: str) -> DataFrame:
    """The seq at which each deleted row went."""
    return deletes.filter("accepted").select(F.col(key).alias(f"{name}_gone"), F.col("seq").alias(f"{name}_end"))


def _alive(end: str) -> Column:
    return F.col(end).isNull() | (F.col(end) > F.col("seq"))


def _suppliers(t: Tables, ends: DataFrame) -> tuple[DataFrame, DataFrame]:
    r = upsert_requests(t, "supplier_upsert", "supplier_id", t.suppliers).join(
        ends, F.col("target") == F.col("supplier_gone"), "left")
    decided = check_suppliers(r.withColumn("found", F.col("found") & _alive("supplier_end")))
    table, _ = apply_upserts(t.suppliers, "supplier_id", decided, SUPPLIER_FIELDS,
                             max_key(t.suppliers, "supplier_id"), {})
    return decided, table


def _product_forms(t: Tables, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Product forms decided by the suppliers and products that were left at their time."""
    r = (product_requests(t).join(suppliers, F.col("supplier_ref") == F.col("supplier_gone"), "left")
         .join(products, F.col("target") == F.col("product_gone"), "left"))
    return check_products(r.withColumns({
        "found": F.col("found") & _alive("product_end"), "day": utc_day("ts"),
        "supplier_found": F.col("supplier_found") & _alive("supplier_end")}))


def _in_force(lines: DataFrame, t: Tables, changes: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase lines with their product's price and supplier just before the request; not ``known`` if it was gone."""
    version = F.struct("selling_price", "supplier_id").alias("version")
    changed = changes.filter("accepted and not is_insert").select(F.col("target").alias("product_id"), "seq", version)
    versions = t.products.select("product_id", F.lit(FROM_START).cast("bigint").alias("seq"), version).union(changed)
    both = lines.withColumn("is_line", F.lit(True)).unionByName(versions, allowMissingColumns=True)
    found = (with_running_last(both, "product_id", {"held": F.col("version")}).filter("is_line")
             .join(products, F.col("product_id") == F.col("product_gone"), "left")
             .join(suppliers, F.col("held.supplier_id") == F.col("supplier_gone"), "left"))
    known = F.col("held").isNotNull() & _alive("product_end")
    return found.select(*lines.columns, F.when(known, True).alias("known"),
                        F.when(known & _alive("supplier_end"), F.col("held.supplier_id")).alias("owner"),
                        F.when(known, F.col("held.selling_price")).alias("selling_price"))


def _purchase_requests(t: Tables) -> DataFrame:
    """Requests on purchases with the state they find: missing, received or open.

    The first deletion or receipt that its rules allow ends a purchase, for all later requests.
    """
    r = requests_of(t.form_submissions, "add_purchase", "update_purchase", "delete_purchase", "receive_purchase")
    r = r.withColumns({"purchase_id": F.when(F.col("form") != "add_purchase", parse_int(field("purchase_id"))),
                       "day": utc_day("ts")}).join(
        lookup(t.purchases, "purchase_id", received="received_by"), "purchase_id", "left")
    allowed = F.when(F.col("form") == "delete_purchase", role_in("manager")).when(
        F.col("form") == "receive_purchase", role_in(*STAFF))
    ends = r.filter(allowed & F.col("found") & F.col("received").isNull()).groupBy("purchase_id").agg(
        F.min(F.struct("seq", "form")).alias("end"))
    ended = F.coalesce(F.col("end.seq") < F.col("seq"), F.lit(False))
    state = (F.when(F.col("found").isNull() | (ended & (F.col("end.form") == "delete_purchase")), "missing")
             .when(F.col("received").isNotNull() | ended, "received").otherwise("open"))
    return r.join(ends, "purchase_id", "left").withColumn("state", state).drop("end")


def run_back_office(t: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply all supplier, product and restocking forms in order of seq, each seeing what earlier ones changed.

    A form's day is the UTC date it was sent on. Returns one row per request
    (seq, form, accepted, reason, total_cost of accepted new and changed
    purchases, units_added by receipts) and the tables as the last one left them.
    """
    supplier_deletes = decide_deletes(t, "supplier_delete", "supplier_id", t.suppliers, ("manager",))
    uses = t.order_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("uses"))
    product_deletes = decide_deletes(t, "product_delete", "product_id", t.products, ("manager",), uses)
    supplier_ends = _ends(supplier_deletes, "supplier_id", "supplier")
    product_ends = _ends(product_deletes, "product_id", "product")
    supplier_forms, suppliers = _suppliers(t, supplier_ends)
    product_forms = _product_forms(t, supplier_ends, product_ends)

    requests = settle(_purchase_requests(t))
    checked, lines = purchase_form_checks(
        requests.filter(F.col("form").isin("add_purchase", "update_purchase")), F.col("day"),
        lambda found: _in_force(found, t, product_forms, supplier_ends, product_ends))
    priced = settle(priced_lines(lines))
    changing = F.col("form") == "update_purchase"
    unusable = first_failure((~role_in("manager"), "role"), (changing & (F.col("state") == "missing"), "not_found"),
                             (changing & (F.col("state") == "received"), "received"))
    reason = F.coalesce(unusable, F.col("reason"), too_large())
    written = settle(checked.join(line_totals(priced), "seq", "left").select(
        "seq", "form", "purchase_id", "supplier_id", "purchase_date", *decide(reason),
        F.coalesce("total_cost", F.lit(0)).cast(MONEY_SUM).alias("total_cost")))

    receipt = F.col("form") == "receive_purchase"
    ending = requests.filter(F.col("form").isin("delete_purchase", "receive_purchase"))
    ended = settle(ending.select("seq", "form", "purchase_id", "actor_id", *decide(first_failure(
        (~F.when(receipt, role_in(*STAFF)).otherwise(role_in("manager")), "role"),
        (F.col("state") == "missing", "not_found"), (receipt & (F.col("state") == "received"), "already_received"),
        (F.col("state") == "received", "received")))))
    received = ended.filter(receipt & F.col("accepted")).select(
        "seq", "purchase_id", F.col("actor_id").alias("received_by"))
    deleted = ended.filter(~receipt & F.col("accepted")).select("purchase_id")

    # lines with the seq from which they hold; a deleted product takes its lines along
    base, line_base = max_key(t.purchases, "purchase_id"), max_key(t.purchase_lines, "purchase_line_id")
    last = settle(last_accepted(written.filter(changing), "purchase_id", "seq", "supplier_id", "purchase_date",
                                "total_cost"))
    new = written.filter((F.col("form") == "add_purchase") & F.col("accepted")).withColumn("purchase_id", new_key(base))
    owners = last.select("seq", "purchase_id").union(new.select("seq", "purchase_id"))
    new_lines = priced.join(owners, "seq").select(
        new_line_key(line_base, stride_for(priced)).alias("purchase_line_id"), "purchase_id", "product_id",
        F.col("quantity").cast("int").alias("quantity_purchased"), "cost_per_unit")
    all_lines = appended(t.purchase_lines.join(last, "purchase_id", "left_anti"), new_lines).join(
        product_ends, F.col("product_id") == F.col("product_gone"), "left")
    arrived = settle(all_lines.join(received, "purchase_id").filter(_alive("product_end")).select(
        "seq", "purchase_id", "product_id", F.col("quantity_purchased").cast("bigint").alias("delta")))
    units = arrived.groupBy("seq").agg(F.sum("delta").alias("units"))

    purchases = overwrite(overwrite(t.purchases, "purchase_id", last.withColumn(
        "total_cost", F.col("total_cost").cast("decimal(10,2)")), "supplier_id", "purchase_date", "total_cost"),
        "purchase_id", received, "received_by").join(deleted, "purchase_id", "left_anti").select(*t.purchases.columns)
    purchases = appended(purchases, new.select(
        "purchase_id", "supplier_id", "purchase_date", F.col("total_cost").cast("decimal(10,2)").alias("total_cost"),
        F.lit(None).cast("bigint").alias("received_by")))

    # a product form sets the stock, so only later receipts add to it
    products, _ = apply_upserts(t.products, "product_id", product_forms, PRODUCT_FIELDS,
                                max_key(t.products, "product_id"), {"date_added": F.col("day")})
    counted = last_accepted(product_forms.filter("not is_insert"), "target", "seq").select(
        F.col("target").alias("product_id"), F.col("seq").alias("counted_at"))
    later = arrived.join(counted, "product_id", "left").filter("counted_at is null or counted_at < seq")
    gone_products = product_ends.select(F.col("product_gone").alias("product_id"))
    gone_suppliers = supplier_ends.select(F.col("supplier_gone").alias("supplier_id"))

    none, no_units = F.lit(None).cast(MONEY_SUM), F.lit(None).cast("bigint")
    plain = [df.select("seq", "form", "accepted", "reason", none.alias("total_cost"), no_units.alias("units_added"))
             for df in (supplier_deletes, product_deletes, supplier_forms, product_forms)]
    added = F.when(receipt & F.col("accepted"), F.coalesce("units", F.lit(0)))
    outcomes = written.select("seq", "form", "accepted", "reason", F.when(F.col("accepted"), F.col("total_cost"))
                              .alias("total_cost"), no_units.alias("units_added")).union(
        ended.join(units, "seq", "left").select("seq", "form", "accepted", "reason", none, added))
    for df in plain:
        outcomes = outcomes.union(df)
    return outcomes, {
        "suppliers": replaced(suppliers, "supplier_id", removed=gone_suppliers),
        "products": detach(replaced(restock(products, later), "product_id", removed=gone_products), "supplier_id",
                           gone_suppliers),
        "purchases": detach(purchases, "supplier_id", gone_suppliers),
        "purchase_lines": all_lines.filter("product_end is null").join(deleted, "purchase_id", "left_anti").select(
            *t.purchase_lines.columns),
    }
