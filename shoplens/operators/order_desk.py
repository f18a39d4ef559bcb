"""All changes of existing orders, their payments and deliveries as one history.

Customers, staff and couriers change the same order in turn: an edited order
has a new owner, a cancelled one can't be claimed, a voided one is gone. What a
request may do depends only on its own order, so orders are handled side by
side, and the requests of one order one after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import is_blank, parse_date, parse_int, parse_money, parse_number, strip
from shoplens.operators.change_rules import last_accepted, lookup, max_key, new_key, role_in, settle
from shoplens.operators.fulfilment import MAX_MONEY, READY, SCHEDULED, STAFF
from shoplens.operators.quality import first_failure
from shoplens.operators.requests import field, requests_of, text, utc_day
from shoplens.operators.stock import restock
from shoplens.sources.io import appended, replaced
from shoplens.sources.schemas import ORDER_STATUSES
from shoplens.sources.tables import Tables

CUSTOMER_FORMS = ("cancel_order", "add_payment", "update_payment", "delete_payment")
STAFF_FORMS = ("order_status", "order_edit")
COURIER_FORMS = ("claim_delivery", "delivery_update")
PAYMENT_FORMS = ("update_payment", "delete_payment")


def _of(*forms: str) -> Column:
    return F.col("form").isin(*forms)


def _requests(t: Tables) -> DataFrame:
    """Every request with its order, its new values, and the rules that its form alone can break:
    ``early`` ones come before the order is looked at, ``late`` ones after."""
    r = requests_of(t.form_submissions, *CUSTOMER_FORMS, *STAFF_FORMS, *COURIER_FORMS)
    r = r.withColumns({"day": utc_day("ts"), "payment_id": F.when(_of(*PAYMENT_FORMS), parse_int(field("payment_id")))})
    r = r.join(lookup(t.payments, "payment_id", paid_order="order_id"), "payment_id", "left")
    status, day = text("status"), F.col("day")
    customer, employee = parse_int(text("customer_id")), parse_int(text("employee_id"))
    r = (r.join(t.customers.select(F.col("customer_id").alias("known_customer")),
                _of("order_edit") & (customer == F.col("known_customer")), "left")
          .join(t.employees.select(F.col("employee_id").alias("known_employee")),
                _of("order_edit") & (employee == F.col("known_employee")), "left"))
    target = text("delivery_status")
    scheduled_text, delivered_text = strip(text("scheduled_date")), strip(text("delivery_date"))
    scheduled, delivered = parse_date(scheduled_text), parse_date(delivered_text)
    early = first_failure(
        (F.when(_of(*CUSTOMER_FORMS), ~role_in("customer")).when(_of(*STAFF_FORMS), ~role_in(*STAFF))
         .otherwise(~role_in("delivery_staff")), "role"),
        (_of("delivery_update") & (delivered_text != "") & (
            delivered.isNull() | (delivered > day) | ((delivered < day) & (target == SCHEDULED))), "delivery_date"),
        (_of("delivery_update") & (scheduled_text != "") & (scheduled.isNull() | (scheduled < day)), "scheduled_date"),
    )
    method_only = _of("update_payment") & (strip(text("method_only")) == "true")
    amount = F.when(_of("add_payment"), parse_money(text("amount"))).otherwise(F.round(parse_number(text("amount")), 2))
    positive = F.when(_of("add_payment"), amount > 0).otherwise(parse_number(text("amount")) > 0)
    paid = F.when(is_blank(text("payment_date")), day).otherwise(parse_date(strip(text("payment_date"))))
    no_amount = ~method_only & ~F.coalesce(positive & (amount < MAX_MONEY), F.lit(False))
    pays = _of("add_payment", "update_payment")
    late = first_failure(
        (_of("order_status") & ~status.isin(*ORDER_STATUSES[:5]), "bad_status"),
        (_of("order_edit") & F.col("known_customer").isNull(), "customer"),
        (_of("order_edit") & ~is_blank(text("employee_id")) & F.col("known_employee").isNull(), "employee"),
        (_of("order_edit") & parse_date(text("order_date")).isNull(), "date"),
        (_of("order_edit") & ~status.isin(*ORDER_STATUSES), "bad_status"),
        (_of("delivery_update") & ~target.isin(SCHEDULED, "Delivered"), "bad_status"),
        (_of("delivery_update") & (((scheduled_text != "") & (target == "Delivered"))
                                   | ((delivered_text != "") & (target == SCHEDULED))), "date_mismatch"),
        (_of("add_payment") & no_amount, "amount"),
        (pays & is_blank(text("method")), "method"),
        (_of("update_payment") & no_amount, "amount"),
        (pays & ~method_only & paid.isNull(), "date"),
    )
    return r.select(
        "seq", "form", "actor_id", (F.col("actor_role") == "manager").alias("manager"), "day", "payment_id",
        F.when(_of(*PAYMENT_FORMS), F.col("found")).alias("payment_found"),
        F.when(_of(*PAYMENT_FORMS), F.col("paid_order")).otherwise(parse_int(field("order_id"))).alias("order_id"),
        early.alias("early"), late.alias("late"),
        F.when(_of("delivery_update"), target).otherwise(status).alias("target"),
        F.col("known_customer").alias("new_customer"), F.col("known_employee").alias("new_employee"),
        parse_date(text("order_date")).alias("new_date"), scheduled.alias("new_scheduled"),
        delivered.alias("new_delivered"), (~method_only).alias("whole_payment"),
        F.when(~method_only, amount.try_cast("decimal(10,2)")).alias("amount"), paid.alias("paid_on"),
        text("method").alias("method"))


#: What is known of an order while its requests are applied.
STATE = {"order_found": "boolean", "customer_id": "bigint", "employee_id": "bigint", "order_date": "date",
         "status": "string", "delivery_found": "boolean", "courier": "bigint", "scheduled_date": "date",
         "delivery_date": "date"}


def _status_change(order: dict, r: dict) -> str | None:
    """The acting employee takes over orders that leave Pending, and unassigned ones made ready."""
    actor, target = r["actor_id"], r["target"]
    if order["status"] == "Pending" and target in ("Processing", READY):
        order["employee_id"] = actor
    elif order["status"] == "Processing" and target == READY:
        order["employee_id"] = actor if order["employee_id"] is None else order["employee_id"]
    elif not r["manager"] and (actor is None or order["employee_id"] != actor):
        return "not_assigned"
    order["status"] = target
    return None


def _claim(order: dict, r: dict) -> str | None:
    if order["status"] != READY:
        return "status"
    if order["courier"] is not None and order["courier"] != r["actor_id"]:
        return "taken"
    if not order["delivery_found"]:
        order.update(delivery_found=True, scheduled_date=r["day"], address_of=order["customer_id"], new_delivery=True)
    order.update(courier=r["actor_id"], status=SCHEDULED)
    return None


def _apply(order: dict, r: dict) -> str | None:
    """Apply one request to its order; returns the reason if it is rejected, which changes nothing."""
    form, actor = r["form"], r["actor_id"]
    if r["early"]:
        return r["early"]
    if form == "delivery_update":
        if actor is None or order["courier"] != actor:
            return "not_assigned"
    elif order["voided"] or not (r["payment_found"] if form in PAYMENT_FORMS else order["order_found"]):
        return "not_found"
    elif form in CUSTOMER_FORMS and (actor is None or order["customer_id"] != actor):
        return "not_owner"
    if r["late"]:
        return r["late"]
    if form == "order_status":
        return _status_change(order, r)
    if form == "claim_delivery":
        return _claim(order, r)
    if form == "cancel_order":
        if order["status"] not in ("Pending", "Processing"):
            return "status"
        order.update(status="Cancelled", returned=order["returned"] + 1)
    elif form == "order_edit":
        order.update(customer_id=r["new_customer"], employee_id=r["new_employee"], order_date=r["new_date"],
                     status=r["target"])
    elif form == "delivery_update" and r["target"] == SCHEDULED:
        order.update(status=SCHEDULED, scheduled_date=r["new_scheduled"] or order["scheduled_date"])
    elif form == "delivery_update":
        order.update(status="Completed", delivery_date=r["new_delivered"] or r["day"])
    elif form == "delete_payment":
        if order["status"] == "Completed":
            return "completed"
        order.update(returned=order["returned"] + (order["status"] != "Cancelled"), voided=True, order_found=False,
                     delivery_found=False, courier=None)
    return None


#: Results of a request: its outcome, and the order's state after it.
RESULTS = {"named_order": "bigint", "accepted": "boolean", "reason": "string", "status_after": "string",
           "returned": "bigint", "voided": "boolean", "new_delivery": "boolean", "address_of": "bigint"}


def _in_turn(batches: Iterator[pa.RecordBatch], types: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Apply requests sorted by order and seq, holding the state of one order at a time."""
    key, order = None, {}
    for batch in batches:
        out: dict[str, list] = {name: [] for name in types}
        for r in batch.to_pylist():
            if key != (r["order_id"], r["alone"]):
                key = (r["order_id"], r["alone"])
                order = {name: r[name] for name in STATE}
                order.update(returned=0, voided=False, new_delivery=False, address_of=None)
            named = r["order_id"] if order["order_found"] else None
            reason = _apply(order, r)
            after = order["status"] if order["order_found"] else None
            result = {**order, "named_order": named, "accepted": reason is None, "reason": reason,
                      "status_after": after}
            for name, values in out.items():
                values.append(result[name])
        kept = batch.drop_columns([*STATE])
        yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(v, types[n]) for n, v in out.items())],
                                         [*kept.schema.names, *out])


def _apply_all(t: Tables) -> DataFrame:
    orders = lookup(t.sales_orders, "order_id", customer_id="customer_id", employee_id="employee_id",
                    order_date="order_date", status="status").withColumnRenamed("found", "order_found")
    deliveries = lookup(t.deliveries, "order_id", courier="employee_id", scheduled_date="scheduled_date",
                        delivery_date="delivery_date").withColumnRenamed("found", "delivery_found")
    r = _requests(t).join(orders, "order_id", "left").join(deliveries, "order_id", "left")
    # requests that change no order need no turn, so they are spread by themselves
    alone = F.when(F.col("order_found").isNull() & F.col("delivery_found").isNull(), F.col("seq"))
    r = r.withColumn("alone", alone).select("*").repartition("order_id", "alone").sortWithinPartitions(
        "order_id", "alone", "seq")
    added = {**STATE, **RESULTS}
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in r.schema.fields if f.name not in STATE]
    schema = ", ".join([*kept, *(f"{name} {kind}" for name, kind in added.items())])
    kinds = {"bigint": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "date": pa.date32()}
    types = {name: kinds[kind] for name, kind in added.items()}
    return r.mapInArrow(lambda batches: _in_turn(batches, types), schema)


def run_order_desk(t: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply all forms about existing orders in order of seq, each seeing what earlier ones changed.

    The forms are cancellations, status changes, edits, delivery claims and
    updates, and new, changed and deleted payments. A form's day is the UTC date
    it was sent on. Returns one row per request (seq, form, order_id, accepted,
    reason, status_after) and the tables as the last request left them. An order
    may have any number of requests: a task streams them and holds one state.
    """
    d = settle(_apply_all(t))
    outcomes = d.select("seq", "form", F.col("named_order").alias("order_id"), "accepted", "reason", "status_after")

    accepted = d.filter("accepted")
    state = [*STATE, "returned", "voided", "new_delivery", "address_of"]
    last = settle(last_accepted(accepted.filter("order_id is not null"), "order_id", *state))
    gone = last.filter("voided").select("order_id")
    orders = last.filter("order_found").select(*t.sales_orders.columns)

    address = F.when(F.col("new_delivery"), F.col("address")).otherwise(F.col("old_address"))
    moved = d.filter(F.col("accepted") & _of(*COURIER_FORMS)).select("order_id").distinct()
    deliveries = (last.filter("delivery_found").join(moved, "order_id", "left_semi")
                  .join(t.deliveries.select("order_id", F.col("delivery_address").alias("old_address")), "order_id",
                        "left")
                  .join(t.customers.select(F.col("customer_id").alias("address_of"), "address"), "address_of", "left")
                  .select("order_id", F.col("courier").alias("employee_id"), address.alias("delivery_address"),
                          "scheduled_date", "delivery_date"))

    payment = new_key(max_key(t.payments, "payment_id"))
    new_payments = accepted.filter(_of("add_payment")).join(gone, "order_id", "left_anti").select(
        payment.alias("payment_id"), "order_id", F.col("paid_on").alias("payment_date"),
        F.col("amount").alias("amount_paid"), F.col("method").alias("payment_method"))
    edits = accepted.filter(_of("update_payment"))
    whole = last_accepted(edits.filter("whole_payment"), "payment_id", "amount", "paid_on")
    changed = (t.payments.join(last_accepted(edits, "payment_id", "method"), "payment_id")
               .join(whole, "payment_id", "left").select(
        "payment_id", "order_id", F.coalesce("paid_on", "payment_date").alias("payment_date"),
        F.coalesce("amount", "amount_paid").alias("amount_paid"), F.col("method").alias("payment_method")))

    returned = t.order_lines.join(last.filter("returned > 0").select("order_id", "returned"), "order_id").select(
        "product_id", (F.col("quantity") * F.col("returned")).alias("delta"))

    def of_gone(table: DataFrame, key: str) -> DataFrame:
        return table.join(gone, "order_id", "left_semi").select(key)

    return outcomes, {
        "sales_orders": replaced(t.sales_orders, "order_id", orders, gone),
        "order_lines": replaced(t.order_lines, "order_line_id", removed=of_gone(t.order_lines, "order_line_id")),
        "payments": appended(replaced(t.payments, "payment_id", changed.join(gone, "order_id", "left_anti").select(
            *t.payments.columns), of_gone(t.payments, "payment_id")), new_payments),
        "deliveries": replaced(t.deliveries, "order_id", deliveries.select(*t.deliveries.columns), gone),
        "products": restock(t.products, returned),
    }
