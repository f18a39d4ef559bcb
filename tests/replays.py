"""Whole histories of forms, applied one request at a time to plain Python tables.

Each replay returns the outcomes by seq and the tables by key as the last
request left them. New keys are ("new", seq), since their numbers are free.
"""

from __future__ import annotations

import datetime as dt

from tests.models import (READY, SCHEDULED, STATUSES, _phone, blank, by, cents, forms, letters, money2, number, pdate,
                          pint, purchase_check, table, text)

ORDER_FORMS = ("cancel_order", "order_status", "order_edit", "claim_delivery", "delivery_update", "add_payment",
               "update_payment", "delete_payment")


def day_of(r) -> dt.date:
    ts = r["ts"]
    return (ts.tz_convert("UTC") if ts.tzinfo else ts).date()


def restock(products, lines):
    for line in lines:
        p = products.get(line["product_id"])
        if p and p["stock_quantity"] is not None:
            p["stock_quantity"] += line["quantity"]


def order_desk(path, names=ORDER_FORMS, position=lambda r: r["seq"]):
    t = {name: by(table(path, name), key) for name, key in (
        ("sales_orders", "order_id"), ("order_lines", "order_line_id"), ("payments", "payment_id"),
        ("deliveries", "order_id"), ("products", "product_id"), ("customers", "customer_id"),
        ("employees", "employee_id"))}
    orders, payments, deliveries = t["sales_orders"], t["payments"], t["deliveries"]
    lines = {}
    for line in t["order_lines"].values():
        lines.setdefault(line["order_id"], []).append(line)

    def apply(r, oid, o):
        form, actor, role, day = r["form"], r["actor_id"], r["actor_role"], day_of(r)
        if form in ("cancel_order", "add_payment", "update_payment", "delete_payment"):
            if role != "customer":
                return "role"
            p = payments.get(pint(r["body"].get("payment_id")))
            if (p if form in ("update_payment", "delete_payment") else o) is None:
                return "not_found"
            if o is None or o["customer_id"] is None or o["customer_id"] != actor:
                return "not_owner"
            if form == "cancel_order":
                if o["status"] not in ("Pending", "Processing"):
                    return "status"
                o["status"] = "Cancelled"
                restock(t["products"], lines.get(oid, []))
                return None
            if form == "delete_payment":
                if o["status"] == "Completed":
                    return "completed"
                if o["status"] != "Cancelled":
                    restock(t["products"], lines.get(oid, []))
                del orders[oid]
                deliveries.pop(oid, None)
                for name in ("payments", "order_lines"):
                    for k in [k for k, row in t[name].items() if row["order_id"] == oid]:
                        del t[name][k]
                return None
            only = form == "update_payment" and text(r, "method_only").strip() == "true"
            amount = number(text(r, "amount")) if form == "update_payment" else money2(text(r, "amount"))
            bad = not only and (amount is None or amount <= 0 or cents(amount) > 99999999.99)
            date = day if blank(text(r, "payment_date")) else pdate(text(r, "payment_date").strip())
            if form == "add_payment" and bad:
                return "amount"
            if blank(text(r, "method")):
                return "method"
            if bad:
                return "amount"
            if not only and date is None:
                return "date"
            if form == "add_payment":
                payments["new", r["seq"]] = {"order_id": oid, "amount_paid": cents(amount), "payment_date": date,
                                             "payment_method": text(r, "method")}
            else:
                p["payment_method"] = text(r, "method")
                if not only:
                    p["amount_paid"], p["payment_date"] = cents(amount), date
            return None
        if form in ("order_status", "order_edit"):
            if role not in ("employee", "manager"):
                return "role"
            if o is None:
                return "not_found"
            target = text(r, "status")
            if form == "order_edit":
                customer, employee = pint(text(r, "customer_id")), pint(text(r, "employee_id"))
                if customer not in t["customers"]:
                    return "customer"
                if not blank(text(r, "employee_id")) and employee not in t["employees"]:
                    return "employee"
                if pdate(text(r, "order_date")) is None:
                    return "date"
                if target not in STATUSES:
                    return "bad_status"
                o.update(customer_id=customer, employee_id=employee, order_date=pdate(text(r, "order_date")),
                         status=target)
                return None
            if target not in STATUSES[:5]:
                return "bad_status"
            if o["status"] == "Pending" and target in ("Processing", READY):
                o["employee_id"] = actor
            elif o["status"] == "Processing" and target == READY:
                o["employee_id"] = actor if o["employee_id"] is None else o["employee_id"]
            elif role != "manager" and (actor is None or o["employee_id"] != actor):
                return "not_assigned"
            o["status"] = target
            return None
        if role != "delivery_staff":
            return "role"
        d = deliveries.get(oid)
        if form == "claim_delivery":
            if o is None:
                return "not_found"
            if o["status"] != READY:
                return "status"
            if d and d["employee_id"] is not None and d["employee_id"] != actor:
                return "taken"
            customer = t["customers"].get(o["customer_id"], {})
            d = deliveries.setdefault(oid, {"delivery_address": customer.get("address"), "scheduled_date": day,
                                            "delivery_date": None})
            d["employee_id"], o["status"] = actor, SCHEDULED
            return None
        status = text(r, "delivery_status")
        given, delivered = text(r, "scheduled_date").strip(), text(r, "delivery_date").strip()
        planned, done = pdate(given), pdate(delivered)
        if delivered and (done is None or done > day or (done < day and status == SCHEDULED)):
            return "delivery_date"
        if given and (planned is None or planned < day):
            return "scheduled_date"
        if d is None or actor is None or d["employee_id"] != actor:
            return "not_assigned"
        if status not in (SCHEDULED, "Delivered"):
            return "bad_status"
        if given and status == "Delivered" or delivered and status == SCHEDULED:
            return "date_mismatch"
        if status == SCHEDULED:
            d["scheduled_date"] = planned or d["scheduled_date"]
        else:
            d["delivery_date"] = done or day
        if o is not None:
            o["status"] = "Completed" if status == "Delivered" else SCHEDULED
        return None

    outcomes = {}
    for r in sorted(forms(path, *names), key=position):
        oid = pint(r["body"].get("order_id"))
        if r["form"] in ("update_payment", "delete_payment"):
            oid = payments.get(pint(r["body"].get("payment_id")), {}).get("order_id")
        o = orders.get(oid)
        reason = apply(r, oid, o)
        outcomes[r["seq"]] = (r["form"], oid if o else None, reason is None, reason,
                              orders[oid]["status"] if oid in orders else None)
    return outcomes, t


OFFICE_FORMS = ("supplier_upsert", "supplier_delete", "product_upsert", "product_delete", "add_purchase",
                "update_purchase", "delete_purchase", "receive_purchase")


def back_office(path):
    t = {name: by(table(path, name), key) for name, key in (
        ("suppliers", "supplier_id"), ("products", "product_id"), ("purchases", "purchase_id"),
        ("purchase_lines", "purchase_line_id"))}
    suppliers, products, purchases, lines = t.values()
    used = {line["product_id"] for line in table(path, "order_lines")}
    closed = {k for k, p in purchases.items() if p["received_by"] is not None}

    def drop(rows, column, value):
        for k in [k for k, row in rows.items() if row[column] == value]:
            del rows[k]

    def named(r, key, roles, rows):
        """A form's target id and why it can't be used, if so."""
        k = pint(r["body"].get(key))
        return k, "role" if r["actor_role"] not in roles else "not_found" if k not in rows else None

    def upsert(r, key, rows, check, values):
        insert = blank(r["body"].get(key))
        k, reason = named(r, key, ("employee", "manager"), rows)
        reason = None if insert and reason == "not_found" else reason
        reason = reason or check(r)
        if not reason:
            rows.setdefault(("new", r["seq"]) if insert else k, {"date_added": day_of(r)}).update(values(r))
        return reason

    def optional(r, *names):
        return {n: text(r, n).strip() or None for n in names}

    def supplier_check(r):
        contact = text(r, "contact_person")
        return ("name_required" if blank(text(r, "supplier_name")) else
                "contact_invalid" if not blank(contact) and not letters(contact) else _phone(r))

    def product_check(r):
        price, stock = number(text(r, "selling_price")), pint(text(r, "stock_quantity"))
        return ("name_required" if blank(text(r, "product_name")) else
                "price" if price is None or price < 0 or cents(price) > 99999999.99 else
                "stock" if stock is None or not 0 <= stock < 2**31 else
                "supplier" if not blank(text(r, "supplier_id")) and pint(text(r, "supplier_id")) not in suppliers else
                None)

    def apply(r):
        form = r["form"]
        if form == "supplier_upsert":
            return upsert(r, "supplier_id", suppliers, supplier_check, lambda r: {
                "supplier_name": text(r, "supplier_name").strip(),
                **optional(r, "contact_person", "phone_number", "email")}), None, None
        if form == "product_upsert":
            return upsert(r, "product_id", products, product_check, lambda r: {
                "product_name": text(r, "product_name").strip(),
                "selling_price": cents(number(text(r, "selling_price"))),
                "stock_quantity": pint(text(r, "stock_quantity")), "supplier_id": pint(text(r, "supplier_id")),
                **optional(r, "dimensions", "color", "material", "category_name")}), None, None
        if form in ("supplier_delete", "product_delete"):
            key, rows = ("supplier_id", suppliers) if form == "supplier_delete" else ("product_id", products)
            k, reason = named(r, key, ("manager",), rows)
            if reason or form == "product_delete" and k in used:
                return reason or "in_use", None, None
            del rows[k]
            if form == "product_delete":
                drop(lines, "product_id", k)
            for row in [*products.values(), *purchases.values()] if form == "supplier_delete" else []:
                row["supplier_id"] = None if row["supplier_id"] == k else row["supplier_id"]
            return None, None, None
        if form in ("add_purchase", "update_purchase"):
            k, reason = named(r, "purchase_id", ("manager",), purchases)
            if form == "add_purchase":
                k, reason = ("new", r["seq"]), reason if reason == "role" else None
            reason = reason or ("received" if k in closed else None)
            wrong, pairs = purchase_check(r, day_of(r), products)
            if reason or wrong:
                return reason or wrong, None, None
            total = sum(q * products[p]["selling_price"] for p, q in pairs)
            if total >= 10**8 or max(q for _, q in pairs) >= 2**31:
                return "too_large", None, None
            date = day_of(r) if blank(text(r, "purchase_date")) else pdate(text(r, "purchase_date"))
            purchases.setdefault(k, {"received_by": None}).update(
                supplier_id=pint(text(r, "supplier_id")), purchase_date=date, total_cost=total)
            drop(lines, "purchase_id", k)
            for p, q in pairs:
                lines["new", r["seq"], p] = {"purchase_id": k, "product_id": p, "quantity_purchased": q,
                                             "cost_per_unit": products[p]["selling_price"]}
            return None, total, None
        k, reason = named(r, "purchase_id", ("manager",) if form == "delete_purchase" else ("employee", "manager"),
                          purchases)
        if reason or k in closed:
            return reason or ("received" if form == "delete_purchase" else "already_received"), None, None
        own = [line for line in lines.values() if line["purchase_id"] == k]
        if form == "delete_purchase":
            del purchases[k]
            drop(lines, "purchase_id", k)
            return None, None, None
        closed.add(k)
        purchases[k]["received_by"] = r["actor_id"]
        restock(products, [{"product_id": x["product_id"], "quantity": x["quantity_purchased"]} for x in own])
        return None, None, sum(x["quantity_purchased"] for x in own)

    outcomes = {}
    for r in forms(path, *OFFICE_FORMS):
        reason, total, units = apply(r)
        outcomes[r["seq"]] = (r["form"], reason is None, reason, cents(total), units)
    return outcomes, t
