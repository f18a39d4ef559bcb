"""Plain-Python models of the change jobs: requests applied one at a time.

These are deliberately naive (dicts and loops over all rows in seq order), so
that the set-based Spark jobs can be checked against them row by row.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

READY, SCHEDULED = "Ready to Deliver", "Scheduled for Delivery"
STATUSES = ("Pending", "Processing", READY, SCHEDULED, "Completed", "Cancelled")


def nz(v):
    if v is None or v is pd.NA or (isinstance(v, float) and v != v):
        return None
    return v


def table(path: str, name: str) -> list[dict]:
    df = pd.read_parquet(os.path.join(path, f"{name}.parquet"))
    return [{k: nz(v) for k, v in r.items()} for r in df.to_dict("records")]


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def forms(path: str, *names: str) -> list[dict]:
    """Distinct-seq parsable submissions of the given forms, in seq order."""
    seen, out = set(), []
    for r in sorted(table(path, "form_submissions"), key=lambda r: r["seq"]):
        if r["seq"] in seen or r["form"] not in names:
            continue
        seen.add(r["seq"])
        try:
            body = json.loads(r["payload"])
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        r["raw"] = body
        r["body"] = {k: as_text(v) for k, v in body.items()}
        r["actor_id"] = None if r["actor_id"] is None else int(r["actor_id"])
        out.append(r)
    return out


def text(r, key):
    v = r["body"].get(key)
    return "" if v is None else v


def pint(s):
    if s is None:
        return None
    s = s.strip()
    return int(s) if re.fullmatch(r"[+-]?[0-9]{1,18}", s) else None


def pdate(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def blank(s):
    return s is None or s.strip() == ""


def money2(s):
    s = s.strip()
    if not re.fullmatch(r"[+-]?([0-9]{1,15}(\.[0-9]{0,2})?|\.[0-9]{1,2})", s):
        return None
    return Decimal(s.rstrip(".") if s.endswith(".") else s)


def number(s):
    s = s.strip()
    if not re.fullmatch(r"[+-]?([0-9]{1,15}(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    return Decimal(s.rstrip(".") if s.endswith(".") else s)


def cents(d):
    return None if d is None else d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def letters(s):
    return re.fullmatch(r"[A-Za-z\s]*", s.strip(), re.ASCII) is not None


def digits(s):
    return re.fullmatch(r"\d+", s.strip()) is not None


def by(rows, key):
    return {r[key]: r for r in rows}


# --- orders and deliveries ---------------------------------------------------

def cancel_orders(path):
    orders = {k: dict(v) for k, v in by(table(path, "sales_orders"), "order_id").items()}
    out = {}
    for r in forms(path, "cancel_order"):
        oid = pint(r["body"].get("order_id"))
        o = orders.get(oid)
        if r["actor_role"] != "customer":
            reason = "role"
        elif o is None:
            reason = "not_found"
        elif o["customer_id"] is None or o["customer_id"] != r["actor_id"]:
            reason = "not_owner"
        elif o["status"] not in ("Pending", "Processing"):
            reason = "status"
        else:
            reason = None
            o["status"] = "Cancelled"
        out[r["seq"]] = (oid, reason is None, reason)
    return out


def claim_deliveries(path):
    orders = {k: dict(v) for k, v in by(table(path, "sales_orders"), "order_id").items()}
    couriers = {d["order_id"]: d["employee_id"] for d in table(path, "deliveries")}
    out = {}
    for r in forms(path, "claim_delivery"):
        oid = pint(r["body"].get("order_id"))
        o = orders.get(oid)
        if r["actor_role"] != "delivery_staff":
            reason = "role"
        elif o is None:
            reason = "not_found"
        elif o["status"] != READY:
            reason = "status"
        elif couriers.get(oid) is not None and couriers[oid] != r["actor_id"]:
            reason = "taken"
        else:
            reason = None
            couriers[oid] = r["actor_id"]
            o["status"] = SCHEDULED
        out[r["seq"]] = (oid, reason is None, reason)
    return out


def update_deliveries(path, as_of):
    orders = {k: dict(v) for k, v in by(table(path, "sales_orders"), "order_id").items()}
    couriers = {d["order_id"]: d["employee_id"] for d in table(path, "deliveries")}
    out = {}
    for r in forms(path, "delivery_update"):
        oid = pint(r["body"].get("order_id"))
        status = text(r, "delivery_status")
        sd_t, dd_t = text(r, "scheduled_date").strip(), text(r, "delivery_date").strip()
        sd, dd = pdate(sd_t), pdate(dd_t)
        if r["actor_role"] != "delivery_staff":
            reason = "role"
        elif dd_t and (dd is None or dd > as_of or (dd < as_of and status == SCHEDULED)):
            reason = "delivery_date"
        elif sd_t and (sd is None or sd < as_of):
            reason = "scheduled_date"
        elif couriers.get(oid) is None or couriers[oid] != r["actor_id"]:
            reason = "not_assigned"
        elif status not in (SCHEDULED, "Delivered"):
            reason = "bad_status"
        elif (sd_t and status == "Delivered") or (dd_t and status == SCHEDULED):
            reason = "date_mismatch"
        else:
            reason = None
            orders[oid]["status"] = "Completed" if status == "Delivered" else SCHEDULED
        after = orders[oid]["status"] if oid in orders else None
        out[r["seq"]] = (oid, reason is None, reason, after)
    return out


def update_order_status(path):
    orders = {k: dict(v) for k, v in by(table(path, "sales_orders"), "order_id").items()}
    out = {}
    for r in forms(path, "order_status"):
        oid = pint(r["body"].get("order_id"))
        o = orders.get(oid)
        target, actor = text(r, "status"), r["actor_id"]
        if r["actor_role"] not in ("employee", "manager"):
            reason = "role"
        elif o is None:
            reason = "not_found"
        elif target not in STATUSES[:5]:
            reason = "bad_status"
        elif o["status"] == "Pending" and target in ("Processing", READY):
            reason = None
            o["status"], o["employee_id"] = target, actor
        elif o["status"] == "Processing" and target == READY:
            reason = None
            o["status"] = target
            if o["employee_id"] is None:
                o["employee_id"] = actor
        elif (o["employee_id"] is not None and o["employee_id"] == actor) or r["actor_role"] == "manager":
            reason = None
            o["status"] = target
        else:
            reason = "not_assigned"
        out[r["seq"]] = (oid, reason is None, reason, o["status"] if o else None, o["employee_id"] if o else None)
    return out


def edit_orders(path):
    orders = by(table(path, "sales_orders"), "order_id")
    customers = by(table(path, "customers"), "customer_id")
    employees = by(table(path, "employees"), "employee_id")
    out = {}
    for r in forms(path, "order_edit"):
        oid = pint(r["body"].get("order_id"))
        if r["actor_role"] not in ("employee", "manager"):
            reason = "role"
        elif oid not in orders:
            reason = "not_found"
        elif pint(text(r, "customer_id")) not in customers:
            reason = "customer"
        elif not blank(text(r, "employee_id")) and pint(text(r, "employee_id")) not in employees:
            reason = "employee"
        elif pdate(text(r, "order_date")) is None:
            reason = "date"
        elif text(r, "status") not in STATUSES:
            reason = "bad_status"
        else:
            reason = None
        out[r["seq"]] = (oid, reason is None, reason)
    return out


# --- payments ----------------------------------------------------------------

def add_payments(path, as_of):
    orders = by(table(path, "sales_orders"), "order_id")
    out = {}
    for r in forms(path, "add_payment"):
        oid = pint(r["body"].get("order_id"))
        amount = money2(text(r, "amount"))
        d_t = text(r, "payment_date").strip()
        date = as_of if d_t == "" else pdate(d_t)
        if r["actor_role"] != "customer":
            reason = "role"
        elif oid not in orders:
            reason = "not_found"
        elif orders[oid]["customer_id"] is None or orders[oid]["customer_id"] != r["actor_id"]:
            reason = "not_owner"
        elif amount is None or amount <= 0 or amount >= 100000000:
            reason = "amount"
        elif blank(text(r, "method")):
            reason = "method"
        elif date is None:
            reason = "date"
        else:
            reason = None
        ok = reason is None
        out[r["seq"]] = (oid, ok, reason, cents(amount) if ok else None, date if ok else None)
    return out


def update_payments(path, as_of):
    payments = {k: dict(v) for k, v in by(table(path, "payments"), "payment_id").items()}
    orders = by(table(path, "sales_orders"), "order_id")
    out = {}
    for r in forms(path, "update_payment"):
        pid = pint(r["body"].get("payment_id"))
        p = payments.get(pid)
        method_only = text(r, "method_only").strip() == "true"
        amount = number(text(r, "amount"))
        d_t = text(r, "payment_date").strip()
        date = as_of if d_t == "" else pdate(d_t)
        owner = orders.get(p["order_id"], {}).get("customer_id") if p else None
        if r["actor_role"] != "customer":
            reason = "role"
        elif p is None:
            reason = "not_found"
        elif owner is None or owner != r["actor_id"]:
            reason = "not_owner"
        elif blank(text(r, "method")):
            reason = "method"
        elif not method_only and (amount is None or amount <= 0 or amount >= 100000000):
            reason = "amount"
        elif not method_only and date is None:
            reason = "date"
        else:
            reason = None
            p["payment_method"] = text(r, "method")
            if not method_only:
                p["amount_paid"], p["payment_date"] = cents(amount), date
        after = (cents(p["amount_paid"]), p["payment_date"], p["payment_method"]) if p else (None, None, None)
        out[r["seq"]] = (pid, reason is None, reason) + after
    return out


def void_orders_by_payment(path):
    payments = by(table(path, "payments"), "payment_id")
    orders = by(table(path, "sales_orders"), "order_id")
    voided = set()
    out = {}
    for r in forms(path, "delete_payment"):
        pid = pint(r["body"].get("payment_id"))
        p = payments.get(pid)
        oid = p["order_id"] if p else None
        o = orders.get(oid)
        if r["actor_role"] != "customer":
            reason = "role"
        elif p is None or oid in voided:
            reason = "not_found"
        elif o is None or o["customer_id"] is None or o["customer_id"] != r["actor_id"]:
            reason = "not_owner"
        elif o["status"] == "Completed":
            reason = "completed"
        else:
            reason = None
            voided.add(oid)
        out[r["seq"]] = (pid, oid, reason is None, reason)
    return out


# --- new orders --------------------------------------------------------------

def payment_reason(r, as_of):
    m = text(r, "payment_method")
    if m == "":
        return "method_required"
    if m == "Card":
        if not re.fullmatch(r"\d{16}", text(r, "card_number").replace(" ", "")):
            return "card_number"
        e = text(r, "card_expiry")
        ok = re.fullmatch(r"[0-9]{2}/[0-9]{2}", e) is not None and 1 <= int(e[:2]) <= 12
        if not ok or not 0 <= (2000 + int(e[3:])) * 12 + int(e[:2]) - (as_of.year * 12 + as_of.month) <= 60:
            return "card_expiry"
        if not re.fullmatch(r"\d{3}", text(r, "card_cvv")):
            return "card_cvv"
        name = text(r, "card_name")
        if blank(name) or not re.fullmatch(r"[^\W\d_]+", name.replace(" ", "")):
            return "card_name"
    if m == "Bank Transfer":
        b = text(r, "bank_name")
        if blank(b) or re.fullmatch(r"\d+", b.replace(" ", "")):
            return "bank_name"
        if not re.fullmatch(r"\d+", re.sub("[ -]", "", text(r, "account_number"))):
            return "account_number"
    if m == "E-payment" and text(r, "epayment_provider") == "":
        return "provider"
    return None


def checkout_orders(path, as_of):
    products = by(table(path, "products"), "product_id")
    stock = {k: (v["stock_quantity"] or 0) for k, v in products.items()}
    out = {}
    for r in forms(path, "checkout"):
        if r["actor_role"] != "customer":
            continue
        items = r["raw"].get("items")
        items = items if isinstance(items, list) else []
        wanted, bad = {}, False
        for it in items:
            it = it if isinstance(it, dict) else {}
            p, q = pint(as_text(it.get("product_id"))), pint(as_text(it.get("quantity")))
            if p is None or q is None or q < 1:
                bad = True
            else:
                wanted[p] = wanted.get(p, 0) + q
        if bad:
            reason = "bad_item"
        elif not items:
            reason = "empty_cart"
        elif any(p not in stock or stock[p] < q for p, q in wanted.items()):
            reason = "stock"
        else:
            reason = payment_reason(r, as_of)
            if reason is not None:
                reason = "payment"
        total = None
        if reason is None:
            for p, q in wanted.items():
                stock[p] -= q
            total = cents(sum((q * products[p]["selling_price"] for p, q in wanted.items()), Decimal(0)))
        out[r["seq"]] = (r["actor_id"], reason is None, reason, total)
    return out


def staff_pairs(r):
    pids, qtys = r["raw"].get("product_ids"), r["raw"].get("quantities")
    pids = pids if isinstance(pids, list) else []
    qtys = qtys if isinstance(qtys, list) else []
    return [(as_text(p).strip() if p is not None else "", as_text(q).strip() if q is not None else "")
            for p, q in zip(pids, qtys)]


def create_staff_orders(path):
    products = by(table(path, "products"), "product_id")
    out = {}
    for r in forms(path, "staff_order"):
        pairs = staff_pairs(r)
        kept = [(pint(p), pint(q)) for p, q in pairs]
        kept = [(p, q) for p, q in kept if p in products and q is not None and q >= 1]
        total = sum((q * products[p]["selling_price"] for p, q in kept), Decimal(0))
        if r["actor_role"] not in ("employee", "manager"):
            reason = "role"
        elif not pairs:
            reason = "no_lines"
        elif any(q == "" for _, q in pairs):
            reason = "blank_quantity"
        elif total == 0:
            reason = "zero_total"
        else:
            reason = None
        ok = reason is None
        out[r["seq"]] = (ok, reason, len(kept) if ok else None, cents(total) if ok else None)
    return out


# --- purchases ---------------------------------------------------------------

def purchase_check(r, as_of, products):
    pids, qtys = r["raw"].get("product_ids"), r["raw"].get("quantities")
    pids = [as_text(x) if x is not None else "" for x in (pids if isinstance(pids, list) else [])]
    qtys = [as_text(x) if x is not None else "" for x in (qtys if isinstance(qtys, list) else [])]
    n = max(len(pids), len(qtys))
    pids += [""] * (n - len(pids))
    qtys += [""] * (n - len(qtys))
    supplier = pint(text(r, "supplier_id"))
    d_t = text(r, "purchase_date")
    date = as_of if blank(d_t) else pdate(d_t)
    if supplier is None:
        return "supplier_required", None
    if date is None or date > as_of:
        return "date_invalid", None
    lines, seen = [], set()
    for p, q in zip(pids, qtys):
        p, q = p.strip(), q.strip()
        if not p and not q:
            continue
        if not p or not q:
            return "line_incomplete", None
        pi, qi = pint(p), pint(q)
        if pi is None or qi is None:
            return "line_not_number", None
        if pi in seen:
            return "line_repeated", None
        if qi < 1:
            return "quantity_below_one", None
        seen.add(pi)
        lines.append((pi, qi))
    if not lines:
        return "no_lines", None
    for p, _ in lines:
        if p not in products:
            return "product_unknown", None
        if products[p]["supplier_id"] != supplier:
            return "product_other_supplier", None
    return None, lines


def validate_purchases(path, as_of):
    products = by(table(path, "products"), "product_id")
    out = {}
    for r in forms(path, "add_purchase", "update_purchase"):
        reason, lines = purchase_check(r, as_of, products)
        out[r["seq"]] = (r["form"], pint(text(r, "supplier_id")), len(lines) if lines else None, reason)
    return out


def create_purchases(path, as_of):
    products = by(table(path, "products"), "product_id")
    out = {}
    for r in forms(path, "add_purchase"):
        reason, lines = purchase_check(r, as_of, products)
        if r["actor_role"] != "manager":
            reason, lines = "role", None
        total = cents(sum((q * products[p]["selling_price"] for p, q in lines), Decimal(0))) if lines else None
        out[r["seq"]] = (reason is None, reason, len(lines) if lines else None, total)
    return out


def delete_purchases(path):
    purchases = by(table(path, "purchases"), "purchase_id")
    lines = {}
    for pl in table(path, "purchase_lines"):
        lines[pl["purchase_id"]] = lines.get(pl["purchase_id"], 0) + 1
    gone, out = set(), {}
    for r in forms(path, "delete_purchase"):
        pid = pint(r["body"].get("purchase_id"))
        if r["actor_role"] != "manager":
            reason = "role"
        elif pid not in purchases or pid in gone:
            reason = "not_found"
        elif purchases[pid]["received_by"] is not None:
            reason = "received"
        else:
            reason = None
            gone.add(pid)
        out[r["seq"]] = (pid, reason is None, reason, lines.get(pid, 0) if reason is None else None)
    return out


def receive_purchases(path):
    purchases = {k: dict(v) for k, v in by(table(path, "purchases"), "purchase_id").items()}
    units = {}
    for pl in table(path, "purchase_lines"):
        units[pl["purchase_id"]] = units.get(pl["purchase_id"], 0) + pl["quantity_purchased"]
    out = {}
    for r in forms(path, "receive_purchase"):
        pid = pint(r["body"].get("purchase_id"))
        if r["actor_role"] not in ("employee", "manager"):
            reason = "role"
        elif pid not in purchases:
            reason = "not_found"
        elif purchases[pid]["received_by"] is not None:
            reason = "already_received"
        else:
            reason = None
            purchases[pid]["received_by"] = r["actor_id"]
        out[r["seq"]] = (pid, reason is None, reason, units.get(pid, 0) if reason is None else None)
    return out


# --- records -----------------------------------------------------------------

def _deletes(path, form, key, table_name, roles, in_use=None):
    rows = by(table(path, table_name), key)
    gone, out = set(), {}
    for r in forms(path, form):
        k = pint(r["body"].get(key))
        if r["actor_role"] not in roles:
            reason = "role"
        elif k not in rows or k in gone:
            reason = "not_found"
        elif in_use and in_use.get(k, 0) > 0:
            reason = "in_use"
        else:
            reason = None
            gone.add(k)
        out[r["seq"]] = (k, reason is None, reason)
    return out


def delete_products(path):
    uses = {}
    for line in table(path, "order_lines"):
        uses[line["product_id"]] = uses.get(line["product_id"], 0) + 1
    return _deletes(path, "product_delete", "product_id", "products", ("manager",), uses)


def delete_customers(path):
    return _deletes(path, "customer_delete", "customer_id", "customers", ("employee", "manager"))


def delete_suppliers(path):
    return _deletes(path, "supplier_delete", "supplier_id", "suppliers", ("manager",))


def delete_employees(path):
    uses = {}
    for o in table(path, "sales_orders"):
        uses[o["employee_id"]] = uses.get(o["employee_id"], 0) + 1
    return _deletes(path, "employee_delete", "employee_id", "employees", ("manager",), uses)


def _name_phone(r, prefix_rules):
    for field_name in prefix_rules:
        v = text(r, field_name)
        if blank(v):
            return f"{field_name}_required"
        if not letters(v):
            return f"{field_name}_invalid"
    return None


def _phone(r):
    v = text(r, "phone_number")
    return "phone_invalid" if not blank(v) and not digits(v) else None


def upsert_customers(path):
    customers = by(table(path, "customers"), "customer_id")
    owners = {}
    for c in customers.values():
        if c["email"] is not None:
            owners.setdefault(c["email"].lower(), set()).add(c["customer_id"])
    claimed = set()
    out = {}
    for i, r in enumerate(forms(path, "register", "customer_upsert")):
        insert = r["form"] == "register" or blank(r["body"].get("customer_id"))
        target = None if insert else pint(r["body"].get("customer_id"))
        email = text(r, "email").strip().lower()
        if r["form"] == "customer_upsert" and r["actor_role"] not in ("employee", "manager"):
            reason = "role"
        elif not insert and target not in customers:
            reason = "not_found"
        else:
            reason = _name_phone(r, ("first_name", "last_name")) or _phone(r)
        if reason is None and email:
            others = owners.get(email, set()) - ({target} if not insert else set())
            if others or email in claimed:
                reason = "email_taken"
        if reason is None and email:
            claimed.add(email)
        out[r["seq"]] = (r["form"], insert, reason is None, reason, target if not insert else None)
    return out


def upsert_products(path):
    products = by(table(path, "products"), "product_id")
    suppliers = by(table(path, "suppliers"), "supplier_id")
    out = {}
    for r in forms(path, "product_upsert"):
        insert = blank(r["body"].get("product_id"))
        target = None if insert else pint(r["body"].get("product_id"))
        price, stock = number(text(r, "selling_price")), pint(text(r, "stock_quantity"))
        if r["actor_role"] not in ("employee", "manager"):
            reason = "role"
        elif not insert and target not in products:
            reason = "not_found"
        elif blank(text(r, "product_name")):
            reason = "name_required"
        elif price is None or price < 0 or price >= 100000000:
            reason = "price"
        elif stock is None or stock < 0 or stock > 2147483647:
            reason = "stock"
        elif not blank(text(r, "supplier_id")) and pint(text(r, "supplier_id")) not in suppliers:
            reason = "supplier"
        else:
            reason = None
        out[r["seq"]] = (insert, reason is None, reason, target if not insert else None)
    return out


def upsert_suppliers(path):
    suppliers = by(table(path, "suppliers"), "supplier_id")
    out = {}
    for r in forms(path, "supplier_upsert"):
        insert = blank(r["body"].get("supplier_id"))
        target = None if insert else pint(r["body"].get("supplier_id"))
        contact = text(r, "contact_person")
        if r["actor_role"] not in ("employee", "manager"):
            reason = "role"
        elif not insert and target not in suppliers:
            reason = "not_found"
        elif blank(text(r, "supplier_name")):
            reason = "name_required"
        elif not blank(contact) and not letters(contact):
            reason = "contact_invalid"
        else:
            reason = _phone(r)
        out[r["seq"]] = (insert, reason is None, reason, target if not insert else None)
    return out


def upsert_employees(path, as_of):
    employees = by(table(path, "employees"), "employee_id")
    owners = {}
    for e in employees.values():
        if e["email"] is not None:
            owners.setdefault(e["email"].lower(), set()).add(e["employee_id"])
    claimed, out = set(), {}
    for r in forms(path, "employee_upsert"):
        insert = blank(r["body"].get("employee_id"))
        target = None if insert else pint(r["body"].get("employee_id"))
        hire_t, salary_t = text(r, "hire_date"), text(r, "salary")
        hire, salary = pdate(hire_t.strip()), number(salary_t)
        email = text(r, "email").strip().lower()
        if r["actor_role"] != "manager":
            reason = "role"
        elif not insert and target not in employees:
            reason = "not_found"
        else:
            reason = _name_phone(r, ("first_name", "last_name", "position"))
            if reason is None:
                if not blank(hire_t) and hire is None:
                    reason = "hire_date_invalid"
                elif hire is not None and hire > as_of:
                    reason = "hire_date_future"
                elif not blank(salary_t) and (salary is None or abs(salary) >= 100000000):
                    reason = "salary_invalid"
                elif salary is not None and salary < 0:
                    reason = "salary_negative"
                else:
                    reason = _phone(r)
        if reason is None and email:
            others = owners.get(email, set()) - ({target} if not insert else set())
            if others or email in claimed:
                reason = "email_taken"
        if reason is None and email:
            claimed.add(email)
        out[r["seq"]] = (insert, reason is None, reason, target if not insert else None)
    return out


# --- carts -------------------------------------------------------------------

def build_carts(path):
    events, seen = [], set()
    for e in table(path, "cart_events"):
        if e["seq"] not in seen:
            seen.add(e["seq"])
            events.append(e)
    carts = {}
    for e in sorted(events, key=lambda e: (e["ts"], e["seq"])):
        cart = carts.setdefault(e["customer_id"], {})
        p = None if e["product_id"] is None else int(e["product_id"])
        if e["action"] in ("checked_out", "logout"):
            cart.clear()
        elif e["action"] == "remove" and p is not None:
            cart.pop(p, None)
        elif e["action"] == "add" and p is not None:
            q = 1 if e["quantity"] is None else int(e["quantity"])
            if q >= 1:
                cart[p] = cart.get(p, 0) + q
    return {(c, p): q for c, cart in carts.items() for p, q in cart.items() if q >= 1}
