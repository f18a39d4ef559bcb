"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of money are reported as decimal(18,2); line amounts keep decimal(21,2).
MONEY_SUM = "decimal(18,2)"

# Larger than any id, stock or amount of the shop.
BEYOND_ANY_ID = 10**18

# Stock bands on the inventory pages: below 10 is Low, below 20 Medium, else Good.
LOW_STOCK_BELOW = 10
MEDIUM_STOCK_BELOW = 20

# Positions that log in as sales staff; couriers are credited through deliveries.
SALES_POSITIONS = ("Sales Associate", "Manager")
COURIER_POSITION = "Delivery Staff"

# White space as Python's str.strip() sees it (Spark's trim() only drops spaces).
_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}\x{85}]"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def like_pattern(term: str) -> str:
    """A LIKE pattern that finds ``term`` anywhere: % and _ stay wildcards,
    every other character, backslash included, is literal."""
    return "%" + term.replace("\\", "\\\\") + "%"


def matches(term: str | None, *cols: Column | str) -> Column:
    """True where any column contains ``term`` ignoring letter case.

    An empty or missing term matches every row; NULL columns never match.
    """
    if term is None or term == "":
        return F.lit(True)
    pattern = like_pattern(term)
    cond = None
    for c in cols:
        hit = F.coalesce(col_or_name(c).cast("string").ilike(pattern), F.lit(False))
        cond = hit if cond is None else (cond | hit)
    return cond


def equals_ignore_case(c: Column | str, value: str | None) -> Column:
    """Exact match ignoring letter case only (no trimming); empty value matches all."""
    if value is None or value == "":
        return F.lit(True)
    return F.coalesce(F.lower(col_or_name(c)) == F.lower(F.lit(value)), F.lit(False))


def amount(quantity: Column | str, price: Column | str) -> Column:
    """Exact money product of a quantity and a unit price."""
    return col_or_name(quantity) * col_or_name(price)


def money_sum(c: Column | str) -> Column:
    """Sum of money as decimal(18,2), 0 when there is nothing to sum."""
    return F.coalesce(F.sum(col_or_name(c)), F.lit(0)).cast(MONEY_SUM)


def or_zero(c: Column | str, type_name: str = "bigint") -> Column:
    return F.coalesce(col_or_name(c), F.lit(0)).cast(type_name)


def stock_band(stock: Column | str) -> Column:
    """Low below 10, Medium below 20, otherwise (NULL included) Good."""
    s = col_or_name(stock)
    return (F.when(s < LOW_STOCK_BELOW, "Low")
            .when(s < MEDIUM_STOCK_BELOW, "Medium")
            .otherwise("Good"))


def availability(stock: Column | str) -> Column:
    """The supplier page's bands: above 10 in stock, 1 to 10 low, else out of stock."""
    s = col_or_name(stock)
    return F.when(s > 10, "in_stock").when(s >= 1, "low").otherwise("out_of_stock")


def month_key(d: Column | str) -> Column:
    """``YYYY-MM`` text of a date."""
    return F.date_format(col_or_name(d), "yyyy-MM")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name, as stored; NULL if either is NULL."""
    return F.concat(col_or_name(first), F.lit(" "), col_or_name(last))


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col_or_name(c), rf"^{_WS}+|{_WS}+$", "")


def is_blank(c: Column | str) -> Column:
    """True when NULL, empty or only white space."""
    return F.coalesce(strip(c) == "", F.lit(True))


def clean(c: Column | str) -> Column:
    """Stripped text; blank becomes NULL."""
    s = strip(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def parse_int(c: Column | str) -> Column:
    """Base-10 integer from text after stripping white space, else NULL.

    A number beyond a bigint counts as BEYOND_ANY_ID, with its sign.
    """
    s = strip(c)
    beyond = F.when(s.startswith("-"), F.lit(-BEYOND_ANY_ID)).otherwise(F.lit(BEYOND_ANY_ID))
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), F.coalesce(s.try_cast("bigint"), beyond))


def parse_number(c: Column | str) -> Column:
    """A decimal number from text, with or without an exponent, else NULL.

    Beyond BEYOND_ANY_ID it counts as that, with its sign.
    """
    s = strip(c)
    beyond = F.when(s.startswith("-"), F.lit(-BEYOND_ANY_ID)).otherwise(F.lit(BEYOND_ANY_ID)).cast("decimal(38,10)")
    number = s.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,4})?\z")
    return F.when(number, F.coalesce(s.try_cast("decimal(38,10)"), beyond))


def parse_date(c: Column | str) -> Column:
    """A real calendar date written exactly as YYYY-MM-DD, else NULL."""
    s = col_or_name(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def parse_money(c: Column | str) -> Column:
    """A finite decimal number with at most two decimals, else NULL."""
    s = strip(c)
    return F.when(s.rlike(r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})\z"), parse_number(s))


def only_letters_and_spaces(c: Column | str) -> Column:
    """After stripping, only ASCII letters and white space."""
    return strip(c).rlike(r"^[A-Za-z\s]*$")


def only_digits(c: Column | str) -> Column:
    """After stripping, only decimal digits (any script, as Python's isdigit)."""
    return strip(c).rlike(r"^\p{Nd}+$")


def role_of(position: Column | str) -> Column:
    """The login role of a staff position: Warehouse Manager cannot log in."""
    p = col_or_name(position)
    return (F.when(p == "Manager", "manager")
            .when(p == "Sales Associate", "employee")
            .when(p == COURIER_POSITION, "delivery_staff"))
