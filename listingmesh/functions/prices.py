"""Rupee price text to numbers, as one column expression that stays inside whole-stage codegen.

Grammar (units are case-sensitive and tried in this order):

* text containing ``Cr``: cut from the first ``Cr`` on, strip ``₹`` and spaces from both ends,
  multiply by 10,000,000 (crore);
* else ``L``: the same with 100,000 (lakh);
* else ``k``: the same with 1,000;
* else delete every character but digits and dots, and read what is left.

What is left must be a plain decimal number (digits with at most one dot); anything else gives
NULL and sets the ``price_invalid`` flag, instead of failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit markers in the order they are tried, with their multipliers.
PRICE_UNITS = (("Cr", 10_000_000), ("L", 100_000), ("k", 1_000))
# Characters stripped from both ends of the number before a unit.
UNIT_STRIP_CHARS = "₹ "
PLAIN_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"
PRICE_TYPE = "decimal(24,4)"


def _before(text: Column, marker: str) -> Column:
    position = F.instr(text, marker)
    return F.btrim(F.substring(text, F.lit(1), position - 1), F.lit(UNIT_STRIP_CHARS))


def price_number_text(text: Column) -> Column:
    """The number part of a price text, before validation."""
    expr = F.regexp_replace(text, r"[^0-9.]", "")
    for marker, _ in reversed(PRICE_UNITS):
        expr = F.when(F.instr(text, marker) > 0, _before(text, marker)).otherwise(expr)
    return expr


def price_multiplier(text: Column) -> Column:
    expr = F.lit(1)
    for marker, factor in reversed(PRICE_UNITS):
        expr = F.when(F.instr(text, marker) > 0, F.lit(factor)).otherwise(expr)
    return expr


def price_is_readable(number_text: Column) -> Column:
    return number_text.rlike(PLAIN_DECIMAL)


def parse_price(text: Column) -> Column:
    """Price text to decimal(24,4); NULL when the text is NULL or cannot be read."""
    number_text = price_number_text(text)
    # Twelve decimals keep a multiplied fraction exact; very long whole parts leave room for fewer.
    fine = number_text.try_cast("decimal(29,12)") * price_multiplier(text).cast("decimal(8,0)")
    coarse = number_text.try_cast("decimal(30,8)") * price_multiplier(text).cast("decimal(8,0)")
    return F.when(price_is_readable(number_text), F.coalesce(fine.try_cast(PRICE_TYPE), coarse.try_cast(PRICE_TYPE)))


def price_invalid(text: Column) -> Column:
    """True when the text is present but does not read as a price."""
    return text.isNotNull() & parse_price(text).isNull()
