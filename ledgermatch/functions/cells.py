"""Expressions over staged sheet rows: cells by position, numbers, headers and kinds.

Cells arrive as text exactly as a spreadsheet decoder shows them. Every
expression here tolerates bad input (blank, ``ten``, short rows) and yields null
or false instead of failing the job, so all rules can run in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermatch import schemas as S

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Widths that hold almost every amount exactly. The product of the first two needs 38
# digits of precision, so Spark keeps every digit (no scale reduction).
QTY_EXACT = "decimal(19,6)"
PRICE_EXACT = "decimal(18,6)"
TOTAL_EXACT = "decimal(26,6)"
# Parts of a number as text: sign, digits before and after the point, power of ten.
NUMBER_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"
# Texts up to this length lose no digit when they are read as a double.
DOUBLE_DIGITS = 15


def cell(i: int, cells: str = "cells") -> Column:
    """The i-th cell (1-based), or null when the row is shorter."""
    return F.try_element_at(F.col(cells), F.lit(i))


def trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def as_number(c: Column) -> Column:
    """The cell's value as a double when, trimmed, it reads as a finite decimal number."""
    t = trimmed(c)
    d = F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def is_whole(d: Column) -> Column:
    return d == F.rint(d)


def has_two_decimals(d: Column) -> Column:
    """The double equals itself rounded half away from zero to two decimals."""
    return F.round(d, 2) == d


def exact(d: Column, dtype: str) -> Column:
    """A parsed double as a decimal; null when it does not fit without rounding."""
    decimal = d.try_cast(dtype)
    return F.when(decimal.cast("double") == d, decimal)


def _digits(text: Column) -> tuple[Column, Column]:
    """A number's text as a whole number without zeros at its end, and the power of ten that it is multiplied by."""
    sign, whole, part, power = (F.regexp_extract(text, NUMBER_PARTS, i) for i in range(1, 5))
    digits = F.concat(whole, part)
    short = F.regexp_replace(digits, "0+$", "")
    number = F.when(short == "", F.lit("0")).otherwise(F.concat(sign, short)).try_cast("decimal(38,0)")
    return number, F.coalesce(power.try_cast("int"), F.lit(0)) - F.length(part) + F.length(digits) - F.length(short)


def _canonical(number: Column, power: Column) -> Column:
    """Equal values give equal text: the digits without zeros at their end, and the power that makes up for them."""
    text = number.cast("string")
    short = F.regexp_replace(text, "0+$", "")
    return F.when(number == 0, F.lit("0")).otherwise(
        F.concat(short, F.lit("e"), (power + F.length(text) - F.length(short)).cast("string"))
    )


def exact_line_ok(q: Column, p: Column, t: Column, texts: list[Column] | None = None) -> Column:
    """Quantity times unit price equals total, in exact decimal arithmetic at any magnitude and scale.

    ``texts`` are the three cells as written, since a double holds no more than 17 digits; without
    them the doubles' own digits count. A product of more than 38 digits gives null.
    """
    texts = texts or [d.cast("string") for d in (q, p, t)]
    short = F.greatest(*map(F.length, texts)) <= DOUBLE_DIGITS
    plain = exact(q, QTY_EXACT) * exact(p, PRICE_EXACT) == exact(t, TOTAL_EXACT)
    (q_digits, q_power), (p_digits, p_power), (t_digits, t_power) = map(_digits, texts)
    product = _canonical(F.try_multiply(q_digits, p_digits), q_power + p_power)
    numbers = q.isNotNull() & p.isNotNull() & t.isNotNull()
    # A double of zero may stand for a number too small for it.
    return F.when(numbers, F.coalesce(F.when(short & (t != 0), plain), product == _canonical(t_digits, t_power)))


def float_line_ok(q: Column, p: Column, t: Column) -> Column:
    """The same test in IEEE double arithmetic, as a binary floating-point check does it."""
    return q * p == t


def header_kind(header: Column) -> Column:
    """'purchase_order' or 'invoice' when the header is exactly that kind's list, else null."""
    po = F.array(*[F.lit(h) for h in S.PO_HEADER])
    inv = F.array(*[F.lit(h) for h in S.INVOICE_HEADER])
    return F.when(F.coalesce(header == po, F.lit(False)), F.lit(S.KIND_PO)).when(
        F.coalesce(header == inv, F.lit(False)), F.lit(S.KIND_INVOICE)
    )


def name_ok(file_name: Column) -> Column:
    """The file name starts with one of the accepted prefixes (case-sensitive, untrimmed)."""
    return F.coalesce(
        file_name.startswith(S.PO_FILE_PREFIX) | file_name.startswith(S.INVOICE_FILE_PREFIX), F.lit(False)
    )


def named_as(file_name: Column) -> Column:
    return F.when(file_name.startswith(S.PO_FILE_PREFIX), F.lit(S.KIND_PO)).when(
        file_name.startswith(S.INVOICE_FILE_PREFIX), F.lit(S.KIND_INVOICE)
    )
