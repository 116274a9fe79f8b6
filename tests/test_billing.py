"""Payment checks and price drift: a hand-worked case and a DuckDB statement each."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from ledgermatch import queries
from ledgermatch.operators import billing
from tests.oracle import assert_matches_sql

PO_LINES = "po_number string, item_code string, quantity int, unit_price decimal(10,2)"
LINES = "invoice_number string, po_number string, item_code string, quantity int, unit_price decimal(10,2), total_price decimal(10,2), created_at timestamp_ntz"


def at(day: int) -> datetime:
    return datetime(2026, 1, day)


def line(invoice: str, item: str, quantity: int, price: str, day: int) -> tuple:
    return invoice, "P", item, quantity, Decimal(price), quantity * Decimal(price), at(day)


def test_the_invoice_that_exceeds_the_order_is_held(spark):
    po = spark.createDataFrame([("P", "a", 10, Decimal("2.00")), ("P", "b", 1, Decimal("5.00"))], PO_LINES)
    invoices = spark.createDataFrame(
        [("I2", "P", at(2)), ("I1", "P", at(2)), ("I3", "P", at(3)), ("I4", "P", at(4)), ("I5", "P", at(5))],
        "invoice_number string, po_number string, created_at timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [
            line("I1", "a", 6, "2.00", 2), line("I2", "a", 5, "2.00", 2), line("I3", "a", -3, "2.00", 3),
            line("I3", "b", 1, "5.50", 3), line("I3", "x", 1, "1.00", 3), line("I4", "a", 2, "2.00", 4),
        ],
        LINES,
    )
    rows = {r[0]: tuple(r[2:]) for r in billing.invoice_payment_check(invoices, lines, po).collect()}
    assert rows == {
        "I1": (Decimal("12.00"), True, []),
        "I2": (Decimal("10.00"), False, ["quantity"]),
        "I3": (Decimal("0.50"), False, ["not_ordered", "price"]),
        "I4": (Decimal("4.00"), True, []),
        "I5": (Decimal("0.00"), True, []),
    }


def test_a_price_that_creeps_up(spark):
    po = spark.createDataFrame([("P", "a", 9, Decimal("10.00")), ("P", "free", 9, Decimal("0.00"))], PO_LINES)
    lines = [line("I1", "a", 1, "10.00", 1), line("I2", "a", 1, "11.00", 31), line("I2", "free", 1, "1.00", 31)]
    rows = billing.invoice_price_drift(spark.createDataFrame(lines, LINES), po).collect()
    assert [(r.item_code, r.lines, round(r.drift, 9), round(r.trend, 9)) for r in rows] == [("a", 2, 0.05, 0.1)]


@pytest.mark.parametrize(
    "job,sql",
    [
        (queries.invoice_payment_check, billing.INVOICE_PAYMENT_CHECK_SQL),
        (queries.invoice_price_drift, billing.INVOICE_PRICE_DRIFT_SQL),
    ],
)
def test_stored_tables_match_the_statement(spark, sf_small, job, sql):
    assert assert_matches_sql(job(spark, sf_small), sf_small, sql) > 0
