"""The invoicing forecast by a plain reading of its rule, and what changed since a PO's last report."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

from ledgermatch import queries
from ledgermatch.sources.tables import Tables


def test_forecast_equals_a_plain_chain_ladder(spark, sf_small):
    as_of = 2026 * 12 + 1
    t = Tables(spark, sf_small)
    month = lambda ts: ts.year * 12 + ts.month
    pos = {r.po_number: month(r.created_at) for r in t.purchase_orders.collect() if month(r.created_at) < as_of}
    added = defaultdict(Decimal)
    for r in t.invoice_line_items.collect():
        if r.po_number in pos and month(r.created_at) < as_of:
            added[pos[r.po_number], max(month(r.created_at) - pos[r.po_number], 0)] += r.total_price
    totals = {(m, k): sum(added[m, j] for j in range(k + 1)) for m in set(pos.values()) for k in range(as_of - m)}
    oldest = max(k for _, k in totals)
    want = {}
    for m in set(pos.values()):
        total = float(totals[m, as_of - m - 1])
        for k in range(as_of - m - 1, oldest):
            grown = [(totals[c, k], totals[c, k + 1]) for c in set(pos.values()) if (c, k + 1) in totals]
            now = sum(a for a, _ in grown)
            after = total * float(sum(b for _, b in grown) / now if now else 1)
            want[m, m + k + 1] = after - total
            total = after
    got = {(month(r.po_month), month(r.month)): r.expected for r in queries.invoicing_forecast(spark, sf_small, date(2026, 1, 1)).collect()}
    assert got.keys() == want.keys() and len(got) > 50
    assert all(abs(got[k] - want[k]) < 0.006 for k in want)
