"""Properties of the two matching modes on generated POs and invoices."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgermatch.operators import matching

ITEMS = ["A", "B", "C", "D", "a"]
PRICES = [Decimal("0.01"), Decimal("1.10"), Decimal("2.50"), Decimal("99.99")]

po_lines = st.dictionaries(
    st.tuples(st.sampled_from(["PO-1", "PO-2"]), st.sampled_from(ITEMS)),
    st.tuples(st.integers(-3, 20), st.sampled_from(PRICES)),
    min_size=1,
    max_size=8,
)
invoice_lines = st.lists(
    st.tuples(
        st.sampled_from(["INV-1", "INV-2", "INV-3"]),
        st.sampled_from(["PO-1", "PO-2"]),
        st.sampled_from(ITEMS),
        st.sampled_from(["desc", "DESC"]),
        st.integers(-3, 20),
        st.sampled_from(PRICES),
    ),
    max_size=10,
    unique_by=lambda r: (r[0], r[2]),
)


def _frames(spark, pos, invs):
    po_rows = [
        (po, i + 1, item, "desc", q, p, q * p) for i, ((po, item), (q, p)) in enumerate(sorted(pos.items()))
    ]
    po_df = spark.createDataFrame(
        po_rows,
        "po_number string, po_line int, item_code string, description string, quantity int, "
        "unit_price decimal(10,2), total_price decimal(10,2)",
    )
    inv_df = spark.createDataFrame(
        [(n, po, item, d, q, p, q * p) for n, po, item, d, q, p in invs],
        "invoice_number string, po_number string, item_code string, description string, quantity int, "
        "unit_price decimal(10,2), total_price decimal(10,2)",
    )
    headers = spark.createDataFrame([("PO-1",), ("PO-2",)], "po_number string")
    return headers, po_df, inv_df


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(pos=po_lines, invs=invoice_lines)
def test_corrected_totals_equal_input_totals(spark, pos, invs):
    headers, po_df, inv_df = _frames(spark, pos, invs)
    ordered, invoiced = defaultdict(Decimal), defaultdict(Decimal)
    for (po, _), (q, p) in pos.items():
        ordered[po] += q * p
    for _, po, _, _, q, p in invs:
        invoiced[po] += q * p
    for r in matching.po_summary_corrected(headers, po_df, inv_df).collect():
        assert r.ordered_total == ordered[r.po_number]
        assert r.invoiced_total == invoiced[r.po_number]
        assert r.total_variance == invoiced[r.po_number] - ordered[r.po_number]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(pos=po_lines, invs=invoice_lines)
def test_modes_agree_without_gaps_or_second_descriptions(spark, pos, invs):
    ordered_keys = set(pos)
    billed = defaultdict(set)
    for _, po, item, d, _, _ in invs:
        billed[(po, item)].add(d)
    clean = set(billed) == ordered_keys and all(len(d) == 1 for d in billed.values())
    _, po_df, inv_df = _frames(spark, pos, invs)
    classic = sorted(tuple(r) for r in matching.reconciliation(po_df, inv_df).collect())
    corrected = sorted(tuple(r) for r in matching.reconciliation_corrected(po_df, inv_df).collect())
    if clean:
        assert classic == corrected
    else:
        # The classic report never lists an item that was not ordered.
        assert {(r[0], r[1]) for r in classic} <= ordered_keys
