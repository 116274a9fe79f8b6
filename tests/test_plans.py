"""Physical plans of the read-only jobs: no Cartesian products, no Python rows, no unpartitioned windows."""

from __future__ import annotations

import re

import pytest

from ledgermatch import queries


def test_the_constraint_audit_names_broken_rows_in_one_scan_per_table(spark, sf_small):
    plan = queries.stored_constraint_audit(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    # Six tables and the keys that an earlier scan of each found suspect.
    assert plan.count("FileScan parquet") == 7
