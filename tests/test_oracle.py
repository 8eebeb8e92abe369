"""Each query against its check SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import duckdb_result, mismatches
from paneldash import jobs
from paneldash.plans import oracle

# The small copy with nulls, repeated rows and repeated keys exercises every
# statement; the larger folder checks the headline queries at volume.
ALL = sorted(oracle.QUERIES)
HEADLINE = ["segment_totals", "top_entities", "detail_table", "period_growth", "entity_growth",
            "merge_deliveries", "request_detail_page", "request_match_counts", "order_top_customers"]


@pytest.mark.parametrize("name", ALL)
def test_matches_sql_on_odd_rows(spark, tables_root, name):
    folder = os.path.join(tables_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder next to the scale folders")
    expected = duckdb_result(oracle.QUERIES[name], folder)
    assert mismatches(getattr(jobs, name)(spark, folder), expected) == []
