"""Every query that SQL can state is compared with its reference SQL.

The ``odd`` folder holds the dirtiest copy of the tables (repeated rows,
repeated keys, NULL stamps, malformed payloads) and runs every query;
``sf0.001``, the smallest regular data set, runs those that write no tables.
"""

from __future__ import annotations

import pytest

from compare import compare
from conftest import data_dir
from pricewell import catalog
from pricewell.operators.reference_sql import BY_QUERY

WRITES_TABLES = {
    "bronze_archive", "silver_load", "latest_prices_build", "daily_summary_build", "price_changes_build",
    "coin_metrics_refresh", "rolling_analytics_refresh", "medallion_refresh", "bronze_replay",
    "rejected_rows", "fatal_snapshots", "daily_summary_delta", "rolling_analytics_delta",
    "stream_validation_counts", "quarantine_summary", "history_backfill", "resumed_refresh", "replay_period",
}

CASES = [(name, "odd") for name in sorted(BY_QUERY)] + [
    (name, "sf0.001") for name in sorted(BY_QUERY) if name not in WRITES_TABLES
]


@pytest.mark.parametrize("name,folder", CASES)
def test_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    problems = compare(getattr(catalog, name)(spark, path), path, BY_QUERY[name])
    assert not problems, "\n".join(problems)
