"""pricewell: a Spark-native price time-series service.

Landed JSON price snapshots are archived (bronze), flattened, validated and
de-duplicated into decimal observations (silver), and turned into derived
tables: latest prices, daily summaries, 24-hour / 7-day / 30-day changes,
all-history metrics and rolling analytics.  Everything is expressed with the
DataFrame API so that Catalyst plans it and the work scales with the data.
"""

from pricewell.session import configure

__all__ = ["configure"]
