"""Reference SQL (DuckDB dialect) that states what the queries return.

Each constant is a complete query over the input tables registered as views
under their own names (``snapshots``, ``quotes``, ``watchlist``,
``latest_mart``, ``changes_mart``, ``daily_mart``, ``history``).  The tests run the Spark implementation
and the matching constant on the same tables and compare the results.  The
SQL is written independently of the Spark code: plain GROUP BY, window
frames, correlated lookups and JSON table functions, with exact decimal
arithmetic where the result is exact.

Defaults used by the entry points: run time 2025-01-01 00:00:00 UTC, source
``pricefeed``, reference instant 2024-12-15 00:00:00 UTC.
"""

RUN_TS = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

# UTC calendar date of a timestamp column, independent of the session zone.
def _day(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(epoch_us({col}) // 86400000000 AS INTEGER))"


# Mean of decimals rounded half away from zero to 8 places, exactly.
def _mean(total: str, n: str) -> str:
    units = f"CAST(({total}) * 100000000 AS HUGEINT)"
    return (
        f"CAST(CAST({units} // ({n}) + CASE WHEN 2 * ({units} % ({n})) >= ({n}) THEN 1 ELSE 0 END AS DECIMAL(38,0))"
        f" * CAST(0.00000001 AS DECIMAL(10,8)) AS DECIMAL(20,8))"
    )


def _pct(cur: str, past: str) -> str:
    return f"CASE WHEN {past} > 0 THEN CAST({cur} - {past} AS DOUBLE) / CAST({past} AS DOUBLE) * 100 END"


def _summary_cols(price: str = "price_usd") -> str:
    return (
        f"min({price}) AS min_price, max({price}) AS max_price, {_mean(f'sum({price})', 'count(*)')} AS avg_price, "
        f"coalesce(stddev_samp({price}), 0) AS volatility, count(*) AS records_count"
    )


INGEST_SNAPSHOTS = "SELECT snapshot_id, feed, extracted_at, received_at, raw_json FROM snapshots"

BRONZE_ARCHIVE = (
    f"SELECT snapshot_id, feed, extracted_at, received_at, raw_json, {RUN_TS} AS loaded_at FROM snapshots"
)

_LATEST = """latest AS (
  SELECT coin, arg_max(price_usd, extracted_at) AS price_usd, max(extracted_at) AS extracted_at
  FROM quotes GROUP BY coin)"""

LATEST_PRICES_BUILD = f"""
WITH {_LATEST}
SELECT coin, price_usd, extracted_at, {RUN_TS} AS updated_at FROM latest
UNION ALL
SELECT m.coin, m.price_usd, m.extracted_at, m.updated_at FROM latest_mart m
WHERE NOT EXISTS (SELECT 1 FROM quotes q WHERE q.coin = m.coin)
"""

DAILY_SUMMARY_BUILD = f"""
SELECT {_day('extracted_at')} AS summary_date, coin, {_summary_cols()}
FROM quotes GROUP BY 1, 2
"""

COIN_METRICS_REFRESH = f"""
SELECT coin, {_mean('sum(price_usd)', 'count(*)')} AS avg_price, min(price_usd) AS min_price,
       max(price_usd) AS max_price, count(*) AS records_count
FROM quotes GROUP BY coin
"""


def _changes(source: str) -> str:
    def past(hours: int) -> str:
        return (
            f"(SELECT arg_max(q.price_usd, q.extracted_at) FROM {source} q WHERE q.coin = l.coin "
            f"AND epoch_us(q.extracted_at) <= epoch_us(l.snapshot_time) - {hours} * 3600000000)"
        )

    return f"""
changes AS (
  SELECT coin, current_price, snapshot_time, p24 AS price_24h_ago, p7 AS price_7d_ago, p30 AS price_30d_ago,
         {_pct('current_price', 'p24')} AS change_24h_pct,
         {_pct('current_price', 'p7')} AS change_7d_pct,
         {_pct('current_price', 'p30')} AS change_30d_pct
  FROM (
    SELECT l.coin, l.current_price, l.snapshot_time, {past(24)} AS p24, {past(168)} AS p7, {past(720)} AS p30
    FROM (SELECT coin, arg_max(price_usd, extracted_at) AS current_price, max(extracted_at) AS snapshot_time
          FROM {source} GROUP BY coin) l))"""


PRICE_CHANGES_BUILD = f"""
WITH {_changes('quotes')}
SELECT *, {RUN_TS} AS updated_at FROM changes
UNION ALL
SELECT m.* FROM changes_mart m WHERE NOT EXISTS (SELECT 1 FROM quotes q WHERE q.coin = m.coin)
"""

CHANGES_AT_TIME = f"""
WITH kept AS (SELECT * FROM quotes WHERE extracted_at <= TIMESTAMPTZ '2024-12-15 00:00:00+00'),
{_changes('kept')}
SELECT * FROM changes
"""


def _movers(direction: str) -> str:
    return f"""
WITH {_changes('quotes')}
SELECT row_number() OVER (ORDER BY change_24h_pct {direction} NULLS LAST, coin) AS position,
       coin, current_price, change_24h_pct, change_7d_pct, change_30d_pct
FROM changes ORDER BY change_24h_pct {direction} NULLS LAST, coin LIMIT 10
"""


TOP_MOVERS = _movers("DESC")
BOTTOM_MOVERS = _movers("ASC")

LOOKBACK_PRICES = f"""
WITH l AS (SELECT coin, arg_max(price_usd, extracted_at) AS current_price, max(extracted_at) AS snapshot_time
           FROM quotes GROUP BY coin),
h AS (SELECT unnest([1, 24, 168, 720, 8760]) AS lookback_hours),
p AS (
  SELECT l.coin, h.lookback_hours, l.snapshot_time, l.current_price,
         (SELECT max(q.extracted_at) FROM quotes q WHERE q.coin = l.coin
            AND epoch_us(q.extracted_at) <= epoch_us(l.snapshot_time) - h.lookback_hours * 3600000000) AS past_time
  FROM l, h)
SELECT p.coin, CAST(p.lookback_hours AS BIGINT) AS lookback_hours, p.snapshot_time, p.current_price, p.past_time,
       q.price_usd AS past_price, {_pct('p.current_price', 'q.price_usd')} AS change_pct
FROM p LEFT JOIN quotes q ON q.coin = p.coin AND q.extracted_at = p.past_time
"""

PRICE_RANKING = f"""
WITH {_LATEST}
SELECT row_number() OVER (ORDER BY price_usd DESC, coin) AS position, coin, price_usd, extracted_at FROM latest
"""

RECENT_DAILY_HISTORY = f"""
SELECT {_day('extracted_at')} AS summary_date, coin, min(price_usd) AS min_price, max(price_usd) AS max_price,
       {_mean('sum(price_usd)', 'count(*)')} AS avg_price, coalesce(stddev_samp(price_usd), 0) AS volatility
FROM quotes WHERE coin = 'vorantium' GROUP BY 1, 2 ORDER BY 1 DESC LIMIT 30
"""

ROLLING_ANALYTICS_REFRESH = """
SELECT coin, price_usd, extracted_at,
  CAST(price_usd - lag(price_usd) OVER w AS DOUBLE) / CAST(lag(price_usd) OVER w AS DOUBLE) AS daily_return,
  CAST(sum(price_usd) OVER w7 AS DOUBLE) / count(*) OVER w7 AS ma_7,
  CAST(sum(price_usd) OVER w30 AS DOUBLE) / count(*) OVER w30 AS ma_30,
  coalesce(stddev_samp(price_usd) OVER w7, 0) AS volatility_7,
  coalesce(stddev_samp(price_usd) OVER w30, 0) AS volatility_30
FROM quotes
WINDOW w AS (PARTITION BY coin ORDER BY extracted_at),
       w7 AS (PARTITION BY coin ORDER BY extracted_at ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY coin ORDER BY extracted_at ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

VOLATILITY_RANKING = """
WITH last30 AS (
  SELECT coin, price_usd, extracted_at FROM quotes
  QUALIFY row_number() OVER (PARTITION BY coin ORDER BY extracted_at DESC) <= 30),
s AS (
  SELECT coin, max(extracted_at) AS extracted_at, CAST(sum(price_usd) AS DOUBLE) / count(*) AS ma_30,
         coalesce(stddev_samp(price_usd), 0) AS volatility_30
  FROM last30 GROUP BY coin)
SELECT row_number() OVER (ORDER BY volatility_30 / ma_30 DESC NULLS LAST, coin) AS position, coin, extracted_at,
       ma_30, volatility_30, volatility_30 / ma_30 AS relative_volatility
FROM s ORDER BY volatility_30 / ma_30 DESC NULLS LAST, coin LIMIT 10
"""

COIN_COVERAGE = f"""
SELECT coin, min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
       count(*) AS records_count, count(DISTINCT {_day('extracted_at')}) AS active_days
FROM quotes GROUP BY coin
"""

DRAWDOWN_FROM_PEAK = f"""
WITH a AS (SELECT coin, max(price_usd) AS peak_price, arg_max(price_usd, extracted_at) AS latest_price,
                  max(extracted_at) AS latest_at FROM quotes GROUP BY coin)
SELECT a.coin, a.peak_price,
       (SELECT min(q.extracted_at) FROM quotes q WHERE q.coin = a.coin AND q.price_usd = a.peak_price) AS peak_at,
       a.latest_price, a.latest_at, {_pct('a.latest_price', 'a.peak_price')} AS drawdown_pct
FROM a
"""

LATE_ARRIVALS = f"""
SELECT {_day('extracted_at')} AS event_date, count(*) AS late_rows, count(DISTINCT coin) AS coins,
       max(epoch_us(loaded_at) - epoch_us(extracted_at)) / 3600000000.0 AS max_delay_hours
FROM quotes WHERE epoch_us(loaded_at) - epoch_us(extracted_at) > 3600000000
GROUP BY 1
"""

STALE_SERIES = f"""
WITH {_LATEST}
SELECT coin, extracted_at AS last_extracted_at, price_usd AS last_price,
       (epoch_us(TIMESTAMPTZ '2024-12-21 00:00:00+00') - epoch_us(extracted_at)) / 3600000000.0 AS age_hours
FROM latest
WHERE epoch_us(extracted_at) < epoch_us(TIMESTAMPTZ '2024-12-21 00:00:00+00') - 24 * 3600000000
"""

FETCH_GAPS = """
SELECT coin, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM (SELECT coin, lag(extracted_at) OVER (PARTITION BY coin ORDER BY extracted_at) AS gap_start,
             extracted_at AS gap_end FROM quotes)
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) >= 24 * 3600000000
"""

PRICE_SPIKES = """
SELECT * FROM (
  SELECT coin, extracted_at, price_usd,
         lag(extracted_at) OVER w AS prev_extracted_at, lag(price_usd) OVER w AS prev_price,
         CAST(price_usd - lag(price_usd) OVER w AS DOUBLE) / CAST(lag(price_usd) OVER w AS DOUBLE) AS ret
  FROM quotes WINDOW w AS (PARTITION BY coin ORDER BY extracted_at))
WHERE prev_price IS NOT NULL AND abs(ret) >= 0.5
"""

PRICE_AT_TIME = """
SELECT coin, arg_max(price_usd, extracted_at) AS price_usd, max(extracted_at) AS extracted_at,
       CAST((epoch_us(TIMESTAMPTZ '2024-12-15 00:00:00+00') - epoch_us(max(extracted_at))) // 1000000 AS BIGINT)
         AS age_seconds
FROM quotes WHERE extracted_at <= TIMESTAMPTZ '2024-12-15 00:00:00+00' GROUP BY coin
"""

BUCKET_SUMMARY = f"""
SELECT coin, make_timestamptz(epoch_us(extracted_at) - epoch_us(extracted_at) % 3600000000) AS bucket_start,
       {_summary_cols()}
FROM quotes GROUP BY 1, 2
"""

MOVING_AVERAGE_DAYS = """
SELECT coin, extracted_at, price_usd,
  CAST(sum(price_usd) OVER d7 AS DOUBLE) / count(*) OVER d7 AS ma_7d,
  CAST(sum(price_usd) OVER d30 AS DOUBLE) / count(*) OVER d30 AS ma_30d,
  coalesce(stddev_samp(price_usd) OVER d7, 0) AS volatility_7d,
  coalesce(stddev_samp(price_usd) OVER d30, 0) AS volatility_30d
FROM quotes
WINDOW d7 AS (PARTITION BY coin ORDER BY epoch_us(extracted_at) RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW),
       d30 AS (PARTITION BY coin ORDER BY epoch_us(extracted_at) RANGE BETWEEN 2591999999999 PRECEDING AND CURRENT ROW)
"""

ASOF_PRICE_GRID = """
WITH bounds AS (SELECT coin, min(extracted_at) AS first_at FROM quotes GROUP BY coin),
grid AS (
  SELECT b.coin, g AS grid_us
  FROM bounds b,
       generate_series(epoch_us(TIMESTAMPTZ '2023-01-01 00:00:00+00'),
                       (SELECT epoch_us(max(extracted_at)) FROM quotes), 43200000000) t(g)
  WHERE g >= epoch_us(b.first_at))
SELECT g.coin, make_timestamptz(g.grid_us) AS grid_time,
       (SELECT arg_max(q.price_usd, q.extracted_at) FROM quotes q
         WHERE q.coin = g.coin AND epoch_us(q.extracted_at) <= g.grid_us) AS price_usd,
       (SELECT max(q.extracted_at) FROM quotes q
         WHERE q.coin = g.coin AND epoch_us(q.extracted_at) <= g.grid_us) AS source_time
FROM grid g
"""

WATCHLIST_COVERAGE = """
WITH listed AS (SELECT DISTINCT coin FROM watchlist WHERE vs_currency = 'usd'),
seen AS (SELECT coin, max(extracted_at) AS last_extracted_at FROM quotes GROUP BY coin)
SELECT coalesce(l.coin, s.coin) AS coin, l.coin IS NOT NULL AS on_watchlist, s.coin IS NOT NULL AS in_silver,
       s.last_extracted_at
FROM listed l FULL OUTER JOIN seen s ON l.coin = s.coin
"""

LATEST_MART_DRIFT = f"""
WITH {_LATEST}
SELECT coalesce(m.coin, s.coin) AS coin,
       CASE WHEN m.coin IS NULL THEN 'missing_in_mart' WHEN s.coin IS NULL THEN 'missing_in_silver'
            ELSE 'differs' END AS status,
       m.price_usd AS mart_price, m.extracted_at AS mart_extracted_at,
       s.price_usd AS silver_price, s.extracted_at AS silver_extracted_at
FROM latest_mart m FULL OUTER JOIN latest s ON m.coin = s.coin
WHERE m.coin IS NULL OR s.coin IS NULL OR m.price_usd <> s.price_usd OR m.extracted_at <> s.extracted_at
"""

CHANGES_MART_DRIFT = f"""
WITH {_changes('quotes')}
SELECT coalesce(m.coin, s.coin) AS coin,
       CASE WHEN m.coin IS NULL THEN 'missing_in_mart' WHEN s.coin IS NULL THEN 'missing_in_silver'
            ELSE 'differs' END AS status,
       m.snapshot_time AS mart_snapshot_time, s.snapshot_time AS silver_snapshot_time
FROM changes_mart m FULL OUTER JOIN changes s ON m.coin = s.coin
WHERE m.coin IS NULL OR s.coin IS NULL
   OR m.current_price IS DISTINCT FROM s.current_price OR m.snapshot_time IS DISTINCT FROM s.snapshot_time
   OR m.price_24h_ago IS DISTINCT FROM s.price_24h_ago OR m.price_7d_ago IS DISTINCT FROM s.price_7d_ago
   OR m.price_30d_ago IS DISTINCT FROM s.price_30d_ago
"""

SILVER_KEY_AUDIT = """
SELECT coin, extracted_at, 'null_field' AS violation, CAST(1 AS BIGINT) AS copies FROM quotes
WHERE coin IS NULL OR price_usd IS NULL OR source IS NULL OR extracted_at IS NULL OR loaded_at IS NULL
UNION ALL
SELECT coin, extracted_at, 'not_positive', 1 FROM quotes WHERE price_usd <= 0
UNION ALL
SELECT coin, extracted_at, 'duplicate_key', count(*) FROM quotes GROUP BY coin, extracted_at HAVING count(*) > 1
"""

_DAILY_AVG = f"""daily AS (
  SELECT coin, {_day('extracted_at')} AS summary_date, {_mean('sum(price_usd)', 'count(*)')} AS avg_price,
         arg_max(price_usd, extracted_at) AS close_price
  FROM quotes GROUP BY 1, 2)"""

MARKET_DAILY_BREADTH = f"""
WITH {_DAILY_AVG},
cmp AS (SELECT summary_date, avg_price,
               lag(avg_price) OVER (PARTITION BY coin ORDER BY summary_date) AS prev FROM daily)
SELECT summary_date, count(*) FILTER (WHERE avg_price > prev) AS advancers,
       count(*) FILTER (WHERE avg_price < prev) AS decliners, count(*) FILTER (WHERE avg_price = prev) AS unchanged
FROM cmp GROUP BY summary_date
"""

DAILY_CLOSE_CHANGE = f"""
WITH {_DAILY_AVG},
c AS (SELECT coin, summary_date, close_price,
             lag(close_price) OVER (PARTITION BY coin ORDER BY summary_date) AS prev_close FROM daily)
SELECT coin, summary_date, close_price, prev_close, {_pct('close_price', 'prev_close')} AS change_pct FROM c
"""

COIN_ID_COLLISIONS = """
WITH c AS (SELECT coin, count(*) AS records_count, lower(trim(nfc_normalize(coin))) AS normalized_id
           FROM quotes GROUP BY coin)
SELECT normalized_id, coin, records_count FROM c
WHERE normalized_id IN (SELECT normalized_id FROM c GROUP BY normalized_id HAVING count(*) >= 2)
"""

DUPLICATE_SNAPSHOTS = """
SELECT feed, extracted_at, count(*) AS deliveries, count(DISTINCT snapshot_id) AS distinct_ids,
       count(DISTINCT raw_json) AS distinct_payloads, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM snapshots WHERE extracted_at IS NOT NULL GROUP BY feed, extracted_at HAVING count(*) > 1
"""

# -- snapshot payloads -------------------------------------------------------
# Entries: one per distinct top-level key of an object payload (the last
# occurrence of a repeated key), classified by what member usd holds.
_ENTRIES = """
snap AS (SELECT DISTINCT snapshot_id, feed, extracted_at, received_at, raw_json FROM snapshots),
kinds AS (
  SELECT *, CASE WHEN NOT json_valid(raw_json) THEN 'not_json'
                 WHEN json_type(raw_json) <> 'OBJECT' THEN 'not_object'
                 WHEN json_array_length(json_keys(raw_json)) = 0 THEN 'empty' ELSE 'object' END AS payload_kind
  FROM snap),
raw_entries AS (
  SELECT s.snapshot_id, e.key AS coin, e.value AS entry, e.id AS pos
  FROM kinds s, json_each(s.raw_json) e WHERE s.payload_kind = 'object'),
last_entries AS (
  SELECT * FROM raw_entries QUALIFY row_number() OVER (PARTITION BY snapshot_id, coin ORDER BY pos DESC) = 1),
typed AS (
  SELECT snapshot_id, coin,
    CASE WHEN json_type(entry) <> 'OBJECT' THEN 'not_object'
         WHEN json_type(entry, '$.usd') IS NULL THEN 'missing'
         WHEN json_type(entry, '$.usd') = 'NULL' THEN 'null'
         WHEN json_type(entry, '$.usd') = 'VARCHAR' THEN 'text'
         WHEN json_type(entry, '$.usd') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT') THEN 'number'
         ELSE 'other' END AS kind,
    entry
  FROM last_entries),
entries AS (
  SELECT snapshot_id, coin, kind,
         CASE WHEN kind = 'number' THEN TRY_CAST(json_extract_string(entry, '$.usd') AS DECIMAL(38,18)) END AS price,
         CASE WHEN kind = 'number' THEN TRY_CAST(json_extract_string(entry, '$.usd') AS DOUBLE) END AS dbl
  FROM typed),
judged AS (
  SELECT *, coin <> '' AND kind = 'number' AND dbl > 0 AS valid, round(price, 8) AS rounded FROM entries),
status AS (
  SELECT k.snapshot_id, k.feed, k.extracted_at, k.received_at, k.payload_kind,
    count(j.coin) AS n_entries, count(j.coin) FILTER (WHERE j.valid) AS n_valid,
    CASE WHEN k.payload_kind = 'not_json' THEN 'not_json'
         WHEN k.payload_kind = 'not_object' THEN 'not_object'
         WHEN bool_or(j.kind IN ('not_object', 'text', 'other')) THEN 'bad_entry'
         WHEN bool_or(j.valid AND j.rounded = 0) THEN 'rounds_to_zero'
         WHEN bool_or(j.valid AND (j.rounded IS NULL OR j.rounded >= 1000000000000)) THEN 'overflow'
    END AS fatal_reason
  FROM kinds k LEFT JOIN judged j ON j.snapshot_id = k.snapshot_id
  GROUP BY k.snapshot_id, k.feed, k.extracted_at, k.received_at, k.payload_kind)"""

FLATTEN_SNAPSHOT = f"""
WITH {_ENTRIES}
SELECT snapshot_id, coin, price, kind AS price_kind FROM entries
"""

VALIDATION_COUNTS = f"""
WITH {_ENTRIES}
SELECT snapshot_id, n_entries AS entries, n_valid AS valid, n_entries - n_valid AS rejected,
       fatal_reason IS NOT NULL AS fatal
FROM status
"""

FATAL_SNAPSHOTS = f"""
WITH {_ENTRIES}
SELECT snapshot_id, feed, extracted_at, fatal_reason AS reason FROM status WHERE fatal_reason IS NOT NULL
"""

REJECTED_ROWS = f"""
WITH {_ENTRIES}
SELECT snapshot_id, coin,
  CASE WHEN coin = '' THEN 'empty_coin' WHEN kind IN ('missing', 'null') THEN 'no_price'
       WHEN kind IN ('not_object', 'text', 'other') THEN 'bad_type' ELSE 'not_positive' END AS reason
FROM judged WHERE NOT valid
"""

SELECT_WATCHLIST = f"""
WITH {_ENTRIES}
SELECT snapshot_id, coin, price FROM entries
WHERE coin IN (SELECT coin FROM watchlist WHERE vs_currency = 'usd')
"""

FEED_HEALTH_DAILY = f"""
WITH {_ENTRIES},
rows_per_day AS (
  SELECT feed, {_day('received_at')} AS received_date, count(*) AS n_rows FROM snapshots GROUP BY 1, 2)
SELECT s.feed, {_day('s.received_at')} AS received_date, count(*) AS snapshots,
       max(r.n_rows) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE s.fatal_reason IS NOT NULL) AS fatal,
       count(*) FILTER (WHERE s.payload_kind = 'empty') AS empty,
       coalesce(sum(s.n_valid), 0) AS valid_entries, coalesce(sum(s.n_entries - s.n_valid), 0) AS rejected_entries,
       count(*) FILTER (WHERE s.extracted_at IS NOT NULL
                          AND epoch_us(s.received_at) - epoch_us(s.extracted_at) > 3600000000) AS late
FROM status s JOIN rows_per_day r ON r.feed = s.feed AND r.received_date = {_day('s.received_at')}
GROUP BY 1, 2
"""

# Valid entries of loadable snapshots, stamped, in arrival order.
_CANDIDATES = f"""{_ENTRIES},
cands AS (
  SELECT j.coin, CAST(j.rounded AS DECIMAL(20,8)) AS price_usd, coalesce(s.extracted_at, {RUN_TS}) AS extracted_at,
         s.received_at, s.snapshot_id
  FROM judged j JOIN status s ON s.snapshot_id = j.snapshot_id
  WHERE j.valid AND s.fatal_reason IS NULL),
firsts AS (
  SELECT * FROM cands
  QUALIFY row_number() OVER (PARTITION BY coin, extracted_at ORDER BY received_at, snapshot_id) = 1)"""

TOUCHED_KEYS = f"""
WITH {_CANDIDATES}
SELECT DISTINCT coin, {_day('extracted_at')} AS summary_date FROM cands
"""

_INSERTS = f"""{_CANDIDATES},
inserts AS (
  SELECT f.coin, f.price_usd, 'pricefeed' AS source, f.extracted_at, {RUN_TS} AS loaded_at FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM quotes q WHERE q.coin = f.coin AND q.extracted_at = f.extracted_at))"""

SILVER_LOAD = f"""
WITH {_INSERTS}
SELECT coin, price_usd, source, extracted_at, loaded_at FROM quotes
UNION ALL
SELECT * FROM inserts
"""

MEDALLION_REFRESH = SILVER_LOAD

INSERT_IF_ABSENT = f"""
WITH {_INSERTS}
SELECT * FROM inserts
"""

BRONZE_REPLAY = f"""
WITH {_CANDIDATES}
SELECT coin, price_usd, 'pricefeed' AS source, extracted_at, {RUN_TS} AS loaded_at FROM firsts
"""

REPLAY_PERIOD = f"""
WITH {_CANDIDATES},
period AS (SELECT TIMESTAMPTZ '2024-12-10 00:00:00+00' AS since, TIMESTAMPTZ '2024-12-15 00:00:00+00' AS until)
SELECT coin, price_usd, source, extracted_at, loaded_at FROM quotes, period
WHERE extracted_at < since OR extracted_at >= until
UNION ALL
SELECT coin, price_usd, 'pricefeed', extracted_at, {RUN_TS} FROM firsts, period
WHERE extracted_at >= since AND extracted_at < until
"""

REDELIVERY_CONFLICTS = f"""
WITH {_CANDIDATES},
held AS (
  SELECT c.*, q.price_usd AS quote_price, f.price_usd AS first_price,
         (c.received_at = f.received_at AND c.snapshot_id = f.snapshot_id) AS is_first
  FROM (SELECT DISTINCT * FROM cands) c
  JOIN firsts f ON f.coin = c.coin AND f.extracted_at = c.extracted_at
  LEFT JOIN quotes q ON q.coin = c.coin AND q.extracted_at = c.extracted_at)
SELECT snapshot_id, coin, extracted_at, coalesce(quote_price, first_price) AS kept_price, price_usd AS offered_price
FROM held
WHERE (quote_price IS NOT NULL OR NOT is_first) AND price_usd <> coalesce(quote_price, first_price)
"""

DAILY_SUMMARY_DELTA = f"""
WITH {_INSERTS},
silver AS (SELECT coin, price_usd, extracted_at FROM quotes UNION ALL SELECT coin, price_usd, extracted_at FROM inserts),
touched AS (SELECT DISTINCT coin, {_day('extracted_at')} AS summary_date FROM cands)
SELECT {_day('s.extracted_at')} AS summary_date, s.coin, {_summary_cols('s.price_usd')}
FROM silver s JOIN touched t ON t.coin = s.coin AND t.summary_date = {_day('s.extracted_at')}
GROUP BY 1, 2
"""

ROLLING_ANALYTICS_DELTA = f"""
WITH {_INSERTS},
silver AS (SELECT coin, price_usd, extracted_at FROM quotes UNION ALL SELECT coin, price_usd, extracted_at FROM inserts),
starts AS (SELECT coin, min(extracted_at) AS first_insert FROM inserts GROUP BY coin),
rolled AS (
  SELECT coin, price_usd, extracted_at,
    CAST(price_usd - lag(price_usd) OVER w AS DOUBLE) / CAST(lag(price_usd) OVER w AS DOUBLE) AS daily_return,
    CAST(sum(price_usd) OVER w7 AS DOUBLE) / count(*) OVER w7 AS ma_7,
    CAST(sum(price_usd) OVER w30 AS DOUBLE) / count(*) OVER w30 AS ma_30,
    coalesce(stddev_samp(price_usd) OVER w7, 0) AS volatility_7,
    coalesce(stddev_samp(price_usd) OVER w30, 0) AS volatility_30
  FROM silver
  WINDOW w AS (PARTITION BY coin ORDER BY extracted_at),
         w7 AS (PARTITION BY coin ORDER BY extracted_at ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY coin ORDER BY extracted_at ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT r.* FROM rolled r JOIN starts s ON s.coin = r.coin WHERE r.extracted_at >= s.first_insert
"""

RESUMED_REFRESH = f"""
WITH silver AS ({SILVER_LOAD}),
fresh AS (SELECT {_day('extracted_at')} AS summary_date, coin, {_summary_cols()} FROM silver GROUP BY 1, 2)
SELECT * FROM fresh
UNION ALL
SELECT summary_date, coin, min_price, max_price, avg_price, volatility, records_count
FROM daily_mart ANTI JOIN fresh USING (summary_date, coin)
"""

# Stored marts as they are.
MART_PRICE_RANKING = """
SELECT row_number() OVER (ORDER BY price_usd DESC, coin) AS position, coin, price_usd, extracted_at FROM latest_mart
"""
MART_DAILY_HISTORY = """
SELECT summary_date, coin, min_price, max_price, avg_price, volatility FROM daily_mart
WHERE coin = 'vorantium' ORDER BY summary_date DESC LIMIT 30
"""
MART_TOP_MOVERS = """
SELECT row_number() OVER (ORDER BY change_24h_pct DESC NULLS LAST, coin) AS position, coin, current_price,
       change_24h_pct, change_7d_pct, change_30d_pct
FROM changes_mart QUALIFY position <= 10
"""
QUARANTINE_SUMMARY = f"""
WITH arrived AS (SELECT DISTINCT snapshot_id, {_day('received_at')} AS received_date FROM snapshots),
found AS (
  SELECT snapshot_id, reason, 1 AS entry FROM ({REJECTED_ROWS})
  UNION ALL SELECT snapshot_id, reason, 0 FROM ({FATAL_SNAPSHOTS}))
SELECT received_date, reason, CAST(sum(entry) AS BIGINT) AS rejected_entries, CAST(sum(1 - entry) AS BIGINT) AS fatal_snapshots
FROM found JOIN arrived USING (snapshot_id) GROUP BY 1, 2
"""
SILVER_PARTITION_STATS = f"""
SELECT CAST(date_trunc('month', {_day('extracted_at')}) AS DATE) AS month, count(*) AS records_count,
       count(DISTINCT coin) AS coins, count(*) FILTER (epoch_us(loaded_at) - epoch_us(extracted_at) > 3600000000) AS late_rows
FROM quotes GROUP BY 1
"""
CROSS_RATES = """
WITH base AS (SELECT extracted_at AS base_time, price_usd AS base_price FROM quotes WHERE coin = 'vorantium')
SELECT coin, extracted_at, price_usd, base_price, base_time,
       CASE WHEN base_price > 0 THEN CAST(price_usd AS DOUBLE) / CAST(base_price AS DOUBLE) END AS price_in_base
FROM quotes ASOF LEFT JOIN base ON extracted_at >= base_time
"""
BENCHMARK_BETA = f"""
WITH closes AS (
  SELECT coin, {_day('extracted_at')} AS day, CAST(arg_max(price_usd, extracted_at) AS DOUBLE) AS price FROM quotes GROUP BY 1, 2),
returns AS (
  SELECT now.coin, now.day, now.price / past.price - 1 AS own
  FROM closes now JOIN closes past ON past.coin = now.coin AND past.day = now.day - 1 WHERE past.price > 0),
pairs AS (
  SELECT r.coin, r.own, b.own AS lead FROM returns r JOIN returns b ON b.coin = 'vorantium' AND b.day = r.day),
figures AS (
  SELECT coin, count(*) AS n_days,
         CASE WHEN min(lead) < max(lead) THEN covar_samp(own, lead) / var_samp(lead) END AS beta,
         CASE WHEN min(lead) < max(lead) AND min(own) < max(own) THEN corr(own, lead) END AS correlation
  FROM pairs GROUP BY coin)
SELECT coin, coalesce(n_days, 0) AS n_days, beta, correlation FROM (SELECT DISTINCT coin FROM quotes) LEFT JOIN figures USING (coin)
"""
HISTORY_BACKFILL = f"""
WITH points AS (
  SELECT DISTINCT file_id, coin, received_at, unnest(prices) AS point, generate_subscripts(prices, 1) AS place FROM history),
firsts AS (
  SELECT coin, point.usd AS price_usd, point.priced_at AS extracted_at FROM points
  WHERE coin <> '' AND point.priced_at IS NOT NULL AND point.usd > 0
  QUALIFY row_number() OVER (PARTITION BY coin, point.priced_at ORDER BY received_at, file_id, place) = 1)
SELECT coin, price_usd, source, extracted_at, loaded_at FROM quotes
UNION ALL
SELECT coin, price_usd, 'backfill-import', extracted_at, {RUN_TS} FROM firsts ANTI JOIN quotes USING (coin, extracted_at)
"""

# Query name -> reference SQL.
BY_QUERY = {
    "ingest_snapshots": INGEST_SNAPSHOTS,
    "bronze_archive": BRONZE_ARCHIVE,
    "silver_load": SILVER_LOAD,
    "latest_prices_build": LATEST_PRICES_BUILD,
    "daily_summary_build": DAILY_SUMMARY_BUILD,
    "price_changes_build": PRICE_CHANGES_BUILD,
    "coin_metrics_refresh": COIN_METRICS_REFRESH,
    "rolling_analytics_refresh": ROLLING_ANALYTICS_REFRESH,
    "medallion_refresh": MEDALLION_REFRESH,
    "bronze_replay": BRONZE_REPLAY,
    "price_ranking": PRICE_RANKING,
    "recent_daily_history": RECENT_DAILY_HISTORY,
    "top_movers": TOP_MOVERS,
    "flatten_snapshot": FLATTEN_SNAPSHOT,
    "select_watchlist": SELECT_WATCHLIST,
    "rejected_rows": REJECTED_ROWS,
    "fatal_snapshots": FATAL_SNAPSHOTS,
    "validation_counts": VALIDATION_COUNTS,
    "silver_key_audit": SILVER_KEY_AUDIT,
    "stale_series": STALE_SERIES,
    "fetch_gaps": FETCH_GAPS,
    "late_arrivals": LATE_ARRIVALS,
    "touched_keys": TOUCHED_KEYS,
    "redelivery_conflicts": REDELIVERY_CONFLICTS,
    "duplicate_snapshots": DUPLICATE_SNAPSHOTS,
    "feed_health_daily": FEED_HEALTH_DAILY,
    "coin_coverage": COIN_COVERAGE,
    "bottom_movers": BOTTOM_MOVERS,
    "volatility_ranking": VOLATILITY_RANKING,
    "market_daily_breadth": MARKET_DAILY_BREADTH,
    "daily_close_change": DAILY_CLOSE_CHANGE,
    "drawdown_from_peak": DRAWDOWN_FROM_PEAK,
    "price_at_time": PRICE_AT_TIME,
    "changes_at_time": CHANGES_AT_TIME,
    "asof_price_grid": ASOF_PRICE_GRID,
    "bucket_summary": BUCKET_SUMMARY,
    "moving_average_days": MOVING_AVERAGE_DAYS,
    "watchlist_coverage": WATCHLIST_COVERAGE,
    "latest_mart_drift": LATEST_MART_DRIFT,
    "price_spikes": PRICE_SPIKES,
    "coin_id_collisions": COIN_ID_COLLISIONS,
    "stream_validation_counts": VALIDATION_COUNTS,
    "daily_summary_delta": DAILY_SUMMARY_DELTA,
    "rolling_analytics_delta": ROLLING_ANALYTICS_DELTA,
    "lookback_prices": LOOKBACK_PRICES,
    "changes_mart_drift": CHANGES_MART_DRIFT,
    "insert_if_absent": INSERT_IF_ABSENT,
    "resumed_refresh": RESUMED_REFRESH,
    "history_backfill": HISTORY_BACKFILL,
    "replay_period": REPLAY_PERIOD,
    "mart_price_ranking": MART_PRICE_RANKING,
    "mart_daily_history": MART_DAILY_HISTORY,
    "mart_top_movers": MART_TOP_MOVERS,
    "quarantine_summary": QUARANTINE_SUMMARY,
    "silver_partition_stats": SILVER_PARTITION_STATS,
    "cross_rates": CROSS_RATES,
    "benchmark_beta": BENCHMARK_BETA,
}
