"""DuckDB reference queries for the ``polling`` jobs."""

from dipstick.plans.shared_sql import NOW, floor_to_quarter_hour, seconds

POLL_GAPS = f"""
SELECT site_id, last_heard, next_heard, {seconds("last_heard", f"coalesce(next_heard, {NOW})")} AS gap_seconds
FROM (SELECT *, lead(last_heard) OVER (PARTITION BY site_id ORDER BY last_heard) AS next_heard
      FROM (SELECT DISTINCT site_id, last_updated AS last_heard FROM log_inventory WHERE last_updated <= {NOW}))
JOIN site_master USING (site_id)
WHERE coalesce(next_heard, {NOW})
      > last_heard + to_minutes(CASE WHEN push_frequency >= 1 THEN push_frequency + 2 ELSE 17 END)
"""

SITE_POLL_AVAILABILITY = f"""
WITH heard AS (
    SELECT DISTINCT site_id, CAST(last_updated AS DATE) AS poll_date, {floor_to_quarter_hour("last_updated")} AS polled
    FROM log_inventory WHERE last_updated <= {NOW})
SELECT site_id, poll_date, CASE WHEN poll_date = CAST({NOW} AS DATE) THEN 57 ELSE 96 END AS intervals,
       CAST(count(polled) AS INT) AS intervals_heard, intervals_heard / intervals AS availability
FROM (SELECT site_id, unnest((SELECT list(DISTINCT poll_date) FROM heard)) AS poll_date FROM site_master)
LEFT JOIN heard USING (site_id, poll_date) GROUP BY site_id, poll_date
"""

GAUGE_CLOCK_DRIFT = f"""
SELECT site_id, poll_date, len(lags) AS polls, lags[1] AS min_lag, lags[(polls + 1) // 2] AS median_lag,
       lags[-1] AS max_lag, abs(median_lag) > 17 * 60 AS drifting
FROM (SELECT site_id, CAST(last_updated AS DATE) AS poll_date,
             list_sort(list({seconds("date_time", "last_updated")})) AS lags
      FROM (SELECT DISTINCT site_id, last_updated, date_time FROM log_inventory)
      WHERE site_id IS NOT NULL AND last_updated IS NOT NULL AND date_time IS NOT NULL GROUP BY ALL)
"""
