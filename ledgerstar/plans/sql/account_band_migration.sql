-- account_band_migration: appended to account_history_views.sql
, pairs AS (
    SELECT account_id, lag(activity_band) OVER w AS from_band, activity_band AS to_band,
           lag(effective_from_date) OVER w AS previous
    FROM history WINDOW w AS (PARTITION BY account_id ORDER BY effective_from_date))
SELECT from_band, to_band, count(*) AS changes, count(DISTINCT account_id) AS accounts
FROM pairs WHERE previous IS NOT NULL GROUP BY from_band, to_band
