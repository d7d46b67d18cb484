-- quarantine_summary: appended to star_views.sql
, rejected AS (SELECT transaction_id, ingested_at, unnest(string_split(reasons, ',')) AS reason FROM gated WHERE reasons IS NOT NULL)
SELECT reason, count(*) AS deliveries, count(DISTINCT transaction_id) AS transactions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM rejected GROUP BY reason
