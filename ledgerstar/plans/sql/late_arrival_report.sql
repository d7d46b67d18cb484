-- late_arrival_report: appended to star_views.sql
, lateness AS (
    SELECT epoch_us(ingested_at) - epoch_us(TIMESTAMP '2024-01-01 00:00:00' + to_hours(step - 1)) AS late_us
    FROM raw_transactions WHERE step BETWEEN 1 AND 720)
, bucketed AS (
    SELECT CASE WHEN late_us < 0 THEN 'early' WHEN late_us < 3600000000 THEN 'within_1h'
                WHEN late_us < 86400000000 THEN '1h_to_1d' WHEN late_us < 604800000000 THEN '1d_to_7d'
                ELSE 'over_7d' END AS bucket, late_us
    FROM lateness)
, per_bucket AS (SELECT bucket, count(*) AS deliveries, max(late_us) AS max_us FROM bucketed GROUP BY bucket)
SELECT bucket, deliveries, CAST((20000 * (deliveries) + ((SELECT count(*) FROM bucketed))) // NULLIF(2 * ((SELECT count(*) FROM bucketed)), 0) AS DOUBLE) / 100 AS share_pct,
       CAST(max_us AS DOUBLE) / 3600000000.0 AS max_lateness_hours
FROM per_bucket
