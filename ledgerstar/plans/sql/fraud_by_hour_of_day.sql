-- fraud_by_hour_of_day: appended to star_views.sql
, per_hour AS (
    SELECT d.hour_of_day, count(*) AS transactions, count(*) FILTER (WHERE s.is_fraud) AS frauds,
           CAST(coalesce(sum(s.amount) FILTER (WHERE s.is_fraud), 0) AS DECIMAL(28,2)) AS fraud_amount
    FROM scored s JOIN date_dim d USING (date_key) GROUP BY d.hour_of_day)
SELECT *, CAST((2000000 * (frauds) + (transactions)) // NULLIF(2 * (transactions), 0) AS DOUBLE) / 10000 AS fraud_rate_pct FROM per_hour ORDER BY hour_of_day
