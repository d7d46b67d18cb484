-- daily_fraud_exposure: appended to star_views.sql
, per_day AS (
    SELECT d.calendar_date, CAST(sum(a.transaction_count) AS BIGINT) AS transactions, CAST(sum(a.fraud_count) AS BIGINT) AS frauds,
           CAST(sum(a.fraud_amount) AS DECIMAL(28,2)) AS fraud_amount, CAST(sum(a.flagged_count) AS BIGINT) AS flagged
    FROM daily a JOIN date_dim d ON a.activity_date_key = d.date_key GROUP BY d.calendar_date)
SELECT *, CAST((200000000 * (frauds) + (transactions)) // NULLIF(2 * (transactions), 0) AS DOUBLE) / 1000000 AS fraud_rate_pct FROM per_day ORDER BY calendar_date
