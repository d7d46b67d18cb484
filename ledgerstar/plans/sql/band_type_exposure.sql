-- band_type_exposure: appended to star_views.sql
, per_group AS (
    SELECT a.activity_band, s.type_code, count(*) AS transactions, count(*) FILTER (WHERE s.is_fraud) AS frauds,
           CAST(coalesce(sum(s.amount) FILTER (WHERE s.is_fraud), 0) AS DECIMAL(28,2)) AS fraud_amount
    FROM scored s JOIN accounts a ON s.orig_account_id = a.account_id GROUP BY a.activity_band, s.type_code)
SELECT *, CAST((2000000 * (frauds) + (transactions)) // NULLIF(2 * (transactions), 0) AS DOUBLE) / 10000 AS fraud_rate_pct FROM per_group
