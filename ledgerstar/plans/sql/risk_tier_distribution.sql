-- risk_tier_distribution: appended to star_views.sql
, per_tier AS (
    SELECT r.risk_tier, count(*) AS transactions, count(*) FILTER (WHERE s.is_fraud) AS frauds,
           CAST(sum(s.amount) AS DECIMAL(28,2)) AS total_amount,
           CAST(coalesce(sum(s.amount) FILTER (WHERE s.is_fraud), 0) AS DECIMAL(28,2)) AS fraud_amount
    FROM scored s JOIN risk_dim r USING (risk_signal_key) GROUP BY r.risk_tier)
SELECT risk_tier, transactions, frauds, total_amount, fraud_amount, CAST((2000000 * (frauds) + (transactions)) // NULLIF(2 * (transactions), 0) AS DOUBLE) / 10000 AS fraud_rate_pct FROM per_tier
