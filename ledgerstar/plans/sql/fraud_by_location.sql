-- fraud_by_location: appended to star_views.sql
, per_country AS (
    SELECT p.country_code, p.country_name, count(*) AS transactions, count(*) FILTER (WHERE s.is_fraud) AS frauds,
           CAST(coalesce(sum(s.amount) FILTER (WHERE s.is_fraud), 0) AS DECIMAL(28,2)) AS fraud_amount
    FROM scored s LEFT JOIN places p ON s.location_key = p.location_id GROUP BY p.country_code, p.country_name)
SELECT *, CAST((2000000 * (frauds) + (transactions)) // NULLIF(2 * (transactions), 0) AS DOUBLE) / 10000 AS fraud_rate_pct FROM per_country
