-- build_star_schema: appended to star_views.sql
, star_counts AS (
    SELECT 'dim_date' AS table_name, (SELECT count(*) FROM date_dim) AS row_count
    UNION ALL SELECT 'dim_transaction_type', (SELECT count(DISTINCT type_key) FROM v)
    UNION ALL SELECT 'dim_account', (SELECT count(*) FROM accounts)
    UNION ALL SELECT 'dim_risk_signal', (SELECT count(*) FROM risk_dim)
    UNION ALL SELECT 'dim_location', (SELECT count(*) + 1 FROM places)
    UNION ALL SELECT 'fact_transaction', (SELECT count(*) FROM v)
    UNION ALL SELECT 'fact_daily_financial_activity', (SELECT count(*) FROM daily)
    UNION ALL SELECT 'fact_merchant_revenue', (SELECT count(*) FROM revenue))
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM star_counts
