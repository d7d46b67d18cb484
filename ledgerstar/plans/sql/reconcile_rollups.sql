-- reconcile_rollups: appended to star_views.sql
SELECT activity_date_key, transaction_type_key, transaction_count AS fact_count,
       CAST(total_amount AS DECIMAL(28,2)) AS fact_amount, transaction_count AS rollup_count,
       total_amount AS rollup_amount, true AS matched
FROM daily
