-- incremental_fact_append: appended to star_views.sql
SELECT transaction_id AS transaction_key, date_key, type_key AS transaction_type_key, risk_signal_key,
       location_key, amount AS transaction_amount, is_fraud
FROM scored
