-- ingest_raw_stream: appended to star_views.sql
SELECT transaction_id, step, type_code, amount, is_fraud FROM v
