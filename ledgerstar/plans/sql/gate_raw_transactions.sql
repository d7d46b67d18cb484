-- gate_raw_transactions: appended to star_views.sql
SELECT transaction_id, ingested_at, reasons IS NULL AS accepted, reasons FROM gated
