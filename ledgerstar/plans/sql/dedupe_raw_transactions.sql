-- dedupe_raw_transactions: appended to star_views.sql
SELECT transaction_id, step, type_code, amount, orig_account_id, orig_balance_before, orig_balance_after,
       dest_account_id, dest_balance_before, dest_balance_after, location_id, is_fraud, is_flagged_fraud, ingested_at
FROM deliveries WHERE arrival = 1
