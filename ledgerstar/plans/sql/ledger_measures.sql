-- ledger_measures: appended to star_views.sql
SELECT transaction_id, orig_balance_delta, dest_balance_delta, orig_ledger_variance, dest_ledger_variance,
       balance_drain_ratio, is_account_emptied
FROM scored
