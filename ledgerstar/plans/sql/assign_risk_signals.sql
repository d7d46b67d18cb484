-- assign_risk_signals: appended to star_views.sql
SELECT transaction_id, has_receiver_ledger_gap, has_account_emptied, is_off_hours, is_high_value, risk_signal_key
FROM scored
