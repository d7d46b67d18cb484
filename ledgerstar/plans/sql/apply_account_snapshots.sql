-- apply_account_snapshots: appended to account_history_views.sql
SELECT * FROM history
