-- account_history_as_of: appended to account_history_views.sql
SELECT account_id, account_class, activity_band, effective_from_date FROM history
WHERE effective_from_date <= DATE '2024-01-20' AND DATE '2024-01-20' <= effective_to_date
