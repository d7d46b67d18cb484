-- stream_hourly_signal_counts: appended to star_views.sql
SELECT step, count(*) AS transactions, count(*) FILTER (WHERE has_receiver_ledger_gap) AS ledger_gap,
       count(*) FILTER (WHERE has_account_emptied) AS emptied, count(*) FILTER (WHERE is_off_hours) AS off_hours,
       count(*) FILTER (WHERE is_high_value) AS high_value, count(*) FILTER (WHERE is_fraud) AS frauds
FROM scored GROUP BY step
