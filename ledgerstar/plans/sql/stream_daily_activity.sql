-- stream_daily_activity: appended to star_views.sql
SELECT activity_date_key, transaction_type_key, transaction_count, total_amount, max_amount,
       fraud_count, fraud_amount, flagged_count
FROM daily
