-- audit_scd2: appended to account_history_views.sql
, per_account AS (SELECT account_id, count(*) FILTER (WHERE is_current_row) AS c FROM history GROUP BY account_id)
, paired AS (SELECT effective_from_date, lag(effective_to_date) OVER (PARTITION BY account_id ORDER BY effective_from_date) AS prev_to FROM history)
SELECT 'dim_account' AS table_name, 'scd2:current_rows' AS rule, (SELECT count(*) FROM per_account WHERE c <> 1) AS violation_count
UNION ALL SELECT 'dim_account', 'scd2:overlap', (SELECT count(*) FROM paired WHERE prev_to IS NOT NULL AND effective_from_date <= prev_to)
UNION ALL SELECT 'dim_account', 'scd2:inverted', (SELECT count(*) FROM history WHERE effective_to_date < effective_from_date)
