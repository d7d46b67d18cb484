-- ledger_gap_report: appended to star_views.sql
SELECT day_key AS activity_date_key, type_key AS transaction_type_key, count(*) AS transactions,
       count(*) FILTER (WHERE orig_ledger_variance <> 0) AS orig_gap_rows,
       count(*) FILTER (WHERE dest_ledger_variance <> 0) AS dest_gap_rows,
       CAST(sum(abs(dest_ledger_variance)) AS DECIMAL(28,2)) AS abs_dest_variance,
       count(*) FILTER (WHERE is_account_emptied) AS emptied_rows
FROM scored GROUP BY day_key, type_key
