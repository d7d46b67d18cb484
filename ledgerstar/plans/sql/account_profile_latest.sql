-- standalone: each account's latest delivered profile
SELECT account_id, snapshot_date, upper(trim(account_class)) AS account_class, upper(trim(activity_band)) AS activity_band,
       total_txn_count, total_txn_amount
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY snapshot_date DESC, extracted_at DESC) AS pick
      FROM account_snapshots)
WHERE pick = 1
