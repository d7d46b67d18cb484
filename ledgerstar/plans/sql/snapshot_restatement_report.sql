-- standalone: snapshot rows restated by a later extract
SELECT account_id, snapshot_date, count(*) AS versions, min(extracted_at) AS first_extracted_at,
       max(extracted_at) AS last_extracted_at,
       CAST(arg_max(total_txn_count, extracted_at) - arg_min(total_txn_count, extracted_at) AS INTEGER) AS count_change
FROM (SELECT DISTINCT * FROM account_snapshots)
GROUP BY account_id, snapshot_date HAVING count(*) > 1
