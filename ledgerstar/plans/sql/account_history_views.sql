-- standalone: account history from the weekly snapshots, for DuckDB.
WITH
latest AS (
    SELECT *, row_number() OVER (PARTITION BY account_id, snapshot_date ORDER BY extracted_at DESC) AS pick
    FROM account_snapshots
),
applied AS (
    SELECT account_id, snapshot_date, upper(trim(account_class)) AS account_class,
           upper(trim(activity_band)) AS activity_band, total_txn_count
    FROM latest
    WHERE pick = 1 AND upper(trim(account_class)) IN ('CUSTOMER', 'MERCHANT')
      AND upper(trim(activity_band)) IN ('SINGLE', 'LOW', 'MEDIUM', 'HIGH')
),
flagged AS (
    SELECT *, CASE WHEN lag(account_class) OVER w IS NULL
                     OR lag(account_class) OVER w <> account_class
                     OR lag(activity_band) OVER w <> activity_band THEN 1 ELSE 0 END AS opens
    FROM applied WINDOW w AS (PARTITION BY account_id ORDER BY snapshot_date)
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY account_id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS version
    FROM flagged
),
versions AS (
    SELECT account_id, version, min(snapshot_date) AS effective_from_date,
           arg_min(account_class, snapshot_date) AS account_class, arg_min(activity_band, snapshot_date) AS activity_band,
           arg_max(total_txn_count, snapshot_date) AS total_txn_count
    FROM numbered GROUP BY account_id, version
),
history AS (
    SELECT account_id, account_class, activity_band, CAST(total_txn_count AS INTEGER) AS total_txn_count,
           effective_from_date,
           coalesce(CAST(lead(effective_from_date) OVER w - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS effective_to_date,
           lead(effective_from_date) OVER w IS NULL AS is_current_row
    FROM versions WINDOW w AS (PARTITION BY account_id ORDER BY effective_from_date)
)
