-- activity_band_exposure_history: appended to star_views.sql and account_history_views.sql
, matched AS (
    SELECT h.activity_band, s.orig_account_id, s.is_fraud
    FROM scored s JOIN history h ON s.orig_account_id = h.account_id
    WHERE h.is_current_row AND h.effective_from_date <= s.txn_date AND s.txn_date <= h.effective_to_date)
, per_band AS (
    SELECT activity_band, count(DISTINCT orig_account_id) AS accounts, count(*) FILTER (WHERE is_fraud) AS fraud_txn_count,
           count(*) AS transactions
    FROM matched GROUP BY activity_band)
SELECT activity_band, accounts, fraud_txn_count, CAST((2000000 * (fraud_txn_count) + (transactions)) // NULLIF(2 * (transactions), 0) AS DOUBLE) / 10000 AS fraud_rate_pct
FROM per_band ORDER BY fraud_rate_pct DESC
