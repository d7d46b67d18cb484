-- account_velocity_features: appended to star_views.sql, with each transaction against every earlier one
SELECT r.transaction_id,
       (SELECT count(*) FROM v e WHERE e.orig_account_id = r.orig_account_id AND e.step BETWEEN r.step - 24 AND r.step - 1) AS sent_count_24h,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) FROM v e
        WHERE e.orig_account_id = r.orig_account_id AND e.step BETWEEN r.step - 24 AND r.step - 1) AS sent_amount_24h,
       r.step - (SELECT max(step) FROM v e WHERE e.orig_account_id = r.orig_account_id AND e.step < r.step) AS hours_since_last_sent,
       (SELECT count(*) FROM v e WHERE e.orig_account_id = r.orig_account_id AND e.dest_account_id = r.dest_account_id AND e.step < r.step) = 0 AS is_new_receiver,
       (SELECT count(*) FROM v e WHERE e.dest_account_id = r.dest_account_id AND e.step BETWEEN r.step - 24 AND r.step - 1) AS received_count_24h
FROM v r
