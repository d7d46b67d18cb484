-- trace_transfer_cash_outs: appended to star_views.sql
SELECT t.transaction_id, t.dest_account_id AS receiver_account_id, t.amount AS transfer_amount,
       count(*) AS cash_out_count, CAST(sum(c.amount) AS DECIMAL(28,2)) AS cash_out_amount, min(c.step - t.step) AS hours_to_first_cash_out
FROM v t JOIN v c ON c.orig_account_id = t.dest_account_id AND c.step BETWEEN t.step AND t.step + 24
WHERE t.type_code = 'TRANSFER' AND c.type_code = 'CASH_OUT'
GROUP BY ALL
