-- Star-schema building blocks over the delivered feeds, for DuckDB.
-- Account keys are represented by account ids: every result below depends on
-- keys only through equality, so any one-to-one key gives the same rows.
WITH
deliveries AS (
    SELECT r.*,
           upper(trim(r.type_code)) AS clean_type,
           t.type_key, t.type_name, t.fund_direction, t.counterparty_class,
           t.is_fraud_capable, t.is_revenue_bearing,
           row_number() OVER (PARTITION BY r.transaction_id ORDER BY r.ingested_at) AS arrival
    FROM raw_transactions r
    LEFT JOIN transaction_types t ON upper(trim(r.type_code)) = t.type_code
),
gated AS (
    SELECT *,
           NULLIF(concat_ws(',',
               CASE WHEN arrival > 1 THEN 'DUPLICATE' END,
               CASE WHEN type_key IS NULL THEN 'UNKNOWN_TYPE' END,
               CASE WHEN amount IS NULL OR amount < 0 THEN 'BAD_AMOUNT' END,
               CASE WHEN step IS NULL OR step < 1 OR step > 720 THEN 'BAD_STEP' END,
               CASE WHEN orig_balance_before IS NULL OR orig_balance_after IS NULL
                      OR dest_balance_before IS NULL OR dest_balance_after IS NULL THEN 'MISSING_BALANCE' END,
               CASE WHEN orig_account_id IS NULL OR dest_account_id IS NULL THEN 'MISSING_ACCOUNT' END), '') AS reasons
    FROM deliveries
),
v AS (
    SELECT transaction_id, step, clean_type AS type_code, amount, orig_account_id,
           orig_balance_before, orig_balance_after, dest_account_id, dest_balance_before,
           dest_balance_after, location_id, is_fraud, is_flagged_fraud, ingested_at,
           type_key, type_name, fund_direction, counterparty_class, is_fraud_capable, is_revenue_bearing,
           TIMESTAMP '2024-01-01 00:00:00' + to_hours(step - 1) AS step_ts
    FROM gated WHERE reasons IS NULL
),
measured AS (
    SELECT v.*,
           CAST(year(step_ts) * 1000000 + month(step_ts) * 10000 + day(step_ts) * 100 + hour(step_ts) AS INTEGER) AS date_key,
           CAST(year(step_ts) * 1000000 + month(step_ts) * 10000 + day(step_ts) * 100 AS INTEGER) AS day_key,
           CAST(step_ts AS DATE) AS txn_date,
           CAST(orig_balance_after - orig_balance_before AS DECIMAL(18,2)) AS orig_balance_delta,
           CAST(dest_balance_after - dest_balance_before AS DECIMAL(18,2)) AS dest_balance_delta,
           CAST(CASE WHEN fund_direction = 'IN' THEN (orig_balance_after - orig_balance_before) - amount
                     ELSE (orig_balance_after - orig_balance_before) + amount END AS DECIMAL(18,2)) AS orig_ledger_variance,
           CAST(CASE WHEN fund_direction = 'IN' THEN (dest_balance_after - dest_balance_before) + amount
                     ELSE (dest_balance_after - dest_balance_before) - amount END AS DECIMAL(18,2)) AS dest_ledger_variance,
           CASE WHEN orig_balance_before <> 0
                 AND abs(CAST(amount * 100 AS HUGEINT)) < abs(CAST(orig_balance_before * 100 AS HUGEINT)) * 1000000000 THEN
                CAST(CAST(sign(amount) * sign(orig_balance_before)
                     * ((2 * abs(CAST(amount * 100 AS HUGEINT)) * 1000000 + abs(CAST(orig_balance_before * 100 AS HUGEINT)))
                        // (2 * abs(CAST(orig_balance_before * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(15,6))
           END AS balance_drain_ratio,
           (orig_balance_before > 0 AND orig_balance_after = 0) AS is_account_emptied
    FROM v
),
scored AS (
    SELECT m.*,
           (counterparty_class = 'CUSTOMER' AND dest_ledger_variance <> 0) AS has_receiver_ledger_gap,
           is_account_emptied AS has_account_emptied,
           ((step - 1) % 24 < 6) AS is_off_hours,
           (amount >= 200000.00) AS is_high_value,
           CAST(CASE WHEN counterparty_class = 'CUSTOMER' AND dest_ledger_variance <> 0 THEN 1 ELSE 0 END
                + CASE WHEN is_account_emptied THEN 2 ELSE 0 END
                + CASE WHEN (step - 1) % 24 < 6 THEN 4 ELSE 0 END
                + CASE WHEN amount >= 200000.00 THEN 8 ELSE 0 END AS INTEGER) AS risk_signal_key,
           CAST(CASE WHEN location_id IN (SELECT location_id FROM places) THEN location_id ELSE -1 END AS INTEGER) AS location_key
    FROM measured m
),
risk AS (
    SELECT CAST(k AS INTEGER) AS risk_signal_key,
           (k & 1) <> 0 AS has_receiver_ledger_gap, (k & 2) <> 0 AS has_account_emptied,
           (k & 4) <> 0 AS is_off_hours, (k & 8) <> 0 AS is_high_value,
           CAST(((k & 1) <> 0)::INT + ((k & 2) <> 0)::INT + ((k & 4) <> 0)::INT + ((k & 8) <> 0)::INT AS INTEGER) AS signal_count,
           CAST(CASE WHEN (k & 1) <> 0 THEN 40 ELSE 0 END + CASE WHEN (k & 2) <> 0 THEN 30 ELSE 0 END
                + CASE WHEN (k & 4) <> 0 THEN 10 ELSE 0 END + CASE WHEN (k & 8) <> 0 THEN 20 ELSE 0 END AS INTEGER) AS risk_score
    FROM range(16) t(k)
),
risk_dim AS (
    SELECT *, CASE WHEN risk_score >= 60 THEN 'HIGH' WHEN risk_score >= 30 THEN 'MEDIUM'
                   WHEN risk_score >= 1 THEN 'LOW' ELSE 'NONE' END AS risk_tier,
           NULLIF(concat_ws(',', CASE WHEN has_receiver_ledger_gap THEN 'LEDGER_GAP' END,
                                 CASE WHEN has_account_emptied THEN 'EMPTIED' END,
                                 CASE WHEN is_off_hours THEN 'OFF_HOURS' END,
                                 CASE WHEN is_high_value THEN 'HIGH_VALUE' END), '') AS reason_code_list
    FROM risk
),
dates AS (
    SELECT CAST(s AS INTEGER) AS step_number, TIMESTAMP '2024-01-01 00:00:00' + to_hours(s - 1) AS ts
    FROM range(1, (SELECT max(step) FROM v) + 1) t(s)
),
date_dim AS (
    SELECT CAST(year(ts) * 1000000 + month(ts) * 10000 + day(ts) * 100 + hour(ts) AS INTEGER) AS date_key,
           CAST(ts AS DATE) AS calendar_date, CAST(hour(ts) AS INTEGER) AS hour_of_day,
           CAST(year(ts) AS INTEGER) AS year_number, CAST(weekofyear(ts) AS INTEGER) AS week_of_year
    FROM dates
),
roles AS (
    SELECT orig_account_id AS account_id, 1 AS sent, 0 AS received, amount, step FROM v
    UNION ALL
    SELECT dest_account_id, 0, 1, amount, step FROM v
),
accounts AS (
    SELECT account_id, sum(sent) + sum(received) AS total,
           CASE WHEN sum(sent) + sum(received) >= 40 THEN 'HIGH' WHEN sum(sent) + sum(received) >= 10 THEN 'MEDIUM'
                WHEN sum(sent) + sum(received) >= 2 THEN 'LOW' ELSE 'SINGLE' END AS activity_band,
           CASE WHEN account_id LIKE 'M%' THEN 'MERCHANT' ELSE 'CUSTOMER' END AS account_class
    FROM roles GROUP BY account_id
),
ranked_amounts AS (
    SELECT day_key, type_key, CAST(amount * 100 AS HUGEINT) AS cents,
           row_number() OVER (PARTITION BY day_key, type_key ORDER BY amount) AS pos,
           count(*) OVER (PARTITION BY day_key, type_key) AS n
    FROM scored
),
medians AS (
    SELECT day_key, type_key,
           CAST(CAST((sum(cents) + 1) // 2 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS median_amount
    FROM ranked_amounts WHERE pos = (n + 1) // 2 OR pos = n // 2 + 1
    GROUP BY day_key, type_key
),
daily AS (
    SELECT day_key AS activity_date_key, type_key AS transaction_type_key,
           count(*) AS transaction_count,
           CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount,
           max(amount) AS max_amount,
           count(DISTINCT orig_account_id) AS distinct_orig_accounts,
           count(DISTINCT dest_account_id) AS distinct_dest_accounts,
           count(*) FILTER (WHERE is_fraud) AS fraud_count,
           CAST(coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(18,2)) AS fraud_amount,
           count(*) FILTER (WHERE is_flagged_fraud) AS flagged_count
    FROM scored GROUP BY day_key, type_key
),
revenue AS (
    SELECT day_key AS activity_date_key, dest_account_id AS merchant_account_id,
           count(*) AS payment_count, CAST(sum(amount) AS DECIMAL(18,2)) AS gross_revenue,
           max(amount) AS max_ticket_value, count(DISTINCT orig_account_id) AS distinct_payers
    FROM scored WHERE is_revenue_bearing AND dest_account_id LIKE 'M%'
    GROUP BY day_key, dest_account_id
)
