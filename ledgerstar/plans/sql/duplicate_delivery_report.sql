-- duplicate_delivery_report: appended to star_views.sql
SELECT transaction_id, count(*) AS deliveries, count(DISTINCT ingested_at) AS distinct_arrivals,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT (step, type_code, amount, orig_account_id, orig_balance_before, orig_balance_after,
                       dest_account_id, dest_balance_before, dest_balance_after, location_id, is_fraud,
                       is_flagged_fraud)) > 1 AS conflicting
FROM raw_transactions GROUP BY transaction_id HAVING count(*) > 1
