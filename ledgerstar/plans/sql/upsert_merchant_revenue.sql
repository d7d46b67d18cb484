-- upsert_merchant_revenue: appended to star_views.sql
SELECT activity_date_key, merchant_account_id, CAST(payment_count AS INTEGER) AS payment_count, gross_revenue,
       CAST(CAST((2 * CAST(gross_revenue * 100 AS HUGEINT) + payment_count) // (2 * payment_count) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_ticket_value,
       max_ticket_value, CAST(distinct_payers AS INTEGER) AS distinct_payers
FROM revenue
