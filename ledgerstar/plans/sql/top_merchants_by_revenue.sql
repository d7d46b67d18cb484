-- top_merchants_by_revenue: appended to star_views.sql
, per_merchant AS (
    SELECT merchant_account_id, CAST(sum(gross_revenue) AS DECIMAL(28,2)) AS gross_revenue,
           CAST(sum(payment_count) AS BIGINT) AS payment_count, count(*) AS active_days
    FROM revenue GROUP BY merchant_account_id)
, ranked AS (SELECT *, CAST(rank() OVER (ORDER BY gross_revenue DESC) AS INTEGER) AS revenue_rank FROM per_merchant)
SELECT * FROM ranked WHERE revenue_rank <= 10 ORDER BY revenue_rank
