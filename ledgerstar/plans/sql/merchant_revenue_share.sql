-- merchant_revenue_share: appended to star_views.sql
, per_day AS (
    SELECT d.calendar_date, CAST(sum(r.gross_revenue) AS DECIMAL(28,2)) AS daily_revenue,
           max(r.gross_revenue) AS top_merchant_revenue, count(*) AS merchants
    FROM revenue r JOIN date_dim d ON r.activity_date_key = d.date_key GROUP BY d.calendar_date)
SELECT calendar_date, daily_revenue, top_merchant_revenue,
       CAST((2 * 10000 * CAST(top_merchant_revenue * 100 AS HUGEINT) + CAST(daily_revenue * 100 AS HUGEINT))
            // NULLIF(2 * CAST(daily_revenue * 100 AS HUGEINT), 0) AS DOUBLE) / 100 AS top_share_pct,
       merchants
FROM per_day
