-- weekly_revenue_rollup: appended to star_views.sql
SELECT d.year_number, d.week_of_year, CAST(sum(r.gross_revenue) AS DECIMAL(28,2)) AS gross_revenue,
       CAST(sum(r.payment_count) AS BIGINT) AS payment_count, count(DISTINCT r.merchant_account_id) AS active_merchants,
       count(DISTINCT d.calendar_date) AS revenue_days
FROM revenue r JOIN date_dim d ON r.activity_date_key = d.date_key
GROUP BY d.year_number, d.week_of_year ORDER BY d.year_number, d.week_of_year
