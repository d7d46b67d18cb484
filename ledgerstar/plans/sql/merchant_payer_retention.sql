-- merchant_payer_retention: appended to star_views.sql
, payments AS (
    SELECT orig_account_id AS payer, CAST(date_trunc('week', txn_date) AS DATE) AS week, amount
    FROM scored WHERE is_revenue_bearing AND dest_account_id LIKE 'M%'
),
payers AS (SELECT payer, min(week) AS cohort_week FROM payments GROUP BY payer),
cohorts AS (SELECT cohort_week, count(*) AS cohort_payers FROM payers GROUP BY cohort_week),
last AS (SELECT max(week) AS week FROM payments),
grid AS (
    SELECT cohort_week, cohort_payers, unnest(range(0, (week - cohort_week) // 7 + 1)) AS weeks_later FROM cohorts, last
)
SELECT g.cohort_week, CAST(g.weeks_later AS INTEGER) AS weeks_later, g.cohort_payers, count(DISTINCT p.payer) AS active_payers,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(28,2)) AS revenue,
       CAST((200 * 100 * count(DISTINCT p.payer) + g.cohort_payers) // (2 * g.cohort_payers) AS DOUBLE) / 100 AS retention_pct
FROM grid g LEFT JOIN (SELECT * FROM payments JOIN payers USING (payer)) p
  ON p.cohort_week = g.cohort_week AND p.week = g.cohort_week + CAST(7 * g.weeks_later AS INTEGER)
GROUP BY g.cohort_week, g.weeks_later, g.cohort_payers
