-- stream_merchant_revenue: appended to star_views.sql
SELECT activity_date_key, merchant_account_id, payment_count, gross_revenue, max_ticket_value FROM revenue
