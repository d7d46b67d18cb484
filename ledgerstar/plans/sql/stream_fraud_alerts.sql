-- stream_fraud_alerts: appended to star_views.sql
SELECT s.transaction_id, s.step, s.risk_signal_key, r.risk_score, r.risk_tier, r.reason_code_list
FROM scored s JOIN risk_dim r USING (risk_signal_key) WHERE s.risk_signal_key <> 0
