-- standalone: the staging table holds every delivery exactly as often as delivered
SELECT * FROM raw_transactions
