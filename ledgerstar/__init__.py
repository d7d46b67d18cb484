"""ledgerstar: a mobile-money transaction warehouse built as Spark DataFrame jobs.

It gates a dirty delivery feed, builds an eight-table star schema (calendar,
transaction types, account history, risk signals, locations, the transaction fact
and two daily rollups), moves the tables in and out of Parquet, audits their
declared rules and runs fraud, revenue and exposure analytics over them, in batch
and as Structured Streaming jobs.
"""

__version__ = "0.1.0"
