"""Reading the delivered feeds and moving star tables in and out of Parquet."""
