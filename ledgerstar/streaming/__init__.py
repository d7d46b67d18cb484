"""Structured Streaming jobs over the raw delivery feed: a restartable gate with
exactly-once sinks for the valid ledger, quarantine, rollups and fraud alerts."""
