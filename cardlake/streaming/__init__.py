"""Structured Streaming loads: incremental processed transactions and tables kept current from them."""
