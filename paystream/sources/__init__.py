"""Reading and writing the topic, the ledger and the metrics table."""
