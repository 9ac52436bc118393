"""DataFrame operators: message decoding, the ledger, metrics, reports, offsets,
delivery delay."""
