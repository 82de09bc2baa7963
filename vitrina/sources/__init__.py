"""Table schemas, table loading and request-log decoding."""
