"""Column-level functions: text parsers and the JSON message codec."""
