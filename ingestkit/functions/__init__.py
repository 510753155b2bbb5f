"""Column expressions: strict decoding, row formatting and time buckets."""
