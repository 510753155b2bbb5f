"""Bounded and unbounded inputs: table scans, SQL queries and streams."""
