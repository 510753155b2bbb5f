"""Outputs: tables with declared schemas, upserts, text files and audit copies."""
