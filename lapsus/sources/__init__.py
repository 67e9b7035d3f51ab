"""Declared table schemas, scans and snapshot storage."""
