"""Data sources: stored tables, message streams and the JSON records in message payloads."""
