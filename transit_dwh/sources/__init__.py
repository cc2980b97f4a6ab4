"""Readers and writers: raw extracts, telemetry messages, warehouse storage, JDBC."""
