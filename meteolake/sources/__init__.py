"""Connectors at the edges: CSV snapshots, JDBC databases and the remote weather service."""
