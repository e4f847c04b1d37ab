"""Readers and writers at the edges of the store: landed feeds, raw bodies, HTTP, JDBC."""
