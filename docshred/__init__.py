"""Shred nested XML messages into linked, content-keyed tables with Spark."""
