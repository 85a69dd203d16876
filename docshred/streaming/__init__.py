"""Structured Streaming jobs over the live queue and the upload folder."""
