"""Readers for XML folders, the queue feed and the landed tables."""
