"""Readers of the landed tables, the message log and the feed."""
