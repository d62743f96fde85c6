"""Readers for the raw feeds and for the keyed table."""
