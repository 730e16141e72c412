"""Readers for the input tables and for the raw files that suppliers and buyers send."""
