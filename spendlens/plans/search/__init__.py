"""Paid search performance reporting and budget optimization."""
