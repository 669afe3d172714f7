"""Operators Spark does not offer directly: distributed NTILE and table constraints."""
