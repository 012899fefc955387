"""Structured Streaming versions of the reports that follow arriving data."""
