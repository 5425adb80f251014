"""Readers for the project tables and typed scans of the raw weather feed."""
