"""Composite flows and packaged jobs."""
