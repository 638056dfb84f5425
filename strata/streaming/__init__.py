"""Structured Streaming landings and continuous Silver loads."""
