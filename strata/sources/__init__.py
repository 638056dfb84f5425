"""Connectors: order messages, landing files, REST responses and layer tables."""
