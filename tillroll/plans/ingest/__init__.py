"""Ingestion of unmodified deliveries into the raw layer, rejecting those that would break downstream processing."""
