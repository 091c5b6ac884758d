"""Freshness, volume anomaly and reconciliation monitoring across hundreds of tenants."""
