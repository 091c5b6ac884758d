"""Staging layer: cast, deduplicate and clean each raw feed. All source-specific handling belongs here."""
