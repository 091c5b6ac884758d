"""Data quality checks, and the quality gates that block failing builds or venues from being published."""
