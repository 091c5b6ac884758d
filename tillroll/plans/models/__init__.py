"""Models trained on the star schema. Data is aggregated in one pass, and iterative fitting runs on the aggregates."""
