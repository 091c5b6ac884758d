"""The conformed star schema for both platforms."""
