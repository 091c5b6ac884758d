"""Generic DataFrame operators with no booking-specific logic. None of them sends a large group to a single task."""
