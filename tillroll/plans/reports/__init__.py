"""Business reports on takings, demand, people and booking history. Dates and hours are in the venue's local time."""
