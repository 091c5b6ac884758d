"""Labels that identify the two source platforms in every conformed table."""

# Operators with versioned reservations, UTC timestamps and unsigned money movements.
RESERVATION_PLATFORM = "hopscotch"

# Sites with one row per ticket, local timestamps, signed settlements and IDs that are unique only within a site.
TICKET_PLATFORM = "apex"
