"""Mask personal data for analysts and erase it on request or expiry. Bookings and payments are always retained."""
