"""Identity resolution: audit the one-person-per-email rule and link the records that email alone can't."""
