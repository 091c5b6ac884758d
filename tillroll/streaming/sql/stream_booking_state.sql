SELECT reservation_key, version_seq, operator_key, patron_key, product, party_size, price_gross, currency,
       activity_start_utc, is_cancelled, cancelled_at_utc, version_count
FROM reservation_states
