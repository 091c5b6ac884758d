-- Customer records with the name by which they are compared.
SELECT *, IF(first_name != '' AND last_name != '', lower(first_name || ' ' || last_name), NULL) AS name
FROM dim_customer
