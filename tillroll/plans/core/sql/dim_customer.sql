SELECT md5(format(customer_recipe, venue_no, customer_no)) AS customer_key, platform,
       md5(format(venue_recipe, venue_no)) AS venue_key, format(id_recipe, venue_no, customer_no) AS source_customer_id,
       email, first_name, last_name, registered_at_utc,
       md5(coalesce('email|' || email, 'unmatched|' || customer_key)) AS person_key
FROM stage_customers
JOIN (VALUES ('hopscotch', 'hopscotch|operator|{0}', 'hopscotch|patron|{1}', '{1}'),
             ('apex', 'apex|site|{0}', 'apex|site={0}|profile|{1}', '{0}-{1}')
     ) recipes(platform, venue_recipe, customer_recipe, id_recipe) USING (platform)
