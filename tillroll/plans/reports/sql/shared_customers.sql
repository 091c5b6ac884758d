SELECT unnest(['people who booked in 2025', 'booked at more than one venue', 'booked on both Hopscotch and Apex'])
           AS metric,
       unnest([count(*), count(nullif(venues_all > 1, false)), count(nullif(platforms_all > 1, false))])
           AS incl_cancelled,
       unnest([count(nullif(venues_live > 0, false)), count(nullif(venues_live > 1, false)),
               count(nullif(platforms_live > 1, false))]) AS excl_cancelled
FROM person_reach
