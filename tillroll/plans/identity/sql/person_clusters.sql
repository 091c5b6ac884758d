-- Each record passes its label on to linked records until no label can be lowered.
WITH RECURSIVE ties AS (
    SELECT customer_key, unnest([email, venue_key || ' ' || name]) AS tie, unnest(['email', 'name']) AS kind
    FROM named_customers
),
hubs AS (
    SELECT customer_key AS spoke, min(customer_key) OVER (PARTITION BY kind, tie) AS hub FROM ties WHERE tie IS NOT NULL
),
links(here, there) AS (SELECT spoke, hub FROM hubs UNION SELECT hub, spoke FROM hubs),
labels(customer_key, cluster_key) USING KEY (customer_key) AS (
    SELECT customer_key, customer_key FROM dim_customer
    UNION ALL
    SELECT there, min(passed.cluster_key)
    FROM labels passed
    JOIN links ON here = passed.customer_key
    JOIN recurring.labels held ON held.customer_key = there AND passed.cluster_key < held.cluster_key
    GROUP BY there
)
SELECT customer_key, person_key, cluster_key, count(*) OVER cluster AS cluster_records,
       count(DISTINCT person_key) OVER cluster AS cluster_people
FROM dim_customer JOIN labels USING (customer_key)
WINDOW cluster AS (PARTITION BY cluster_key)
