WITH delivered AS (
    SELECT 'reservation_versions' AS tbl, concat(reservation_key, '-', version_seq) AS source_id, landed_at,
           json_merge_patch(to_json(r), '{"landed_at": null}') AS content
    FROM reservation_versions r
    UNION ALL
    SELECT 'settlements', concat(site_no, '-', settle_no), landed_at,
           json_merge_patch(to_json(s), '{"landed_at": null}')
    FROM settlements s
),
disputed AS (
    SELECT tbl, source_id, count(DISTINCT content) AS variants, count(*) AS raw_rows,
           min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM delivered
    GROUP BY tbl, source_id
    HAVING variants > 1
),
cells AS (
    SELECT tbl, source_id, content, unnest(json_keys(content)) AS name
    FROM delivered JOIN disputed USING (tbl, source_id)
),
differing AS (
    SELECT tbl, source_id, name FROM cells GROUP BY ALL HAVING count(DISTINCT [content ->> name]) > 1
)
SELECT tbl, source_id, variants, raw_rows, string_agg(name, ',' ORDER BY name) AS differing_columns,
       first_landed_at, last_landed_at
FROM disputed JOIN differing USING (tbl, source_id)
GROUP BY ALL
