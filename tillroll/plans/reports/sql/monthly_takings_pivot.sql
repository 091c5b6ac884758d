WITH cells AS (SELECT * REPLACE ('m_' || replace(month, '-', '_') AS month) FROM monthly_net_takings)
SELECT *, CAST(row_number() OVER (ORDER BY platform, venue_name NULLS LAST) AS INTEGER) AS position
FROM cells PIVOT (
    max(net_takings_usd) FOR month IN (m_2025_01, m_2025_02, m_2025_03, m_2025_04, m_2025_05, m_2025_06,
                                       m_2025_07, m_2025_08, m_2025_09, m_2025_10, m_2025_11, m_2025_12)
)
