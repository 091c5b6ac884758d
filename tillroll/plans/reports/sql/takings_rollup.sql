SELECT MAP {0: 'venue_month', 1: 'venue', 2: 'platform_month', 3: 'platform', 6: 'month', 7: 'total'}
           [CAST(grouping(platform, venue_name, month) AS INTEGER)] AS grain,
       platform, venue_name, month, sum(net_takings_usd) AS net_takings_usd
FROM monthly_net_takings
GROUP BY ROLLUP (platform, venue_name), ROLLUP (month)
