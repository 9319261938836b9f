-- Which stock snapshots end one of the last seven days, four weeks or six months.
WITH snapshots AS (
    SELECT captured_at, captured_at AT TIME ZONE 'UTC' AS utc, count(*) AS row_count FROM existencias GROUP BY ALL
)
SELECT *, daily OR weekly OR monthly AS kept
FROM (
    SELECT captured_at, row_count,
        utc IN (SELECT max(utc) FROM snapshots GROUP BY date_trunc('day', utc) ORDER BY 1 DESC LIMIT 7)
            AS daily,
        utc IN (SELECT max(utc) FROM snapshots GROUP BY date_trunc('week', utc) ORDER BY 1 DESC LIMIT 4)
            AS weekly,
        utc IN (SELECT max(utc) FROM snapshots GROUP BY date_trunc('month', utc) ORDER BY 1 DESC LIMIT 6)
            AS monthly
    FROM snapshots
)
