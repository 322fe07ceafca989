WITH RECURSIVE uses AS (
    SELECT DISTINCT source, campaign, nullif(utm_campaign, '') AS tag
    FROM feed_rows
    WHERE campaign IS NOT NULL
),
links AS (
    SELECT DISTINCT source, a.campaign AS one, b.campaign AS other
    FROM uses AS a JOIN uses AS b USING (source, tag)
),
reached AS (
    SELECT source, campaign AS origin, campaign FROM uses
    UNION
    SELECT r.source, origin, other
    FROM reached AS r JOIN links AS l ON l.source = r.source AND one = campaign
    WHERE other > origin
)
SELECT source, campaign, min(origin) AS cluster,
       count(*) OVER (PARTITION BY source, min(origin)) AS cluster_size
FROM reached
GROUP BY source, campaign
