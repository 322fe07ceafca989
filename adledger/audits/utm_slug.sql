SELECT source, campaign, slug,
       count(*) FILTER (utm_campaign <> '' AND utm_campaign = slug) AS rows_matching,
       count(*) FILTER (coalesce(utm_campaign, '') = '') AS rows_untagged,
       count(*) - rows_matching - rows_untagged AS rows_other
FROM (SELECT *, replace(lower(campaign), ' ', '_') AS slug FROM feed_rows)
GROUP BY source, campaign, slug
