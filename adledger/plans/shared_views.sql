-- Views that every plain SQL statement in the library may read. They state the default settings.
WITH feed_rows AS (
    SELECT 'google_ads' AS source, 'google' AS channel, 90 AS rub_per_unit, row_id, date,
           campaign_name AS campaign, ad_group_name AS ad_group, impressions, clicks,
           cost_usd AS cost, conversions, utm_source, utm_medium, utm_campaign, device AS slot,
           loaded_at
    FROM google_ads_data
    UNION ALL
    SELECT 'yandex_direct', 'yandex', 1, row_id, date, campaign_title, banner_group, shows,
           clicks_count, spend_rub, leads, utm_source, utm_medium, utm_campaign, device_type,
           loaded_at
    FROM yandex_direct_data
    UNION ALL
    SELECT 'facebook_ads', 'facebook', 90, row_id, date, campaign, ad_set, impr, clk, spent_usd,
           actions, utm_source, utm_medium, utm_campaign, placement, loaded_at
    FROM fb_ads_data
),

ads AS (
    SELECT *, CAST(CAST(cost AS DECIMAL(24, 6)) * rub_per_unit AS DECIMAL(20, 6)) AS cost_rub
    FROM feed_rows
    QUALIFY row_number() OVER (
        PARTITION BY source, date, campaign, ad_group ORDER BY row_id DESC) = 1
),

tagged_orders AS (
    SELECT *,
           CASE WHEN NOT is_paid THEN NULL
                WHEN regexp_matches(product_category, '[sS][oO][lL][aA][rR]') THEN 'brand_solar'
                WHEN regexp_matches(product_category, '[sS][mM][aA][rR][tT]') THEN 'brand_smarthome'
                WHEN regexp_matches(product_category, '[hH][eE][aA][tT][iI][nN][gG]')
                    THEN 'brand_heating'
           END AS tag
    FROM (SELECT *, coalesce(utm_source IN ('google', 'yandex', 'facebook'), false) AS is_paid
          FROM crm_orders_data)
),

sales AS (
    SELECT order_date AS date, utm_source, utm_medium, tag AS utm_campaign,
           count(order_id) AS orders, CAST(sum(order_amount_rub) AS DECIMAL(24, 2)) AS revenue,
           count(DISTINCT customer_id) AS customers
    FROM tagged_orders
    GROUP BY order_date, utm_source, utm_medium, tag
),

known_orders AS (
    SELECT *, first_value(order_date) OVER history AS first_date,
           first_value(utm_source) OVER history AS first_source
    FROM crm_orders_data
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    WINDOW history AS (
        PARTITION BY customer_id ORDER BY order_date, received_at, utm_source NULLS LAST)
),

report_text AS (
    SELECT 'google_ads' AS source, batch_id AS record_id, CAST(place - 1 AS INTEGER) AS position,
           fetched_at, r.segments.date AS date, r.campaign.name AS campaign,
           r.ad_group.name AS ad_group, r.metrics.impressions AS impressions,
           r.metrics.clicks AS clicks, r.metrics.cost_micros AS cost,
           r.metrics.conversions AS conversions, 'google' AS utm_source, 'cpc' AS utm_medium,
           'brand_solar' AS utm_campaign
    FROM (SELECT batch_id, fetched_at, unnest(results) AS r,
                 generate_subscripts(results, 1) AS place
          FROM google_ads_responses)
    UNION ALL
    SELECT 'yandex_direct', row_id, 0, fetched_at, date, campaign_title, banner_group, shows,
           clicks_count, spend_rub, leads, utm_source, utm_medium, utm_campaign
    FROM yandex_direct_report
    UNION ALL
    SELECT 'facebook_ads', row_id, 0, fetched_at, date, campaign, ad_set, impr, clk, spent_usd,
           actions, utm_source, utm_medium, utm_campaign
    FROM fb_ads_report
),

checked_reports AS (
    SELECT *,
           CASE WHEN date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     OR date LIKE '0000%' OR TRY_CAST(date AS DATE) IS NULL THEN 'date'
                WHEN NOT regexp_full_match(impressions, '-?[0-9]{1,18}') THEN 'impressions'
                WHEN NOT regexp_full_match(clicks, '-?[0-9]{1,18}') THEN 'clicks'
                WHEN source = 'google_ads'
                     AND NOT regexp_full_match(cost, '-?[0-9]{1,18}') THEN 'cost'
                WHEN source <> 'google_ads'
                     AND NOT regexp_full_match(cost, '-?[0-9]{1,12}(\.[0-9]{1,6})?') THEN 'cost'
                WHEN NOT regexp_full_match(conversions, '-?[0-9]{1,12}(\.[0-9]{1,6})?')
                    THEN 'conversions'
           END AS field
    FROM report_text
),

report_rows AS (
    SELECT * EXCLUDE (field) REPLACE (
        TRY_CAST(date AS DATE) AS date,
        TRY_CAST(impressions AS BIGINT) AS impressions,
        TRY_CAST(clicks AS BIGINT) AS clicks,
        CASE WHEN source = 'google_ads'
             THEN TRY_CAST(TRY_CAST(cost AS DECIMAL(24, 0)) * 0.000001 AS DECIMAL(18, 6))
             ELSE TRY_CAST(cost AS DECIMAL(18, 6))
        END AS cost,
        TRY_CAST(conversions AS DECIMAL(18, 6)) AS conversions)
    FROM checked_reports
    WHERE field IS NULL
),

newest_reports AS (
    SELECT * FROM report_rows
    QUALIFY row_number() OVER (
        PARTITION BY source, date, campaign, ad_group ORDER BY record_id DESC, position DESC) = 1
),

cursors AS (
    SELECT source, max(date) AS last_date,
           coalesce(max(date) + 1, DATE '2025-06-30' - 30) AS start_date
    FROM (VALUES ('google_ads'), ('yandex_direct'), ('facebook_ads')) AS feeds (source)
    LEFT JOIN feed_rows USING (source)
    GROUP BY source
),

pending_rows AS (
    SELECT newest_reports.*
    FROM newest_reports JOIN cursors USING (source)
    WHERE date BETWEEN start_date AND DATE '2025-06-30'
),

-- The mart is stated once for three sets of input rows: 'stored' is all of them, 'early' those
-- that arrived before 2025-06-25, and 'loaded' all of them plus the pending report rows.
staged_ads AS (
    SELECT *, CAST(cost AS DECIMAL(24, 6)) * if(source = 'yandex_direct', 1, 90) AS cost_rub
    FROM (SELECT unnest(['stored', 'loaded']) AS stage, * FROM feed_rows
          UNION ALL BY NAME
          SELECT 'early' AS stage, * FROM feed_rows WHERE loaded_at < TIMESTAMP '2025-06-25'
          UNION ALL BY NAME
          SELECT 'loaded' AS stage, * FROM pending_rows)
    QUALIFY row_number() OVER (
        PARTITION BY stage, source, date, campaign, ad_group ORDER BY row_id DESC) = 1
),

staged_sales AS (
    SELECT stage, order_date AS date, utm_source, utm_medium, tag AS utm_campaign,
           count(order_id) AS orders, CAST(sum(order_amount_rub) AS DECIMAL(24, 2)) AS revenue,
           count(DISTINCT customer_id) AS customers
    FROM (SELECT unnest(['stored', 'loaded']) AS stage, * FROM tagged_orders
          UNION ALL
          SELECT 'early', * FROM tagged_orders WHERE received_at < TIMESTAMP '2025-06-25')
    GROUP BY stage, order_date, utm_source, utm_medium, tag
),

staged_marts AS (
    SELECT stage, date, source, campaign, CAST(sum(impressions) AS BIGINT) AS impressions,
           CAST(sum(clicks) AS BIGINT) AS clicks,
           CAST(round(sum(cost_rub), 2) AS DECIMAL(24, 2)) AS cost_rub,
           CAST(sum(conversions) AS DECIMAL(28, 6)) AS conversions,
           CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(24, 2)) AS revenue,
           CAST(sum(customers) AS BIGINT) AS customers
    FROM (SELECT * FROM staged_ads
          UNION ALL BY NAME
          SELECT *
          FROM (SELECT DISTINCT stage, date, source, campaign, utm_source, utm_campaign
                FROM staged_ads)
          JOIN staged_sales USING (stage, date, utm_source, utm_campaign))
    GROUP BY stage, date, source, campaign
),

export_fields AS (
    SELECT line_id,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM crm_export_lines
),

exported_orders AS (
    SELECT line_id, fields[1] AS order_id, fields[2] AS customer_id,
           TRY_CAST(fields[3] AS DATE) AS order_date,
           TRY_CAST(fields[4] AS DECIMAL(14, 2)) AS order_amount_rub,
           fields[5] AS product_category, fields[6] AS utm_source, fields[7] AS utm_medium,
           fields[8] AS utm_campaign
    FROM export_fields
    WHERE len(fields) = 8
      AND (fields[3] IS NULL OR regexp_full_match(fields[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND fields[3] NOT LIKE '0000%' AND TRY_CAST(fields[3] AS DATE) IS NOT NULL)
      AND (fields[4] IS NULL OR regexp_full_match(fields[4], '-?[0-9]{1,12}(\.[0-9]{1,2})?'))
)
