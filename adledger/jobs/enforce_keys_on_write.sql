WITH winners AS (
    SELECT CAST(date_trunc('quarter', loaded_at) AS DATE) AS quarter, source, date, campaign,
           ad_group, count(*) AS offered,
           arg_max(coalesce(CAST(cost AS DECIMAL(24, 6)), 0) * rub_per_unit, row_id) AS cost_rub
    FROM feed_rows
    GROUP BY ALL
),
writes AS (
    SELECT quarter, source, CAST(sum(offered) AS BIGINT) AS rows_offered,
           rows_offered - count(*) AS rows_superseded,
           count(*) - count(earlier_cost) AS rows_inserted, count(earlier_cost) AS rows_replaced,
           sum(cost_rub - coalesce(earlier_cost, 0)) AS added_cost
    FROM (SELECT *, lag(cost_rub) OVER (
                        PARTITION BY source, date, campaign, ad_group ORDER BY quarter) AS earlier_cost
          FROM winners)
    GROUP BY quarter, source
)
SELECT * EXCLUDE (added_cost), CAST(sum(rows_inserted) OVER so_far AS BIGINT) AS rows_after,
       CAST(sum(added_cost) OVER so_far AS DECIMAL(28, 6)) AS cost_rub_after
FROM writes
WINDOW so_far AS (PARTITION BY source ORDER BY quarter)
