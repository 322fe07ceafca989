SELECT row_id,
       CAST(CAST(sign(clk) * sign(impr) * hundredths AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(24, 2))
           AS ctr_percent,
       ctr AS stored_ctr, abs(ctr_percent - ctr) > 0.01 AS disagrees
FROM (SELECT *, (20000 * abs(CAST(clk AS HUGEINT)) + abs(impr))
                    // nullif(2 * abs(CAST(impr AS HUGEINT)), 0) AS hundredths
      FROM fb_ads_data)
