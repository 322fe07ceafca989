SELECT source, record_id, position, field,
       CASE field WHEN 'date' THEN date WHEN 'impressions' THEN impressions
                  WHEN 'clicks' THEN clicks WHEN 'cost' THEN cost ELSE conversions
       END AS raw_value
FROM checked_reports
WHERE field IS NOT NULL
