SELECT source, start_date, DATE '2025-06-30' AS end_date,
       count(*) FILTER (kind = 'new') AS rows_loaded,
       count(*) FILTER (kind = 'bad') AS rows_malformed,
       count(*) FILTER (kind <> 'bad') AS rows_after, max(date) AS last_date, 'OK' AS status
FROM cursors
LEFT JOIN (SELECT source, date, 'old' AS kind FROM feed_rows
           UNION ALL
           SELECT source, date, 'new' FROM pending_rows
           UNION ALL
           SELECT source, NULL, 'bad' FROM checked_reports WHERE field IS NOT NULL) USING (source)
GROUP BY source, start_date
