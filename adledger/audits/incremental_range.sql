SELECT source, last_date, start_date, DATE '2025-06-30' AS end_date,
       greatest(DATE '2025-06-30' - start_date + 1, 0) AS days
FROM cursors
