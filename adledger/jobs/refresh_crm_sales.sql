SELECT * EXCLUDE (stage)
FROM staged_sales
WHERE stage = if(date >= DATE '2025-06-30' - 7, 'stored', 'early')
