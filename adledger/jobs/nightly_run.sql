SELECT * EXCLUDE (stage) FROM staged_marts WHERE stage = 'loaded' AND date >= DATE '2025-06-30' - 7
