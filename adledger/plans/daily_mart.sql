SELECT * EXCLUDE (stage) FROM staged_marts WHERE stage = 'stored' AND date >= DATE '2025-06-24' - 7
