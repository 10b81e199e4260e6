"""Table-level operators: cleansing, rollups, filters and reports."""
