"""Jobs of (spark, data_dir): model, workbook, pipeline and listing-state jobs; sql/ states results for tests."""
