"""Structured Streaming jobs: weekly listing activity and continuous workbook ingest."""
