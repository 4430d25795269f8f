"""Inputs: table reading and raw layouts, the workbook decoder and scan, release and file choice."""
