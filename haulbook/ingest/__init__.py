"""Workbook ingestion: parse raw cells, assign ids, link receipts to loads and audit rejected rows."""
