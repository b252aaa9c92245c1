"""Freight bookkeeping on Spark: load manually entered trip sheets into a warehouse and build profit reports."""

from haulbook.schema import Books, Workbook

__all__ = ["Books", "Workbook"]
