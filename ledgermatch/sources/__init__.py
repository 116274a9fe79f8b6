"""Readers for stored tables, drop folders and raw workbooks."""
