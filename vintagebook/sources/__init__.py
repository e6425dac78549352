"""Readers for the raw inputs: snapshot tables, workbooks, report requests."""
