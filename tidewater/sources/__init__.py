"""Readers: stored tables, landed CSV files, text datasets, staged values, HTTP."""
