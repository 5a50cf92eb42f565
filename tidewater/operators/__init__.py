"""Relational operators of the orders job, each a DataFrame -> DataFrame function."""
