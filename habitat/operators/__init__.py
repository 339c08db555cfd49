"""Relational operators over planet records; each returns a DataFrame."""
