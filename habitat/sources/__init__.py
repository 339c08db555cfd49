"""Readers for stored tables, message envelopes and CSV text."""
