"""Readers for stored tables and landed upstream responses."""
