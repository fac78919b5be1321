"""Readers for delivered feeds and stored tables, and the table writer."""
