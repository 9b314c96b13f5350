"""Readers of the landed tables and their cleaning into bars and pairs."""
