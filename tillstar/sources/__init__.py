"""Readers for point-of-sale (POS) files, database tables and exported extracts."""
