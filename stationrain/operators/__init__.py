"""Relational operators over station tables: rollups, catalogs, merges, reports."""
