"""Readers for input tables, per-account folders, raw exports, catalogs and remote SQL services."""
