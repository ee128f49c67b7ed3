"""Readers for monthly trip files, the raw landing directory and the zone lookup."""
