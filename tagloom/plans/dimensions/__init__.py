"""Keyed dimension tables: synchronization, history and lookups."""
