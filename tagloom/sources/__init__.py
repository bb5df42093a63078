"""Data sources: input tables, topics and their message formats."""
