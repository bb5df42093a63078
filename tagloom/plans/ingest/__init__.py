"""Ingestion of the raw event log and change stream into clean topics and tables."""
