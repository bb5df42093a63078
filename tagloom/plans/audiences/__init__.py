"""Audience sizing, profiling and selection for campaigns."""
