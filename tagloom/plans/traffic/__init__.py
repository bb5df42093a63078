"""Reports on visitors, visits, searches and app health."""
