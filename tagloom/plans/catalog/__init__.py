"""The product catalog, denormalized into lookup tables for other jobs."""
