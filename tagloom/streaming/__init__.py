"""Restartable streaming jobs and stateful operators that span micro-batches."""
