"""Data quality audits for incomplete inputs and rows dropped by the time-range joins."""
