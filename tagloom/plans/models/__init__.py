"""Tags predicted by models trained on user behaviour rather than defined by hand."""
