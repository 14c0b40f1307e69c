"""Machine learning models trained on invoice lines before a cutoff and evaluated on later data."""
