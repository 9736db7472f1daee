"""Machine learning models trained on the gold layer."""
