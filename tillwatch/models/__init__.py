"""Training, tuning, persistence and inference for fraud classifiers."""
