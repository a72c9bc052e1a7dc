"""Training, tuning, prediction and persistence for the five risk classifiers."""
