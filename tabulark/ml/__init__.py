"""Data preparation, training, scoring, persistence and evaluation for classifiers."""
