"""Data preparation, training, tuning and evaluation for the fraud classifier."""
