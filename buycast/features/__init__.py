"""The feature catalogue and the training and scoring sets built from it."""
