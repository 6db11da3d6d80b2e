"""Readers and writers: raw CSV files, stored tables and the submission file."""
