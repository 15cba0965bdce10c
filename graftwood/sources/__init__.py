"""Readers and writers: tables, CSV files, text reports, models and job state."""
