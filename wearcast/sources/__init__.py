"""Readers and writers: raw fleet tables, feature splits and scoring requests."""
