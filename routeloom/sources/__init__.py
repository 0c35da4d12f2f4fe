"""Readers and writers for raw files, archives, staging tables, upserted tables and saved models."""
