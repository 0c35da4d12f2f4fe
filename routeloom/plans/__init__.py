"""Batch jobs that compose operators into pipelines with validation, reports and outputs."""
