"""Idempotent batch jobs that create and maintain tables."""
