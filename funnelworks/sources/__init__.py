"""Readers for source tables and storage for job output tables."""
