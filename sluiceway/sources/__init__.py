"""Readers for tables, text files and message topics, and synthetic data generators."""
