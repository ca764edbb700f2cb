"""Partitioning strategies and data skew mitigation."""
