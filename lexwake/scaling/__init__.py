"""Utilities for keeping partitions balanced under key skew."""
