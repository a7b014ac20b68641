"""Reusable DataFrame patterns that keep partitions balanced under data skew."""
