"""Readers for source data and writers for results, on any Hadoop-compatible file system."""
