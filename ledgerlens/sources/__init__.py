"""Readers and writers for exports, layers, reports and logs, on any Hadoop file system."""
