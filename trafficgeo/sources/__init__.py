"""Readers and writers for simulator output, the bridges file and map tables."""
