"""Readers for the crawler's tables and writers for publishing results."""
