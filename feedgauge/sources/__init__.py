"""Readers for logs, exports and warehouse queries, and writers for result tables."""
