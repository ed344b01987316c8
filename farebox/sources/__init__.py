"""Readers and writers for export lines, cleaned lines and result tables."""
