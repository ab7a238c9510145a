"""Readers and writers for the landed tables and the stored layers."""
