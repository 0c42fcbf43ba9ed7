"""Readers and writers of the stored tables and the landed feed payloads."""
