"""Readers and writers with declared schemas (no inference, no header handling)."""
