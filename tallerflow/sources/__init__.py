"""Readers with declared schemas, the raw dump-line parser and writers."""
