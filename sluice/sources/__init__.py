"""Readers for what a load receives: tables, databases, byte chunks, API bodies."""
