"""Readers for the traceability tables and operational databases."""
