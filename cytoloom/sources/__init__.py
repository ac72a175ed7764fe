"""Readers and writers for input tables, CSV sheets, the store and exports."""
