"""Readers, writers and tables that persist across job runs."""
