"""Readers for raw feed files, warehouse tables and file archives."""
