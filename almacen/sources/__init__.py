"""Readers for raw extracts and warehouse tables, declared schemas and table writers."""
