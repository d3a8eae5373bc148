"""Readers: warehouse tables, partition specs and the report message stream."""
