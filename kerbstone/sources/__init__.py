"""Readers and writers for files, archives, downloads, the lake, warehouse tables and databases."""
