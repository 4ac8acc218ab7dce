"""Readers and writers: input tables, landed feed records, warehouse tables, JDBC."""
