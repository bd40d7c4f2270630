"""Readers for raw tables, lookups and warehouses, and sinks for results."""
