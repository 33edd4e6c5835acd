"""Readers and writers for the landing folder, input tables, warehouse and scratch space."""
