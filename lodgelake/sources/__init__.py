"""Data sources and sinks: landing folders, tables and scratch space."""
