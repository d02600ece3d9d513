"""Readers for the retail source tables and sinks for job results."""
