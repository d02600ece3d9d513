"""Retail analytics implemented as DataFrame transformations."""
