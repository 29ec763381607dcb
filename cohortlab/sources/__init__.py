"""Readers for the source tables and the image store."""
