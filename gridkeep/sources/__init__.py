"""Readers for landed files and provider APIs."""
