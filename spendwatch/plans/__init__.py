"""Whole jobs composed from the sources and operators."""
