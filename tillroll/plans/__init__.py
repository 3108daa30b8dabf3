"""Whole jobs: read the raw export, validate, clean, build and write tables."""
