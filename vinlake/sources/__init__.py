"""Readers for the raw inputs: response lines, bronze files and the lookup CSV."""
