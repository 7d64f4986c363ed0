"""Readers for readings, logger export text and chamber metadata."""
