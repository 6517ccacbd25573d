"""Data tests, profiles and quality reports."""
