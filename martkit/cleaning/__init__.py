"""Cleaning and conversion of source data: timestamps, currency, locations and categories."""
