"""Runs that span several layers: the warehouse build and the daily refresh."""
