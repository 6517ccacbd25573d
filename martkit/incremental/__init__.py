"""Incrementally update stored tables from the order change feed, avoiding full rebuilds."""
