"""Readers and writers: raw tables, fetched map-server pages, census responses, CSV."""
