"""Readers and writers: typed tables, raw CSV feeds and the clustered text export."""
