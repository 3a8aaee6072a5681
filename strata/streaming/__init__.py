"""Structured Streaming versions of the cleansing jobs.

Each job reads new raw files as they land, applies the same rules as the
batch silver jobs and keeps a table current. Progress lives in the query's
checkpoint folder, so a restarted job neither loses nor repeats input.
"""
