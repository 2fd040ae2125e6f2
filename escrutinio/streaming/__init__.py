"""Streaming jobs: election-night running totals over landing station files."""
