"""Readers for landing areas: delimited text, file layouts, cubes, stored web pages."""
