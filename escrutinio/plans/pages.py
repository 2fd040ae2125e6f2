"""Stored web pages: anchors and options as (attribute, text) pairs, result tables as cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.html import extract_links, extract_tables
from ..tables import read_table


def extract_html_links(spark: SparkSession, root: str) -> DataFrame:
    """Every anchor of the stored pages as (page, position, href, text)."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_links(pages, tag="a", attr="href")


def result_tables(pages: DataFrame) -> DataFrame:
    """Turnout and results tables (the first two) of stored result pages, as cells."""
    return extract_tables(pages, first=2)
