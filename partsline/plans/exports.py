"""CSV exports of job outputs, for people and tools that read CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partsline.session import work_dir
from partsline.sources import tables
from partsline.sources.csv_io import read_csv, write_csv
from partsline.sources.tables import CATALOG_COLUMNS


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as header CSV at ``path``, replacing earlier output, and read it back as text."""
    write_csv(df, path, mode="overwrite", header=True)
    return read_csv(df.sparkSession, path, names=df.columns, header=True)


def csv_export_catalog(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Export a catalog-shaped table (the crawled URL list) as CSV and return what reads back."""
    target = path or f"{work_dir(spark, 'catalog-csv')}/exports/catalog"
    return export_csv(tables.crawled_urls(spark, folder).select(*CATALOG_COLUMNS), target)


# Reference SQL (DuckDB dialect): the rows that read back, '' becoming NULL.
CSV_EXPORT_CATALOG_SQL = """
SELECT nullif(category, '') AS category, nullif(sub_category, '') AS sub_category,
       nullif(product_name, '') AS product_name, nullif(url, '') AS url
FROM crawled_urls
"""
