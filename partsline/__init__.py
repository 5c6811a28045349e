"""partsline: product-catalog and competitor-price analytics on Spark.

The library turns tables of already-fetched web pages and a distributor price
list into catalog, product, offer and price tables.  Every operator is a plain
function from DataFrames (or Columns) to DataFrames, so Catalyst plans the
whole job; the only Python that runs inside tasks is the HTML normalizer.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
