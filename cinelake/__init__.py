"""cinelake: a Spark-native refresh and reporting library for a crawled film catalogue.

The library turns landed API responses and per-year CSV extracts into a typed
Bronze snapshot, cleans that into a one-row-per-film Silver table, and computes
reports, audits, sketches, graph scores and models over it, all as DataFrame
plans that Spark partitions and shuffles.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
