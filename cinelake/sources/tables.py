"""Readers for the landed input tables of a catalogue folder.

A catalogue folder holds one Parquet table per landing table:
``film_extracts`` (one row per data line of a landed CSV extract file),
``listing_pages`` and ``detail_responses`` (raw API responses), and the API's
own lists ``genre_list``, ``country_list`` and ``language_list``.  ``detail_backfill``
holds later requests for films whose detail lookup failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = (
    "film_extracts", "listing_pages", "detail_responses", "detail_backfill",
    "genre_list", "country_list", "language_list",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table of a catalogue folder, as a lazy Parquet scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def film_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "film_extracts")


def listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_pages")


def detail_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "detail_responses")


def genre_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "genre_list")


def country_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_list")


def language_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "language_list")


def detail_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "detail_backfill")
