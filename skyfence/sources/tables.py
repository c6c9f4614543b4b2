"""Schemas and readers of the stored tables, and writers of new table versions.

Tables are read with an explicit schema (no inference), so that column
pruning and filter pushdown reach the Parquet scan.  Writers always write a
new folder: a Parquet table cannot be overwritten while it is being read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_PAGES = T.StructType([
    T.StructField("page_offset", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

GRID_CELLS = T.StructType([
    T.StructField("grid_id", T.LongType()),
    T.StructField("shape", T.StringType()),
    T.StructField("max_height", T.IntegerType()),
    T.StructField("unit", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

CELL_AIRPORTS = T.StructType([
    T.StructField("grid_id", T.LongType()),
    T.StructField("airport_id", T.LongType()),
])

AIRPORTS = T.StructType([
    T.StructField("airport_id", T.LongType()),
    T.StructField("faa_id", T.StringType()),
    T.StructField("icao", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("laanc_enabled", T.BooleanType()),
])

RESTRICTIONS = T.StructType([
    T.StructField("restriction_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("geom", T.StringType()),
    T.StructField("floor_ft", T.DoubleType()),
    T.StructField("ceiling_ft", T.DoubleType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    T.StructField("verified_at", T.TimestampType()),
    T.StructField("source_url", T.StringType()),
])

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("long", T.StringType()),
    T.StructField("rad", T.StringType()),
    T.StructField("alt_ft", T.StringType()),
    T.StructField("at", T.StringType()),
])

SCHEMAS = {
    "feed_pages": FEED_PAGES,
    "grid_cells": GRID_CELLS,
    "cell_airports": CELL_AIRPORTS,
    "airports": AIRPORTS,
    "restrictions": RESTRICTIONS,
    "lookup_requests": LOOKUP_REQUESTS,
}


def table_path(location: str, name: str) -> str:
    """Path of table `name` in folder `location` (a `<name>.parquet` file or folder)."""
    return os.path.join(location, f"{name}.parquet")


def scan_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


class Tables:
    """Lazy access to the stored tables of one folder: `Tables(spark, path).grid_cells`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return scan_table(self.spark, self.location, name)
        raise AttributeError(name)


def write_table(df: DataFrame, location: str, mode: str = "errorifexists") -> str:
    """Persist a table version as Parquet in a new folder and return the folder."""
    df.write.mode(mode).parquet(location)
    return location


def export_json(df: DataFrame, location: str, mode: str = "errorifexists") -> str:
    """Write rows as newline-delimited JSON files (one object per row)."""
    df.write.mode(mode).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(location)
    return location


def export_text(df: DataFrame, column: str, location: str, mode: str = "errorifexists") -> str:
    """Write one text column as newline-delimited files (e.g. GeoJSON features)."""
    df.select(column).write.mode(mode).text(location)
    return location
