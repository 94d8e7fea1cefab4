"""Batch readers for the stored Parquet and CSV tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of a stored table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df`` to a fixed record type by column name, ignoring case.

    Extra columns are dropped and types are cast to the declared ones; a
    missing field stops the job with an error that names it.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")
    return df.select([
        F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Trips from Parquet, conformed to the 17-field trip record."""
    return conform(spark.read.parquet(path), schemas.TRIP)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Zones from Parquet, conformed to (LocationID, Borough, Zone, service_zone)."""
    return conform(spark.read.parquet(path), schemas.ZONE)


def read_zones_csv(spark: SparkSession, path: str, infer_types: bool = True) -> DataFrame:
    """Zones from a CSV file with a header line.

    With ``infer_types`` the id column comes back numeric; without it every
    column is a string, as a schema-less CSV read gives.
    """
    return spark.read.csv(path, header=True, inferSchema=infer_types)
