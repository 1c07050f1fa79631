"""A folder of input tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from offblock import schemas

INPUT_SCHEMAS = {
    "flights": schemas.FLIGHTS,
    "flight_corrections": schemas.FLIGHT_CORRECTIONS,
    "airports": schemas.AIRPORTS,
    "carriers": schemas.CARRIERS,
    "plane_data": schemas.PLANE_DATA,
    "manifests": schemas.MANIFESTS,
    "landed_files": schemas.LANDED_FILES,
    "flight_lines": schemas.BINARY_LINES,
    "airport_lines": schemas.TEXT_LINES,
    "carrier_lines": schemas.TEXT_LINES,
    "plane_lines": schemas.TEXT_LINES,
}


@dataclass(frozen=True)
class Dataset:
    """Reads the input tables in a folder using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))


def read_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Read the flights table from a folder of input tables."""
    return Dataset(spark, folder).table("flights")
