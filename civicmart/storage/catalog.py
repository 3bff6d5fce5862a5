"""Register warehouse layers in the Spark catalog so that analysts can query them with SQL."""

import re

from pyspark.sql import DataFrame, SparkSession

from civicmart.errors import ConfigurationError
from civicmart.runtime.folder import HadoopFolder
from civicmart.storage.table import Table


class CatalogLayer:
    """A catalog database of external tables backed by committed Parquet folders under one location."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ConfigurationError(f"'{name}' can't be the name of a layer.")
        self.spark = spark
        self.name = name
        self.location = location

    def create_if_absent(self) -> None:
        """Create the layer's catalog database if it doesn't exist."""
        location = HadoopFolder(self.spark, self.location).location
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION '{escaped_location}'"
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"`{self.name}`.`{name}`"

    def publish_table(self, name: str, df: DataFrame) -> None:
        """Write the data, then create or replace the external table once the write succeeds."""
        catalog = self.spark.catalog
        qualified_name = self.qualified(name)
        # Dropping a managed table would delete data files that this layer doesn't own.
        if (
            catalog.tableExists(qualified_name)
            and catalog.getTable(qualified_name).tableType != "EXTERNAL"
        ):
            raise ConfigurationError(
                f"{qualified_name} exists and isn't an external table."
            )
        data_path = Table(self.spark, f"{self.location}/{name}").replace(df)
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        catalog.createTable(
            qualified_name, data_path, "parquet", df.schema.toNullable()
        )

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def read(self, name: str) -> DataFrame:
        """Read a published table or view."""
        return self.spark.table(self.qualified(name))

    def kind(self, name: str) -> str:
        """Return the object's catalog type: ``table`` or ``view``."""
        is_view = self.spark.catalog.getTable(self.qualified(name)).tableType == "VIEW"
        return "view" if is_view else "table"
