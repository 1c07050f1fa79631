"""Registration of external tables and views in a Spark catalog database."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from offblock.sources.tables import Partition, Table, identifier

# Placeholder for the database name in a view's query, so the view can be created in any database.
DATABASE = "<database>"


class Catalog:
    """Manages the external tables and views of one database. Dropping them never deletes data."""

    def __init__(self, spark: SparkSession, database: str, location: str | None):
        self._spark = spark
        self._database = identifier(database)
        location_clause = f"LOCATION {_sql_literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database} {location_clause}")
        self.location = location or spark.catalog.getDatabase(database).locationUri

    def qualified(self, name: str) -> str:
        return f"{self._database}.{identifier(name)}"

    def lists(self, name: str) -> bool:
        return self._spark.catalog.tableExists(self.qualified(name))

    def refuse_managed(self, name: str) -> None:
        """Raise if the table is managed: we don't own it, and a drop would delete its data."""
        qualified = self.qualified(name)
        if (
            self.lists(name)
            and self._spark.catalog.getTable(qualified).tableType == "MANAGED"
        ):
            raise ValueError(f"{qualified} is a managed table; drop or rename it first")

    def forget(self, name: str) -> None:
        if self.lists(name):
            self.refuse_managed(name)
            self._spark.sql(f"DROP TABLE {self.qualified(name)}")

    def enter_table(self, table: Table, folder: str, file_format: str) -> None:
        if table.partition_by:
            layout_clause = (
                f"PARTITIONED BY ({', '.join(map(identifier, table.partition_by))})"
            )
        else:
            layout_clause = "OPTIONS (recursiveFileLookup 'true')"
        self._spark.sql(
            f"CREATE TABLE {self.qualified(table.name)} ({table.schema.toDDL()}) "
            f"USING {identifier(file_format)} {layout_clause} LOCATION {_sql_literal(folder)}"
        )
        if table.partition_by:
            self.refresh(table)

    def enter_view(self, name: str, query: str, descriptions: dict[str, str]) -> None:
        columns = ", ".join(
            f"{identifier(column)} COMMENT {_sql_literal(comment)}"
            for column, comment in descriptions.items()
        )
        query = query.replace(DATABASE, self._database)
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} ({columns}) AS {query}"
        )

    def add_columns(self, name: str, columns: StructType) -> None:
        self._spark.sql(
            f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({columns.toDDL()})"
        )

    def refresh(
        self, table: Table, partitions: Sequence[Partition] | None = None
    ) -> None:
        """Refresh metadata after files change, for the given partitions or the whole table."""
        name = self.qualified(table.name)
        if partitions:
            specs = " ".join(_partition_spec(table, values) for values in partitions)
            self._spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
        elif partitions is None and table.partition_by:
            self._spark.catalog.recoverPartitions(name)
        else:
            self._spark.catalog.refreshTable(name)


def _partition_spec(table: Table, values: Partition) -> str:
    pairs = zip(
        map(identifier, table.partition_by), map(_sql_literal, values), strict=True
    )
    return f"PARTITION ({', '.join(f'{column} = {value}' for column, value in pairs)})"


def _sql_literal(text: str | None) -> str:
    """Return ``text`` as an escaped SQL string literal, or NULL for None."""
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
