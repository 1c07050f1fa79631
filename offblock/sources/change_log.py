"""A merge-on-read table with one current row per key. Upsert cost scales with the changed rows.

Changed rows are appended to ``<name>_changes`` with an increasing version, and the view ``<name>``
returns the latest row per key. The log is compacted whenever it doubles in size, so the total
rewrite cost stays proportional to the data appended.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offblock.operators.joins import estimate_size_bytes
from offblock.schemas import BIGINT, struct
from offblock.sources.catalog import DATABASE
from offblock.sources.tables import Table, identifier
from offblock.sources.warehouse import Warehouse

# Estimated cost of opening a file, expressed as the equivalent number of bytes scanned.
_FILE_BYTES = 4 << 20
_MAX_EXTRA_FILES = 8


class ChangeLog:
    """Upserts into ``table`` by ``key``. Readers query it by name like any other table."""

    def __init__(self, warehouse: Warehouse, table: Table, key: Sequence[str]):
        self._warehouse, self._table = warehouse, table
        schema = StructType([*table.schema, *struct(log_version=BIGINT)])
        self._log = warehouse.create(Table(f"{table.name}_changes", schema))
        columns, keys = (
            ", ".join(map(identifier, names)) for names in (table.schema.names, key)
        )
        query = f"""SELECT latest.* FROM (
            SELECT max_by(struct({columns}), log_version) AS latest
            FROM {DATABASE}.{identifier(self._log.name)} GROUP BY {keys}
        )"""
        descriptions = {
            field.name: field.metadata.get("comment", "") for field in table.schema
        }
        warehouse.define_view(table.name, query, descriptions)

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, which must have one row per key. Safe to retry if interrupted."""
        warehouse, log = self._warehouse, self._log
        metadata = {"version": 0, "compacted": 0} | warehouse.note(log.name)
        metadata["version"] += 1
        warehouse.save_note(log.name, metadata)
        version_col = F.lit(metadata["version"]).cast("bigint").alias("log_version")
        changes_df = log.arrange(updates_df.select("*", version_col))
        log.append(changes_df, warehouse.files_of(log.name), f"part-{uuid.uuid4().hex}")
        warehouse.catalog.refresh(log)

        if (
            self._reading_cost()
            > 2 * metadata["compacted"] + _MAX_EXTRA_FILES * _FILE_BYTES
        ):
            warehouse.replace(log, warehouse.read(self._table).select("*", version_col))
            warehouse.save_note(
                log.name, metadata | {"compacted": self._reading_cost()}
            )

    def _reading_cost(self) -> int:
        log_df = self._warehouse.table(self._log.name)
        return estimate_size_bytes(log_df) + len(log_df.inputFiles()) * _FILE_BYTES
