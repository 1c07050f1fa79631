"""A database of Parquet tables with writes that are safe to interrupt and retry.

<location>/<table>/a/, b/   the table's current and previous versions
<location>/_tables/         each table's layout and current version pointer
<location>/_views/          each view's query and column descriptions
<location>/_unfinished/     each table's pending rewrite or append
<location>/_journal/        staged rows for pending rewrites
<location>/_batches/        commit records for appended batches
<location>/_notes/          job state persisted between runs
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offblock.operators.joins import join_lookup
from offblock.session import run_concurrently
from offblock.sources.catalog import Catalog
from offblock.sources.scratch import new_scratch_path
from offblock.sources.storage import Storage
from offblock.sources.tables import ClusteredRows, Partition, Table, identifier


class Warehouse:
    """Manages the tables and views of one catalog database. Assumes a single writer per table."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.storage = Storage(spark)
        self.database = database
        self.catalog = Catalog(
            spark, database, location and self.storage.absolute(location)
        )
        self.location = self.catalog.location

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(
            spark, f"offblock_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    @classmethod
    def reopen(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Register an existing warehouse as a new database without modifying any data files."""
        warehouse = cls(spark, f"offblock_{uuid.uuid4().hex}", location)
        warehouse.attach_tables()
        return warehouse

    def qualified(self, name: str) -> str:
        return self.catalog.qualified(name)

    def folder(self, name: str) -> str:
        return f"{self.location}/{name}"

    def files_of(self, name: str) -> str:
        """Return the data directory of a table's current version."""
        metadata = self._read("tables", name)
        return metadata.get("external") or self.folder(metadata["version"])

    def table(self, name: str) -> DataFrame:
        """Read a table or view in this database by name."""
        return self.spark.table(self.qualified(name))

    def read(self, table: Table) -> DataFrame:
        """Read a table in declared column order; the catalog lists partition columns last."""
        return self.table(table.name).selectExpr(*map(identifier, table.schema.names))

    def note(self, name: str) -> dict:
        """Return the job state saved under ``name``, or an empty dict if there is none."""
        return self._read("notes", name)

    def save_note(self, name: str, state: dict) -> None:
        self._write("notes", name, state)

    def define_external(
        self, table: Table, folder: str, file_format: str = "parquet"
    ) -> None:
        """Register ``folder`` as an external table. Its files are never copied or modified."""
        self._point_at(
            table, external=self.storage.absolute(folder), format=file_format
        )

    def define_view(self, name: str, query: str, descriptions: dict[str, str]) -> None:
        """Create a view over ``catalog.DATABASE``. ``descriptions`` must be in column order."""
        self.catalog.enter_view(name, query, descriptions)
        self._write("views", name, {"query": query, "descriptions": descriptions})

    def attach_tables(self) -> None:
        """Register all stored tables and views, for sessions that start with an empty catalog."""
        for name in self.storage.names(self.folder("_tables")):
            self._attach(name)
        for name in self.storage.names(self.folder("_views")):
            if (view := self._read("views", name)) and not self.catalog.lists(name):
                self.catalog.enter_view(name, **view)

    def open(self, name: str, *, only_reading: bool = False) -> Table | None:
        """Return the layout of a table stored in the warehouse, or None if there is none.

        Registers the table if it is missing from the catalog, completes any interrupted rewrite
        and rolls back any uncommitted append. Jobs call this before deriving data from the table.
        With ``only_reading``, pending appends are left untouched because a stream may be active.
        """
        table = self._attach(name)
        pending = self._read("unfinished", name) if table else {}
        if "journal" in pending:
            self._finish_rewrite(table, pending, table.arrange)
        elif pending and not only_reading:
            self._finish_append(table, pending)
        return table

    def require(self, name: str, *, only_reading: bool = False) -> Table:
        """Open a table, raising LookupError if the warehouse does not store it."""
        if table := self.open(name, only_reading=only_reading):
            return table
        raise LookupError(
            f"{self.location} holds no complete table {name}; load or build it first"
        )

    def create(self, table: Table) -> Table:
        """Open the table, or create an empty one if its name is not in use."""
        if existing := self.open(table.name):
            return existing
        if not self.catalog.lists(table.name) and not self.storage.exists(
            self.folder(table.name)
        ):
            self._point_at(table, version=f"{table.name}/a")
        return self.require(table.name)

    def replace(
        self,
        table: Table,
        df: DataFrame | ClusteredRows,
        sizes: DataFrame | None = None,
    ) -> None:
        """Create or fully overwrite the table with ``df``; see ``Table.arrange``.

        The new version is written to a separate directory. The existing version stays readable
        during the write and remains current if the write fails.
        """
        version = self._spare_version(table)
        table.writer(table.arrange(df, sizes)).save(self.folder(version))
        self._point_at(table, version=version)

    def replace_pair(
        self, valid: Table, invalid: Table, df: DataFrame, fails: Column
    ) -> None:
        """Replace ``invalid`` with the rows matching ``fails``, and ``valid`` with the rest.

        Each table is written in a separate pass, because a single write would have to sort each
        task's entire input. ``df`` and ``fails`` must therefore be deterministic.
        """
        version = self._spare_version(valid, invalid)
        is_invalid = fails.eqNullSafe(True)
        versions = {
            table.name: f"{version}/table={table.name}" for table in (valid, invalid)
        }

        def write(table: Table, predicate: Column) -> None:
            table.writer(df.filter(predicate)).save(self.folder(versions[table.name]))

        writes = [
            partial(write, valid, ~is_invalid),
            partial(write, invalid, is_invalid),
        ]
        run_concurrently(self.spark, writes)
        for table in (valid, invalid):
            self._point_at(table, version=versions[table.name])

    def add_columns(self, name: str, columns: StructType) -> Table:
        """Add any missing columns and return the table. They read as null in existing files."""
        table = self.require(name)
        if new_fields := [
            field for field in columns if field.name not in table.schema.names
        ]:
            schema = StructType([*table.schema, *new_fields])
            self._write(
                "tables",
                name,
                self._read("tables", name) | {"schema": schema.jsonValue()},
            )
        catalog_columns = self.table(name).columns
        if unregistered_fields := [
            field for field in columns if field.name not in catalog_columns
        ]:
            self.catalog.add_columns(name, StructType(unregistered_fields))
        return self.require(name)

    def overwrite_partitions(
        self,
        table: Table,
        df: DataFrame | ClusteredRows,
        partitions: Sequence[Partition],
        sizes: DataFrame | None = None,
    ) -> None:
        """Overwrite ``partitions`` with recomputable data, truncating any that receive no rows."""
        self.require(table.name)
        prepared_df = table.arrange(df, sizes)
        table.overwrite_partitions(prepared_df, self.files_of(table.name), partitions)
        self.catalog.refresh(table, partitions)

    def rewrite_partitions(
        self,
        table: Table,
        df: DataFrame,
        partitions: Sequence[Partition],
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Like ``overwrite_partitions``, but ``df`` may read from the table itself.

        Spark replaces partitions one at a time, so an interruption could lose one. The new rows
        are therefore fully staged in a journal first, from which ``open`` can finish the rewrite.
        """
        with self.storage.working_folder(self.folder("_journal")) as journal_dir:
            df.select(*table.schema.names).write.parquet(
                journal_dir, compression="zstd"
            )
            pending = {"journal": journal_dir, "partitions": partitions}
            self._write("unfinished", table.name, pending)
            self._finish_rewrite(table, pending, prepare or table.arrange)

    def add_new(self, table: Table, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert the rows whose key is not yet in the table, without rewriting existing data."""
        self.create(table)
        new_df = join_lookup(
            df, self.read(table).select(*key_columns), key_columns, "left_anti"
        )
        self.append_once(
            uuid.uuid4().hex,
            (table, table.arrange(new_df), table.partitions_of(new_df)),
        )

    def append_once(
        self, batch_id: str, *appends: tuple[Table, DataFrame, Sequence[Partition]]
    ) -> None:
        """Append to multiple tables exactly once, using ``batch_id`` as the idempotency key.

        Each append is a (table, prepared DataFrame, partitions) tuple. Tasks write files in place,
        then a single record commits them across all tables. Until then, ``open`` rolls them back.
        """
        for table, *_ in appends:
            self.create(table)
        if self._read("batches", batch_id):
            return
        prefix = f"part-{uuid.uuid4().hex}"

        def write(
            table: Table, prepared_df: DataFrame, partitions: Sequence[Partition]
        ) -> None:
            pending = {"batch": batch_id, "prefix": prefix, "partitions": partitions}
            self._write("unfinished", table.name, pending)
            table.append(prepared_df, self.files_of(table.name), prefix)

        run_concurrently(self.spark, [partial(write, *append) for append in appends])
        self._write("batches", batch_id, {"prefix": prefix})
        for table, *_ in appends:
            self.open(table.name)

    def _finish_rewrite(
        self, table: Table, pending: dict, prepare: Callable[[DataFrame], DataFrame]
    ) -> None:
        df = self.spark.read.schema(table.schema).parquet(pending["journal"])
        table.overwrite_partitions(
            prepare(df), self.files_of(table.name), pending["partitions"]
        )
        self.catalog.refresh(table, pending["partitions"])
        self._write("unfinished", table.name, {})

    def _finish_append(self, table: Table, pending: dict) -> None:
        """Publish a committed batch, or rewrite the affected partitions to roll it back."""
        self.catalog.refresh(table, pending["partitions"])
        if self._read("batches", pending["batch"]).get("prefix") != pending["prefix"]:
            is_uncommitted = F.col("_metadata.file_name").startswith(pending["prefix"])
            df = self.table(table.name)
            uncommitted_df = df.filter(
                table.within(pending["partitions"]) & is_uncommitted
            )
            if not uncommitted_df.isEmpty():
                affected_partitions = table.partitions_of(uncommitted_df)
                committed_df = df.filter(
                    table.within(affected_partitions) & ~is_uncommitted
                )
                self.rewrite_partitions(table, committed_df, affected_partitions)
        self._write("unfinished", table.name, {})

    def _spare_version(self, *tables: Table) -> str:
        """Return a directory for the next version that none of these tables currently uses."""
        for table in tables:
            self.catalog.refuse_managed(table.name)
            self.open(table.name)
        current = [
            self._read("tables", table.name).get("version", "") for table in tables
        ]
        candidates = (
            f"{'-'.join(table.name for table in tables)}/{slot}" for slot in "abc"
        )
        return next(
            path for path in candidates if not any(v.startswith(path) for v in current)
        )

    def _point_at(self, table: Table, **storage_properties: str) -> None:
        self.catalog.forget(table.name)
        try:
            self._write("tables", table.name, table.as_record() | storage_properties)
        finally:
            self._attach(table.name)

    def _attach(self, name: str) -> Table | None:
        metadata = self._read("tables", name)
        if not metadata:
            return None
        table = Table.from_record(name, metadata)
        if not self.catalog.lists(name):
            data_dir = self.files_of(name)
            self.storage.make_folder(data_dir)
            self.catalog.enter_table(table, data_dir, metadata.get("format", "parquet"))
        return None if "external" in metadata else table

    def _read(self, kind: str, name: str) -> dict:
        return self.storage.read_record(self.folder(f"_{kind}/{name}"))

    def _write(self, kind: str, name: str, record: dict) -> None:
        self.storage.write_record(self.folder(f"_{kind}/{name}"), record)
