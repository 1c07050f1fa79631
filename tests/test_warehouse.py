"""Tests for warehouse table loading, replacement and recovery from interrupted writes."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from offblock.plans.load import FLIGHTS_TABLE, load_with_schema_drift, load_table
from offblock.schemas import BIGINT, STRING, struct
from offblock.session import create_small_df
from offblock.sources.change_log import ChangeLog
from offblock.sources.tables import Table
from offblock.sources.warehouse import Warehouse
from tests.builders import data_files, make_flight, records_to_df, write_records
from tests.comparison import assert_same_rows, count_scanned_partitions
from tests.faults import stopping_at, tearing_record

NOTES = Table(
    "notes", struct(part=BIGINT, key=BIGINT, text=STRING), partition_by=("part",)
)

STORED_ROWS = [(1, 10, "a"), (1, 10, "a"), (2, 20, ""), (None, 30, None)]


@pytest.fixture
def notes(spark, warehouse) -> Warehouse:
    warehouse.replace(NOTES, create_small_df(spark, STORED_ROWS, NOTES.schema))
    return warehouse


def reopen_with_fresh_catalog(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse location with a catalog that has no existing metadata for it."""
    return Warehouse.reopen(warehouse.spark, warehouse.location)


def test_load_table_copies_source_data_and_fully_overwrites_table(tmp_path, warehouse):
    def load_years(*years: int | None):
        write_records(
            tmp_path / "lake/deep/flights.parquet", [make_flight(year=y) for y in years]
        )
        return load_table(
            warehouse, "flights", str(tmp_path / "lake"), cluster_column="year"
        )

    assert count_scanned_partitions(load_years(1990, 1991).filter("year = 1991")) == 1
    load_years(1992, 1992, None)
    write_records(tmp_path / "lake/deep/flights.parquet", [])
    assert_same_rows(
        warehouse.table("flights").select("year"), [(1992,), (1992,), (None,)]
    )


def test_load_table_supports_orc_format(spark, tmp_path, warehouse):
    records_to_df(spark, [make_flight()]).write.orc(str(tmp_path / "it's orc"))
    loaded_df = load_table(
        warehouse, "copy", str(tmp_path / "it's orc"), file_format="orc"
    )
    assert_same_rows(loaded_df, [tuple(make_flight().values())])


def test_missing_source_directory_does_not_truncate_table(tmp_path, notes):
    with pytest.raises(FileNotFoundError):
        load_table(notes, NOTES.name, str(tmp_path / "nowhere"), schema=NOTES.schema)
    assert_same_rows(notes.read(NOTES), STORED_ROWS)


def test_files_with_schema_drift_load_into_target_schema(tmp_path, warehouse):
    files = {
        "1988": {
            "Year": [1988],
            "AirTime": [61],
            "TailNum": pa.nulls(1),
            "Remarks": ["x"],
        },
        "a b/19 99": {
            "tailnum": ["N1", None],
            "airtime": [60.5, None],
            "year": [1999, None],
        },
    }
    (tmp_path / "lake/a b").mkdir(parents=True)
    for name, columns in files.items():
        pq.write_table(pa.table(columns), tmp_path / f"lake/{name}.parquet")

    load_with_schema_drift(warehouse, FLIGHTS_TABLE, str(tmp_path / "lake"))
    drift_df = reopen_with_fresh_catalog(warehouse).table("flights_schema_drift")
    loaded_df = warehouse.read(FLIGHTS_TABLE).select(
        "year", "airtime", "tailnum", "nasdelay"
    )
    assert_same_rows(
        loaded_df, [(1988, 61.0, None, None), (1999, 60.5, "N1", None), (None,) * 4]
    )
    assert drift_df.filter("stored_type IS NULL").count() == 2 * 26
    assert_same_rows(
        drift_df.filter("stored_type IS NOT NULL").drop("path"),
        [
            ("airtime", "bigint", "double"),
            ("tailnum", "void", "string"),
            ("remarks", "string", None),
        ],
    )


def test_fresh_catalog_discovers_existing_tables(notes):
    reopened = reopen_with_fresh_catalog(notes)
    assert_same_rows(reopened.read(NOTES), STORED_ROWS)
    assert reopened.open(NOTES.name) == NOTES


def test_upsert_defers_compaction_until_change_log_doubles(spark, tmp_path, warehouse):
    change_log = ChangeLog(warehouse, NOTES, ["key"])
    change_log.upsert(create_small_df(spark, STORED_ROWS[1:], NOTES.schema))
    files_before = data_files(tmp_path)
    change_log.upsert(create_small_df(spark, [(1, 10, None)], NOTES.schema))
    assert_same_rows(warehouse.read(NOTES), [(1, 10, None), *STORED_ROWS[2:]])
    assert len(data_files(tmp_path).items() ^ files_before.items()) == 1

    for i in range(8):
        change_log.upsert(create_small_df(spark, [(2, 20, str(i))], NOTES.schema))
    assert_same_rows(
        reopen_with_fresh_catalog(warehouse).read(NOTES),
        [(1, 10, None), (2, 20, "7"), STORED_ROWS[3]],
    )
    assert len(warehouse.read(NOTES).inputFiles()) < 5


def test_interrupted_partition_rewrite_recovers_without_data_loss(tmp_path, notes):
    filled_df = notes.read(NOTES).fillna("filled")
    with stopping_at(Table, "overwrite_partitions"):
        notes.rewrite_partitions(NOTES, filled_df, NOTES.partitions_of(filled_df))
    # Simulate the worst case: a crash after a partition is cleared but before it is rewritten.
    for path in data_files(tmp_path / "warehouse/notes/a/part=1"):
        write_records(path, [], NOTES.schema)
    reopened = reopen_with_fresh_catalog(notes)
    assert_same_rows(
        reopened.read(reopened.open(NOTES.name)),
        [*STORED_ROWS[:3], (None, 30, "filled")],
    )


def test_append_once_is_idempotent_after_interrupted_commit(spark, notes):
    batch_rows = [(1, 11, "b"), (5, 50, "b"), (None, 31, "b")]
    batch_df = create_small_df(spark, batch_rows, NOTES.schema)
    append_spec = (NOTES, batch_df, NOTES.partitions_of(batch_df))
    with tearing_record("_batches"):
        notes.append_once("first", append_spec)
    reopened = reopen_with_fresh_catalog(notes)
    assert reopened.read(reopened.require(NOTES.name, only_reading=True)).count() == 7
    assert_same_rows(reopened.read(reopened.require(NOTES.name)), STORED_ROWS)
    for _ in range(2):
        reopened.append_once("first", append_spec)
    assert_same_rows(reopened.read(NOTES), STORED_ROWS + batch_rows)


def test_interrupted_metadata_write_preserves_existing_table(notes):
    with tearing_record("_tables/notes"):
        notes.replace(NOTES, notes.read(NOTES).limit(0))
    assert_same_rows(notes.read(NOTES), STORED_ROWS)
    reopened = reopen_with_fresh_catalog(notes)
    reopened.replace(NOTES, reopened.read(NOTES).filter("part = 2"))
    assert_same_rows(reopen_with_fresh_catalog(notes).read(NOTES), STORED_ROWS[2:3])


def test_replace_pair_recovers_from_interrupted_and_failed_writes(spark, warehouse):
    good_table = Table("good", NOTES.schema)
    bad_table = Table("bad", NOTES.schema)
    df = create_small_df(spark, STORED_ROWS, NOTES.schema)
    warehouse.replace_pair(good_table, bad_table, df, F.expr("key > 20"))
    with tearing_record("_tables/bad"):
        warehouse.replace_pair(good_table, bad_table, df, F.expr("key > 20"))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace_pair(
            good_table, bad_table, df, F.expr("raise_error('made-up failure') IS NULL")
        )
    reopened = reopen_with_fresh_catalog(warehouse)
    assert_same_rows(reopened.read(good_table), STORED_ROWS[:3])
    assert_same_rows(reopened.read(bad_table), STORED_ROWS[3:])
    reopened.replace_pair(good_table, bad_table, df, F.lit(True))
    assert (reopened.read(good_table).count(), reopened.read(bad_table).count()) == (
        0,
        4,
    )


def test_failed_replace_leaves_table_unchanged(notes):
    failing_df = notes.read(NOTES).filter("raise_error('made-up failure') IS NULL")
    with pytest.raises(Exception, match="made-up failure"):
        notes.replace(NOTES, failing_df)
    assert_same_rows(reopen_with_fresh_catalog(notes).read(NOTES), STORED_ROWS)


def test_replace_can_repeatedly_overwrite_its_source_table(notes):
    for _ in range(3):
        notes.replace(
            NOTES, notes.read(NOTES).selectExpr("part + 1 AS part", "key", "text")
        )
    assert_same_rows(notes.read(NOTES).select("part"), [(4,), (4,), (5,), (None,)])


def test_insert_into_external_table_is_rejected(spark, tmp_path, warehouse):
    warehouse.define_external(NOTES, str(tmp_path / "elsewhere"))
    with pytest.raises(LookupError):
        warehouse.add_new(
            NOTES, create_small_df(spark, STORED_ROWS, NOTES.schema), ["key"]
        )


def test_replace_does_not_drop_existing_managed_table(spark, warehouse):
    df = create_small_df(spark, STORED_ROWS, NOTES.schema)
    df.write.saveAsTable(warehouse.qualified(NOTES.name))
    with pytest.raises(ValueError, match="managed"):
        warehouse.replace(NOTES, df.limit(1))
    assert_same_rows(warehouse.read(NOTES), STORED_ROWS)
