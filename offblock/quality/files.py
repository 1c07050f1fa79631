"""Checks on delivered files: download integrity, pre-load validation and type inference."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions import csv_fields
from offblock.operators.joins import join_lookup
from offblock.schemas import FLIGHT_COLUMNS
from offblock.sources import csv_lines, manifest
from offblock.sources.feeds import FLIGHT_FEED, YEARLY_SUFFIX

_VALUE_KINDS = ("null", "integer", "decimal", "text")


def _select_yearly_files(landed_files: DataFrame) -> DataFrame:
    files = landed_files.filter(F.col("label").endswith(YEARLY_SUFFIX))
    return files.withColumn(
        "names", F.expr(csv_fields.plain_fields("lower(header_line)"))
    )


def verify_downloads(landed_files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Compare each download's recorded size and MD5 checksum with the latest manifest."""
    expected = (
        manifest.explode_entries(manifest.get_latest_manifest(manifests))
        .groupBy("persistent_id")
        .agg(F.min_by(F.struct("filesize", "md5"), "entry_no").alias("expected"))
    )
    return landed_files.join(expected, "persistent_id", "left").selectExpr(
        "file_id",
        "label",
        "expected.filesize AS expected_size",
        "expected.md5 AS expected_md5",
        """CASE
            WHEN expected IS NULL THEN 'unlisted'
            WHEN filesize <> expected.filesize THEN 'size_differs'
            WHEN lower(md5) <> lower(expected.md5) THEN 'md5_differs'
            WHEN filesize = expected.filesize AND lower(md5) = lower(expected.md5) THEN 'ok'
            ELSE 'unverified'
        END AS status""",
    )


def validate(landed_files: DataFrame, flight_lines: DataFrame) -> DataFrame:
    """Count each yearly file's lines by parse outcome and flag whether the file passes."""
    files = _select_yearly_files(landed_files)
    parsed = csv_lines.parse(
        csv_lines.decode(flight_lines, FLIGHT_FEED),
        files.select("file_id", "label", "header_line"),
        FLIGHT_FEED,
        on=["file_id"],
    )
    predicates = {
        "total_lines": "true",
        "empty_lines": "verdict = 'empty'",
        "surplus_lines": f"verdict = '{csv_lines.SURPLUS_FIELDS}'",
        "bad_number_lines": f"verdict = '{csv_lines.BAD_NUMBER}'",
        "accepted_lines": "verdict IS NULL",
        "short_lines": "verdict IS NULL AND is_short",
        "other_year_lines": "verdict IS NULL AND string(year) <> left(label, 4)",
    }
    counts = (
        parsed.withColumn("verdict", F.expr("if(line = '', 'empty', reject_reason)"))
        .groupBy("file_id")
        .agg(
            *(
                F.expr(f"count_if({predicate}) AS {metric}")
                for metric, predicate in predicates.items()
            )
        )
    )
    return (
        files.join(counts, "file_id", "left")
        .fillna(0, list(predicates))
        .selectExpr(
            "file_id",
            "label",
            *predicates,
            f"bigint(size(array_except(array{FLIGHT_COLUMNS!r}, names))) AS missing_columns",
            "surplus_lines + bad_number_lines = 0 AS passes",
        )
    )


def infer_column_types(landed_files: DataFrame, flight_lines: DataFrame) -> DataFrame:
    """Infer column types for each yearly file independently and flag schema drift.

    A single missing value widens an integer column to double, which causes drift between files.
    """
    files = _select_yearly_files(landed_files).select("file_id", "names")
    column_window = Window.partitionBy("column_name")
    has_drift = F.min("inferred_type").over(column_window) != F.max(
        "inferred_type"
    ).over(column_window)
    return (
        files.selectExpr("file_id", "posexplode(names) AS (place, column_name)")
        .join(_count_value_kinds(files, flight_lines), ["file_id", "place"], "left")
        .selectExpr(
            "file_id",
            "bigint(place + 1) AS column_no",
            "column_name",
            *(f"zeroifnull({kind}_values) AS {kind}_values" for kind in _VALUE_KINDS),
            """CASE
                WHEN text_values > 0 THEN 'string'
                WHEN null_values + decimal_values > 0 THEN 'double'
                WHEN integer_values > 0 THEN 'bigint'
            END AS inferred_type""",
        )
        .withColumn("drifts", F.coalesce(has_drift, F.lit(False)))
    )


def _count_value_kinds(files: DataFrame, flight_lines: DataFrame) -> DataFrame:
    """Count values of each kind per file and column position, skipping lines with extra fields."""
    lines = csv_lines.decode(flight_lines.filter("length(line) > 0"), FLIGHT_FEED)
    kind_sql = f"""CASE
        WHEN {csv_fields.matches("field", csv_fields.INTEGER)} THEN 'integer'
        WHEN {csv_fields.is_missing("field")} THEN 'null'
        WHEN {csv_fields.matches("field", csv_fields.NUMBER_PATTERN)} THEN 'decimal'
        ELSE 'text'
    END"""
    padded_sql = "concat(fields, array_repeat('', width - size(fields)))"
    return (
        join_lookup(
            lines,
            files.selectExpr("file_id", "size(names) width"),
            ["file_id"],
            "inner",
        )
        .withColumn("fields", F.expr(csv_fields.plain_fields("line")))
        .selectExpr(
            "file_id",
            f"posexplode(if(size(fields) <= width, {padded_sql}, NULL)) AS (place, field)",
        )
        .withColumn("kind", F.expr(kind_sql))
        .groupBy("file_id", "place")
        .agg(
            *(
                F.expr(f"count_if(kind = '{kind}') AS {kind}_values")
                for kind in _VALUE_KINDS
            )
        )
    )
