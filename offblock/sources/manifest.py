"""Parse versions of the source's nested JSON manifest and the files they list."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.operators.windows import number_rows
from offblock.sources.feeds import DIMENSION_FEEDS, FLIGHT_FEED, YEARS, year_to_label

DOWNLOAD_PREFIX = (
    "https://archive.example/api/access/datafile/:persistentId?persistentId="
)

USABLE = "ok"

MANIFEST_SCHEMA = """
    datasetVersion STRUCT<files ARRAY<STRUCT<
        label STRING,
        description STRING,
        restricted BOOLEAN,
        categories ARRAY<STRING>,
        dataFile STRUCT<
            id BIGINT,
            persistentId STRING,
            filename STRING,
            contentType STRING,
            filesize BIGINT,
            md5 STRING,
            checksum STRUCT<type STRING, value STRING>,
            creationDate STRING
        >
    >>>
"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_ENTRY_COLUMNS = (
    "manifest_id",
    "bigint(place + 1) AS entry_no",
    "entry.label",
    "entry.description",
    "entry.restricted",
    "entry.categories",
    "entry.dataFile.id AS data_file_id",
    "entry.dataFile.persistentId AS persistent_id",
    "entry.dataFile.filename",
    "entry.dataFile.contentType AS content_type",
    "entry.dataFile.filesize",
    "entry.dataFile.md5",
    "entry.dataFile.checksum.type AS checksum_type",
    "entry.dataFile.checksum.value AS checksum_value",
    r"""try_cast(
        regexp_substr(entry.dataFile.creationDate, r'\A(?!0000)\d{4}-\d\d-\d\d\z') AS DATE
    ) AS creation_date""",
)


def _is_json() -> Column:
    """Check whether ``body`` is exactly one JSON value.

    from_json alone partially parses truncated documents and ignores trailing content. To detect
    both, wrap the body in a two-element array with its own hash as a sentinel. A body cannot
    contain its own hash, so the parser reaches the sentinel only after consuming the entire body.
    """
    sentinel = F.sha2("body", 256)
    envelope = F.concat(F.lit("["), "body", F.lit(',"'), sentinel, F.lit('"]'))
    trailing = F.slice(
        F.from_json(envelope, "ARRAY<STRING>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return trailing.eqNullSafe(F.array(sentinel))


def _parse_file_list() -> Column:
    """Parse the file entries in ``body``; null if it is invalid JSON or has no file list."""
    return F.when(
        _is_json(), F.from_json("body", MANIFEST_SCHEMA)["datasetVersion"]["files"]
    )


def _with_files_and_status(manifests: DataFrame) -> DataFrame:
    """Add the parsed ``files`` column and a ``status`` column giving the reason if it is null."""
    status = (
        F.when(F.col("files").isNotNull(), USABLE)
        .when(_is_json(), "no_file_list")
        .otherwise("invalid_json")
    )
    return manifests.withColumn("files", _parse_file_list()).withColumn(
        "status", status
    )


def read_manifest_file(
    spark: SparkSession, path: str, manifest_id: int = 1
) -> DataFrame:
    """Read a JSON file into the manifests DataFrame that this module's functions expect."""
    body_df = spark.read.text(path, wholetext=True)
    return body_df.select(F.lit(manifest_id).cast("bigint"), "value").toDF(
        "manifest_id", "body"
    )


def get_latest_manifest(manifests: DataFrame) -> DataFrame:
    """Return the latest manifest. Its id is collected first so the scan can skip older bodies."""
    (latest_id,) = manifests.agg(F.max("manifest_id")).first()
    return manifests.filter(F.col("manifest_id") == F.lit(latest_id))


def explode_entries(manifests: DataFrame) -> DataFrame:
    """Return one row per file entry, numbered from 1 within its manifest."""
    entries = manifests.select(
        "manifest_id", F.posexplode(_parse_file_list()).alias("place", "entry")
    )
    return entries.selectExpr(*_ENTRY_COLUMNS)


def explode_entries_with_failures(manifests: DataFrame) -> DataFrame:
    """Like ``explode_entries``, but add ``status`` and a placeholder row per invalid manifest."""
    return (
        _with_files_and_status(manifests)
        .select(
            "manifest_id", "status", F.posexplode_outer("files").alias("place", "entry")
        )
        .filter(f"place IS NOT NULL OR status <> '{USABLE}'")
        .selectExpr(*_ENTRY_COLUMNS, "status")
    )


def get_current_ids(manifests: DataFrame) -> DataFrame:
    """Return the persistent id of the first entry for each label in the latest manifest."""
    return (
        explode_entries(get_latest_manifest(manifests))
        .groupBy("label")
        .agg(F.min_by("persistent_id", "entry_no").alias("persistent_id"))
    )


def check_health(manifests: DataFrame) -> DataFrame:
    """Return the validation status and file count of each manifest."""
    return _with_files_and_status(manifests).selectExpr(
        "manifest_id", "status", "bigint(array_size(files)) AS entries"
    )


def build_download_plan(
    manifests: DataFrame,
    years: Iterable[int] = YEARS,
    url_prefix: str = DOWNLOAD_PREFIX,
) -> DataFrame:
    """Return the download URL and data lake paths of each required file, per manifest.

    Each manifest's file array is filtered within its own row, which avoids a shuffle.
    """
    targets = [
        (year_to_label(year), FLIGHT_FEED.folder, "flight_data_") for year in years
    ]
    targets += [(label, feed.folder, "") for label, feed in DIMENSION_FEEDS.items()]
    targets_sql = ", ".join(f"struct{target!r}" for target in targets)
    matched = (
        manifests.select("manifest_id", _parse_file_list().alias("files"))
        .selectExpr("*", f"inline(array({targets_sql})) AS (label, folder, prefix)")
        .withColumn(
            "ids", F.expr("filter(files, f -> f.label = label).dataFile.persistentId")
        )
        .withColumns(
            {
                "match_count": F.zeroifnull(F.array_size("ids")).cast("bigint"),
                "persistent_id": F.get("ids", 0),
                "stem": F.substring_index("label", ".", 1),
            }
        )
    )
    status = (
        F.when(F.col("match_count") == 0, "missing")
        .when(F.col("persistent_id").isNull(), "no_id")
        .otherwise("ok")
    )
    return matched.select(
        "manifest_id",
        "label",
        "match_count",
        "persistent_id",
        F.concat(F.lit(url_prefix), "persistent_id").alias("download_url"),
        status.alias("status"),
        F.format_string("%s/csv/%s%s", "folder", "prefix", "label").alias("raw_path"),
        F.format_string("%s/parquet/%s%s.parquet", "folder", "prefix", "stem").alias(
            "parquet_path"
        ),
    )


def diff_manifests(manifests: DataFrame) -> DataFrame:
    """Return the labels added, removed or replaced between consecutive valid manifests."""
    file_ids = F.transform(
        _parse_file_list(), lambda f: F.struct(f.label, f.dataFile.persistentId)
    )
    # A null filter would be pushed below the projection and parse each body a second time.
    non_null_files = F.explode(F.array_compact(F.array(file_ids)))
    valid_manifests = manifests.select("manifest_id", non_null_files.alias("files"))
    versions, _ = number_rows(valid_manifests, ["manifest_id"], "version")
    previous_versions = versions.selectExpr(
        "version + 1 AS version",
        "manifest_id AS previous_id",
        "files AS previous_files",
    )
    entries = (
        versions.join(previous_versions, "version")
        .selectExpr(
            "manifest_id",
            "previous_id",
            "stack(2, 'old', previous_files, 'new', files) AS (side, files)",
        )
        .selectExpr(
            "manifest_id", "previous_id", "side", "posexplode(files) AS (place, file)"
        )
    )

    def get_first_entry(side: str) -> Column:
        entry = F.struct("place", "file.persistentId")
        return F.min(F.when(F.col("side") == side, entry)).alias(side)

    return (
        entries.filter("file.label IS NOT NULL")
        .groupBy("manifest_id", "file.label", "previous_id")
        .agg(get_first_entry("old"), get_first_entry("new"))
        .filter(
            "old IS NULL OR new IS NULL OR old.persistentId IS DISTINCT FROM new.persistentId"
        )
        .selectExpr(
            "manifest_id",
            "label",
            "previous_id",
            "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'replaced')) AS change_kind",
            "old.persistentId AS old_persistent_id",
            "new.persistentId AS new_persistent_id",
        )
    )
