"""Publish the catalogue of files listed in source manifests, and track unreadable manifests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from offblock.schemas import BIGINT, DATE, STRING, struct
from offblock.sources import manifest
from offblock.sources.tables import Table
from offblock.sources.warehouse import Warehouse

CATALOGUE = Table(
    "manifest_files",
    struct(
        manifest_id=BIGINT,
        entry_no=BIGINT,
        label=STRING,
        description=STRING,
        restricted=BooleanType(),
        categories=ArrayType(STRING),
        data_file_id=BIGINT,
        persistent_id=STRING,
        filename=STRING,
        content_type=STRING,
        filesize=BIGINT,
        checksum_type=STRING,
        checksum_value=STRING,
        creation_date=DATE,
    ),
)

UNREADABLE_MANIFESTS = Table(
    "unreadable_manifests", struct(manifest_id=BIGINT, status=STRING)
)


def publish_catalogue(warehouse: Warehouse, manifests: DataFrame) -> None:
    """Overwrite the catalogue and unreadable manifests tables in a single pass."""
    entries = manifest.explode_entries_with_failures(manifests)
    warehouse.replace_pair(
        CATALOGUE,
        UNREADABLE_MANIFESTS,
        entries,
        fails=F.col("status") != manifest.USABLE,
    )
