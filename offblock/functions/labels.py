"""Readable labels for coded columns, as SQL strings for views and as Columns for DataFrames."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Labels for the source's yes/no flags and cancellation codes.
FLAG_LABELS = {0: "No", 1: "Yes"}
CANCELLATION_REASONS = {"A": "Carrier", "B": "Weather", "C": "NAS", "D": "Security"}


def label_sql(column: str, labels: dict[int, str] | dict[str, str]) -> str:
    """Build a CASE expression mapping exact codes to labels; 'Unknown' if unmatched or null."""
    branches = " ".join(
        f"WHEN {code!r} THEN {label!r}" for code, label in labels.items()
    )
    return f"CASE {column} {branches} ELSE {UNKNOWN!r} END"


def flag_label(column: str) -> Column:
    """Map a 0/1 flag to 'No', 'Yes' or 'Unknown'."""
    return F.expr(label_sql(column, FLAG_LABELS))


def cancellation_reason(column: str) -> Column:
    """Map a cancellation code to its reason, or 'Unknown'."""
    return F.expr(label_sql(column, CANCELLATION_REASONS))
