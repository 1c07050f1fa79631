"""Read CSV files as text lines and parse each line using its own file's header.

Spark's CSV parser maps fields to the schema by position, supports only one null token and accepts
some malformed numbers. These files vary in column order and need strict validation, so only simple
lines that match a regex (nearly all of them) take the fast path through that parser. The rest take
a slow path that casts field by field, at several times the cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from offblock.functions import csv_fields
from offblock.operators.joins import join_lookup
from offblock.schemas import BIGINT, DOUBLE, STRING
from offblock.sources.feeds import Feed

BAD_QUOTING = "bad_quoting"
SURPLUS_FIELDS = "surplus_fields"
BAD_NUMBER = "bad_number"


def read_file_lines(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read each ``line`` after the header, unmodified, from one file that may span many tasks.

    Header detection relies on the first split coming first in its task in a single-file scan.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "value",
        "_metadata.file_block_start + monotonically_increasing_id() % (1L << 33) AS after",
    )
    return lines_df.filter("after > 0").selectExpr(
        f"{_decode_sql('value', feed)} AS line"
    )


def read_part_lines(
    spark: SparkSession, root: str, labels: Sequence[str], feed: Feed
) -> DataFrame:
    """Read small part files whole and return each ``line`` after the header with its ``label``."""
    folders = [f"{root}/label={label}" for label in labels]
    reader = spark.read.schema("value STRING, label STRING").option("basePath", root)
    return (
        reader.text(folders, wholetext=True)
        .selectExpr("label", rf"split({_decode_sql('value', feed)}, '\n') AS lines")
        .selectExpr("label", "explode(slice(lines, 2, size(lines) - 2)) AS line")
    )


def read_header(spark: SparkSession, path: str, feed: Feed) -> str:
    """Return a file's first line, including any trailing carriage return."""
    first_split_df = spark.read.text(path, lineSep="\n").filter(
        "_metadata.file_block_start = 0"
    )
    header = first_split_df.selectExpr(_decode_sql("value", feed)).first()
    return header[0] if header else ""


def undeclared_columns(header_line: str, feed: Feed) -> list[tuple[int, str]]:
    """Return the 1-based position and name of each undeclared or duplicate header column."""
    names = header_line.replace('"', "").split(",")
    lower_names = [name.lower() for name in names]
    declared_indices = {
        lower_names.index(name) for name in feed.schema.names if name in lower_names
    }
    return [(i + 1, name) for i, name in enumerate(names) if i not in declared_indices]


def _decode_sql(column: str, feed: Feed) -> str:
    if feed.encoding == "UTF-8":
        return f"make_valid_utf8({column})"
    return f"decode(binary({column}), '{feed.encoding}')"


def decode(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Decode ``line`` using the feed's encoding, unless it is already a string."""
    if lines_df.schema["line"].dataType == STRING:
        return lines_df
    return lines_df.selectExpr(
        "* EXCEPT (line)", f"decode(line, '{feed.encoding}') AS line"
    )


def parse(
    lines_df: DataFrame, files_df: DataFrame, feed: Feed, on: Sequence[str]
) -> DataFrame:
    """Parse each text ``line`` using the ``header_line`` of its matching row in ``files_df``.

    The result has the columns of both inputs, ``reject_reason``, ``bad_column``, ``is_short`` and
    the feed's columns, which are null for rejected rows. Values of any extra columns in the file
    go in ``undeclared``. Group or partition by ``reject_reason`` instead of filtering on it:
    predicate pushdown moves the filter below the projection and repeats the whole parse.
    """
    passthrough_cols = [
        *lines_df.columns,
        *(c for c in files_df.columns if c not in (*on, "header_line")),
    ]
    well_quoted = csv_fields.is_well_quoted("line") if feed.quoted else "true"
    reject_reason_sql = f"""CASE
        WHEN NOT {well_quoted} THEN '{BAD_QUOTING}'
        WHEN array_size(_fields) > _width THEN '{SURPLUS_FIELDS}'
        WHEN _offender IS NOT NULL THEN '{BAD_NUMBER}'
    END"""
    values_sql = f"""CASE
        WHEN reject_reason IS NOT NULL THEN NULL
        WHEN _ordinary IS NOT NULL THEN {csv_fields.parse_simple_line("_ordinary", feed.schema)}
        ELSE {_slow_path_sql(_typed_struct_sql(feed))}
    END"""
    field_sql = csv_fields.typed_value("get(_fields, int(other.column_no) - 1)", STRING)
    undeclared_sql = f"""transform(
        if(reject_reason IS NULL AND size(_others) > 0, _others, NULL),
        other -> struct(other.column_no column_no, other.column_name column_name, {field_sql} value)
    )"""
    return (
        _with_fields(
            join_lookup(lines_df, _file_layouts(files_df, feed), on, "inner"), feed
        )
        .selectExpr(
            "*", f"{_slow_path_sql(_first_invalid_column_sql(feed))} AS _offender"
        )
        .selectExpr("*", f"{reject_reason_sql} AS reject_reason")
        .selectExpr("*", f"{values_sql} AS _values")
        .selectExpr(
            *passthrough_cols,
            "reject_reason",
            f"if(reject_reason = '{BAD_NUMBER}', _offender, NULL) AS bad_column",
            "(array_size(_fields) < _width) IS TRUE AS is_short",
            f"{undeclared_sql} AS undeclared",
            "_values.*",
        )
    )


def _file_layouts(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Derive each file's column count (``_width``), declared column indices (``_at``), whether its
    header matches the schema exactly (``_in_order``), and its extra columns (``_others``).
    """
    header = csv_fields.plain_fields("""replace(lower(header_line), '"')""")
    raw_header = csv_fields.plain_fields("""replace(header_line, '"')""")
    declared_names = f"array({', '.join(map(repr, feed.schema.names))})"
    columns = f"transform({raw_header}, (name, at) -> struct(at + 1L column_no, name column_name))"
    return files_df.selectExpr(
        "*",
        f"size({header}) AS _width",
        f"transform({declared_names}, name -> int(array_position({header}, name)) - 1) AS _at",
        f"{header} = {declared_names} AS _in_order",
    ).selectExpr(
        "* EXCEPT (header_line)",
        f"filter({columns}, (one, at) -> NOT array_contains(_at, at)) AS _others",
    )


def _with_fields(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``_ordinary``: the line in schema order, or null if it cannot take the fast path.

    Lines that do not already qualify for the fast path are split into ``_fields``, which are
    reordered to match the schema as ``_texts``.
    """
    pattern = csv_fields.build_simple_line_pattern(feed.schema)
    split = csv_fields.quoted_fields if feed.quoted else csv_fields.plain_fields
    is_simple = f"_in_order AND {csv_fields.matches('line', pattern)}"
    reordered = f"regexp_extract(array_join(_texts, ',', ''), r'{pattern}', 0)"
    if feed.verbatim:
        is_simple, reordered = "false", "''"
    return (
        lines_df.selectExpr("*", f"if({is_simple}, NULL, {split('line')}) AS _fields")
        .selectExpr(
            "*", "transform(nvl2(_fields, _at, NULL), at -> get(_fields, at)) AS _texts"
        )
        .selectExpr("*", f"if(_fields IS NULL, line, {reordered}) AS _matched")
        .selectExpr("*", "nullif(_matched, '') AS _ordinary")
    )


def _slow_path_sql(expression: str) -> str:
    """Build SQL that evaluates ``expression`` over ``texts``, or returns null for fast-path lines.

    Spark skips codegen for lambdas, so wrapping this long, rarely used expression in one keeps
    the generated method that runs on every line under the JVM's JIT size limit.
    """
    return f"if(_ordinary IS NULL, transform(array(_texts), texts -> {expression})[0], NULL)"


def _typed_value_sql(feed: Feed, index: int) -> str:
    field = feed.schema[index]
    if field.name in feed.verbatim:
        return f"if(texts[{index}] = '', NULL, texts[{index}])"
    return csv_fields.typed_value(f"texts[{index}]", field.dataType)


def _typed_struct_sql(feed: Feed) -> str:
    values = (
        f"{_typed_value_sql(feed, i)} AS {name}"
        for i, name in enumerate(feed.schema.names)
    )
    return f"struct({', '.join(values)})"


def _first_invalid_column_sql(feed: Feed) -> str:
    """Build SQL that names the first numeric column holding neither a number nor a null token."""
    names = ", ".join(f"'{field.name}'" for field in feed.schema)
    types = ", ".join(f"'{field.dataType.simpleString()}'" for field in feed.schema)
    is_invalid = f"""NOT {csv_fields.is_missing("text")} AND CASE kind
        WHEN 'bigint' THEN {csv_fields.typed_value("text", BIGINT)} IS NULL
        WHEN 'double' THEN {csv_fields.typed_value("text", DOUBLE)} IS NULL
    END"""
    position = f"array_position(zip_with(texts, array({types}), (text, kind) -> {is_invalid}), true)"
    return f"get(array({names}), int({position}) - 1)"
