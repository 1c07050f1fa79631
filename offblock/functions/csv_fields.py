"""SQL expression builders for parsing source CSV files: fields, null tokens and numbers.

These helpers take and return SQL strings. Parsing a flight line needs a few hundred operators,
and sending one expression to the JVM is much faster than making that many Column calls.
"""

from pyspark.sql.types import DataType, StructType

from offblock.schemas import BIGINT, DOUBLE

# Field values treated as null. Matching is case- and whitespace-sensitive.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

INTEGER = r"\A *[+-]?[0-9]+ *\z"
WHOLE_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.0+)? *\z"
NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"

# One RFC 4180 field. Possessive quantifiers prevent a stack overflow on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# The null token used by the source system.
_DEFAULT_NULL_TOKEN = "NA"


def matches(expr: str, pattern: str) -> str:
    """Build an RLIKE predicate for a Java regex, which must not contain single quotes."""
    return f"{expr} RLIKE r'{pattern}'"


def is_missing(field: str) -> str:
    """Check whether the field is null or a null token."""
    return f"({field} IS NULL OR {field} IN {NULL_TOKENS!r})"


def plain_fields(line: str) -> str:
    """Split a line on every comma, without handling quotes."""
    return f"split({line}, ',')"


def is_well_quoted(line: str) -> str:
    """Check that quotes enclose whole fields and that embedded quotes are escaped by doubling."""
    return matches(line, rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def quoted_fields(line: str) -> str:
    """Split a line with valid quoting into fields and unquote them."""
    fields = f"regexp_extract_all(concat(',', {line}), r',({_FIELD_PATTERN})', 1)"
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return f"""transform({fields}, field -> if(startswith(field, '"'), {unquoted}, field))"""


def typed_value(field: str, data_type: DataType) -> str:
    """Cast a field to ``data_type``; null if it is missing or invalid.

    Spark's casts alone are too lenient: they also accept '1e3', 'Infinity' and '7d'.
    """
    if data_type == BIGINT:
        integer_part = f"substring_index({field}, '.', 1)"
        return f"if({matches(field, WHOLE_NUMBER_PATTERN)}, try_cast({integer_part} AS BIGINT), NULL)"
    if data_type == DOUBLE:
        return (
            f"if({matches(field, NUMBER_PATTERN)}, try_cast({field} AS DOUBLE), NULL)"
        )
    return f"if({is_missing(field)}, NULL, {field})"


def build_simple_line_pattern(schema: StructType) -> str:
    """Build a regex for lines that ``parse_simple_line`` and ``typed_value`` parse identically.

    Fields must be in schema order, and each must be an unquoted number or word, NA, or empty.
    """
    other_null_tokens = "|".join(
        token
        for token in NULL_TOKENS
        if token.isalpha() and token != _DEFAULT_NULL_TOKEN
    )
    string_pattern = rf"(?!(?:{other_null_tokens})(?:,|\z))[A-Za-z0-9]*+"
    numeric_patterns = {
        BIGINT: rf"(?:-?[0-9]{{1,15}}+|{_DEFAULT_NULL_TOKEN}|)",
        DOUBLE: rf"(?:-?[0-9]{{1,15}}+(?:\.[0-9]++)?+|{_DEFAULT_NULL_TOKEN}|)",
    }
    return (
        r"\A"
        + ",".join(
            numeric_patterns.get(field.dataType, string_pattern) for field in schema
        )
        + r"\z"
    )


def parse_simple_line(line: str, schema: StructType) -> str:
    """Parse a line matching ``build_simple_line_pattern`` into a struct using ``from_csv``."""
    return f"from_csv({line}, '{schema.simpleString()}', map('nullValue', '{_DEFAULT_NULL_TOKEN}'))"
