"""Array and string expressions that scale near-linearly with text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimiser may inline an expression at every reference, which inside an array function
    means evaluating it once per element. Lambda variables are never inlined.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns, evaluating it once even if a downstream filter uses them."""
    return F.inline(F.array(struct))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, value: acc + value)


def prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums with a scan that doubles its stride on each pass."""

    def scan_step(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda x, i: x + F.ifnull(F.get(sums, i - stride), F.lit(0))
        )

    def scan(items: Column) -> Column:
        passes = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(
            F.transform(passes, lambda n: F.pow(2, n).cast("int")), items, scan_step
        )

    return let(values, scan)


def span(start: Column, end: Column) -> Column:
    """Build a text span from zero-based code point offsets, with ``end`` exclusive."""
    return F.struct(start.alias("start"), end.alias("end"))


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span.

    ``substring`` scans a string from the start, so this slices a fixed-width UTF-32 copy instead.
    """

    def extract_span(utf32: Column, bounds: Column) -> Column:
        span_bytes = F.substring(
            utf32, bounds.start * 4 + 1, (bounds.end - bounds.start) * 4
        )
        # The decoder strips one leading BOM, so prepend one to preserve a U+FEFF in the text.
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: extract_span(utf32, s)),
    )
