"""Lossless bit packing of small numeric values to reduce shuffle size.

Minutes, miles and clock times are stored as bigints and doubles, but nearly all fit in 16 bits.
Four values packed into one bigint compress far better than four separate columns.
"""

from collections.abc import Callable, Collection
from itertools import batched

from pyspark.sql import DataFrame

from offblock.schemas import BIGINT, DOUBLE


def with_packed_numerics(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    keys: Collection[str] = (),
) -> DataFrame:
    """Pack the numeric columns of ``df``, apply ``transform``, and unpack them again.

    ``transform`` must preserve all columns and read no numeric columns other than ``keys``. The
    integer part of each small value is packed into a shared bigint, and its own column keeps the
    remainder: usually zero, otherwise a fraction, a null or the high-order part of a large value.
    The unpacked columns come last in the result.
    """
    numeric_cols = {
        field.name for field in df.schema if field.dataType in (BIGINT, DOUBLE)
    }
    key_cols = {key.lower() for key in keys}
    cols_to_pack = [
        name
        for name in df.columns
        if name in numeric_cols and name.lower() not in key_cols
    ]
    aliases = {name: f"_rest_{i}" for i, name in enumerate(cols_to_pack)}
    pack_exprs = {}
    remainder_exprs = []
    unpack_exprs = {}
    for word_index, group in enumerate(batched(aliases.values(), 4)):
        word_col, bit_fields = f"_word_{word_index}", []
        for slot, alias in enumerate(group):
            # Avoid branching here: the generated code for a flight row gets too large to compile.
            int_part = f"coalesce(bigint(nanvl({alias} % 32768, 0)), 0)"
            bit_fields.append(f"shiftleft(32767 - {int_part}, {16 * slot})")
            remainder_exprs.append(f"{alias} - {int_part} AS {alias}")
            # Subtract the negated part to preserve signed zeros, which addition would lose.
            negated = f"(shiftright({word_col}, {16 * slot}) & 65535) - 32767"
            unpack_exprs[alias] = f"{alias} - ({negated}) AS {alias}"
        pack_exprs[word_col] = f"{' | '.join(bit_fields)} AS {word_col}"
    if not pack_exprs:
        return transform(df)
    other_cols = f"* EXCEPT ({', '.join(unpack_exprs)})"
    transformed_df = transform(
        df.withColumnsRenamed(aliases).selectExpr(
            *remainder_exprs, *pack_exprs.values(), other_cols
        )
    )
    original_names = {alias: name for name, alias in aliases.items()}
    return (
        transformed_df.selectExpr(other_cols, *unpack_exprs.values())
        .drop(*pack_exprs)
        .withColumnsRenamed(original_names)
    )
