"""Count range join matches without materializing the joined pairs."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.joins import join_lookup
from offblock.session import register_pickle_by_value
from offblock.sources.scratch import materialize

register_pickle_by_value(__name__)

_BLOCK_BITS = 10
_BLOCK_SIZE = 1 << _BLOCK_BITS


def count_range_matches(
    probes: DataFrame,
    points: DataFrame,
    join_keys: Sequence[str],
    by: Sequence[str],
    cell_rows: int = 500_000,
) -> DataFrame:
    """Count probe-point matches with equal ``join_keys``, grouped by the probe columns in ``by``.

    A point has an integer ``position`` and a probe has a range from ``first`` to ``last``. Both
    have a ``level`` and a ``tag``, and represent ``copies`` rows. ``pairs`` counts the points in
    range whose tag differs from the probe's, and ``reaching`` counts the subset whose level is at
    least the probe's. None of these columns may be null.

    Positions are bucketed into blocks, so a skewed key is spread across tasks, and the cost is
    O(n log n) in the input rows regardless of the number of matches. A key's rows in one block form
    a cell, and cells larger than ``cell_rows`` are split further. Both inputs are read twice.
    """
    cell_keys = ["block", *join_keys]
    common_cols = [*join_keys, "level", "tag", "copies"]
    bucketed_probes = probes.selectExpr(
        *dict.fromkeys([*common_cols, *by]),
        "first",
        "last",
        f"explode(sequence(first >> {_BLOCK_BITS}, last >> {_BLOCK_BITS})) AS block",
    )
    bucketed_points = points.selectExpr(
        *common_cols, "position AS first", f"position >> {_BLOCK_BITS} AS block"
    )
    output_schema = bucketed_probes.selectExpr(
        *by, "0L AS pairs", "0L AS reaching"
    ).schema.toNullable()
    tile_keys = [*cell_keys, "tile"]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cell_ids in _rebatch_by_cell(batches, tile_keys):
            yield from _count_in_cells(table, cell_ids).select(
                output_schema.names
            ).to_batches()

    return (
        _with_tile(
            bucketed_probes.unionByName(bucketed_points, allowMissingColumns=True),
            cell_keys,
            cell_rows,
        )
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
        .mapInArrow(count_partition, output_schema)
        .groupBy(*by)
        .agg(F.sum("pairs").alias("pairs"), F.sum("reaching").alias("reaching"))
    )


def _with_tile(df: DataFrame, cell_keys: Sequence[str], cell_rows: int) -> DataFrame:
    """Add a ``tile`` column, which is 0 unless the cell exceeds ``cell_rows``.

    An oversized cell is split into a square grid of tiles. Each probe is replicated across one grid
    row and each point across one grid column, so every probe-point pair shares exactly one tile.
    """
    grid_size = F.ceil(F.count("*") / cell_rows).alias("side")
    oversized_cells = materialize(
        df.groupBy(*cell_keys).agg(grid_size).filter("side > 1")
    )
    return (
        join_lookup(df, oversized_cells, cell_keys)
        .fillna(1, "side")
        .withColumn("own", F.expr("pmod(xxhash64(first, level, tag), side)"))
        .withColumn("other", F.expr("explode(sequence(0, side - 1))"))
        .withColumn(
            "tile", F.expr("if(last IS NULL, other * side + own, own * side + other)")
        )
        .select(*df.columns, "tile")
    )


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch], cell_keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Realign sorted batches to cell boundaries, yielding each table with its rows' cell IDs."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        key_changes = [
            pc.not_equal(table[key][1:], table[key][:-1]).to_numpy()
            for key in cell_keys
        ]
        cell_ids = np.append(0, np.any(key_changes, axis=0).cumsum())
        last_cell_start = np.searchsorted(cell_ids, cell_ids[-1])
        if last_cell_start:
            yield table[:last_cell_start], cell_ids[:last_cell_start]
        pending = table[last_cell_start:].to_batches()
    if pending:
        table = pa.Table.from_batches(pending)
        yield table, np.zeros(len(table), np.int64)


def _count_in_cells(table: pa.Table, cell_ids: np.ndarray) -> pa.Table:
    """Return the probes in ``table`` that have matches, with ``pairs`` and ``reaching`` counts."""
    is_probe = table["last"].is_valid().to_numpy()
    probes = table.filter(is_probe)
    block_start = table["block"].to_numpy() * _BLOCK_SIZE
    start = np.maximum(table["first"].to_numpy() - block_start, 0)
    stop = np.minimum(
        probes["last"].to_numpy() + 1 - block_start[is_probe], _BLOCK_SIZE
    )
    weights = table["copies"].to_numpy()
    rank = np.unique(table["level"].to_numpy(), return_inverse=True)[1]
    tag_ids = table["tag"].combine_chunks().dictionary_encode().indices.to_numpy()
    cell_tag_ids = np.unique(cell_ids * len(table) + tag_ids, return_inverse=True)[1]

    def count_in_range(group_ids: np.ndarray) -> np.ndarray:
        return _sum_range_weights(group_ids, start, stop, rank, weights, is_probe)

    pairs, reaching = (
        count_in_range(cell_ids) - count_in_range(cell_tag_ids)
    ) * weights[is_probe]
    probe_counts = probes.append_column("pairs", [pairs]).append_column(
        "reaching", [reaching]
    )
    return probe_counts.filter(pairs > 0)


def _sum_range_weights(
    group_ids: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    rank: np.ndarray,
    weights: np.ndarray,
    is_probe: np.ndarray,
) -> np.ndarray:
    """Sum the in-range point weights in each probe's group: overall, and at or above its rank.

    Each range is decomposed into dyadic intervals of 1, 2, 4... positions, at most two per size.
    For each size, the points are sorted by interval and rank, and interval totals are looked up
    in their prefix sums using binary search.
    """
    is_point, stride = ~is_probe, len(rank)
    offsets = group_ids * _BLOCK_SIZE + start
    points = offsets[is_point]
    low = offsets[is_probe]
    high = group_ids[is_probe] * _BLOCK_SIZE + stop
    min_rank = rank[is_probe]
    range_sums = np.zeros((2, len(min_rank)), np.int64)
    while (low < high).any():
        keys = points * stride + rank[is_point]
        order = keys.argsort()
        keys = keys[order]
        prefix_sums = np.append(0, weights[is_point][order].cumsum())
        for bound, interval in ((low, low), (high, high - 1)):
            active = np.flatnonzero((low < high) & (bound % 2 == 1))
            base = interval[active] * stride
            totals = prefix_sums[
                keys.searchsorted([base, base + min_rank[active], base + stride])
            ]
            range_sums[:, active] += totals[2] - totals[:2]
        points = points // 2
        low = (low + 1) // 2
        high = high // 2
    return range_sums
