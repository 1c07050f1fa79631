"""Sharded integer tables, packed into binary cells for shuffling and storage.

A corpus has about as many n-grams as words, so one Spark row per n-gram would take several times
the size of the text. Instead, each task encodes all its rows for a shard as a single binary cell
of varints, in which a frequent word's id takes one byte.
"""

import numpy as np
import pyarrow as pa

from offblock.llm.batches import from_byte_buffer, to_byte_buffer, find_run_starts


def encode_varints(rows: np.ndarray, row_offsets: np.ndarray | None = None) -> pa.Array:
    """Encode non-negative integers as LEB128, in one cell or one per ``row_offsets`` range."""
    remaining = rows.ravel()
    max_bytes = max(-(-int(remaining.max(initial=0)).bit_length() // 7), 1)
    remaining = remaining.astype(np.uint32) if max_bytes <= 4 else remaining
    encoded = np.empty((len(remaining), max_bytes), np.uint8)
    is_used = np.ones((len(remaining), max_bytes + 1), bool)
    for byte_index in range(max_bytes):
        low_bits = remaining.astype(np.uint8) & 127
        remaining = remaining >> 7
        is_used[:, byte_index + 1] = has_more = remaining > 0
        encoded[:, byte_index] = low_bits | has_more.view(np.uint8) << 7
    data = encoded.ravel().compress(is_used[:, :-1].ravel())
    if row_offsets is None:
        return from_byte_buffer(data, np.array([0, len(data)]))
    value_offsets = np.concatenate([[0], np.flatnonzero(data < 128) + 1])
    return from_byte_buffer(data, value_offsets[row_offsets * rows.shape[1]])


def decode_varints(cells: pa.Array, width: int) -> np.ndarray:
    """Decode all cells into a single array of rows with ``width`` columns."""
    data, _ = to_byte_buffer(cells)
    last_byte_offsets = np.flatnonzero(data < 128)
    sizes = np.diff(last_byte_offsets, prepend=-1)
    values = data[last_byte_offsets].astype(np.int64)
    pending, bytes_read = np.flatnonzero(sizes > 1), 1
    while len(pending):
        values[pending] = (
            values[pending] << 7 | data[last_byte_offsets[pending] - bytes_read] & 127
        )
        bytes_read += 1
        pending = pending.compress(sizes[pending] > bytes_read)
    return values.reshape(-1, width)


def cell_row_offsets(cells: pa.Array, width: int) -> np.ndarray:
    """Return the n + 1 row offsets that delimit the cells in the output of ``decode_varints``."""
    data, byte_offsets = to_byte_buffer(cells)
    return np.flatnonzero(data < 128).searchsorted(byte_offsets) // width


def compute_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign each key to a shard by hashing its last two ids (Brants et al., 2007).

    This co-locates an n-gram with all its suffixes down to the bigram, while spreading the
    continuations of a frequent word across all shards.
    """
    hashes = np.zeros(len(keys), np.uint64)
    for ids in keys.T[-2:]:
        hashes = (hashes ^ ids.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).astype(
        np.min_scalar_type(num_shards)
    )


def partition_by_shard(
    keys: np.ndarray, values: np.ndarray, num_shards: int
) -> dict[str, pa.Array]:
    """Partition keys and values by shard, returning ``shard`` and encoded ``cell`` columns."""
    shard_ids = compute_shard_ids(keys, num_shards)
    order = np.argsort(shard_ids, kind="stable")
    shard_starts = find_run_starts(shard_ids[order])
    cells = encode_varints(
        np.hstack([keys, values]).take(order, axis=0),
        np.append(shard_starts, len(order)),
    )
    return {
        "shard": pa.array(shard_ids[order[shard_starts]], pa.int64()),
        "cell": cells,
    }


def restore_key_order(
    keys: np.ndarray, results: np.ndarray, num_shards: int
) -> np.ndarray:
    """Reorder ``results`` from ``partition_by_shard`` order to the original order of ``keys``."""
    ordered = np.empty_like(results)
    ordered[np.argsort(compute_shard_ids(keys, num_shards), kind="stable")] = results
    return ordered


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the index of each input key among them."""
    order, group_starts = _group_keys(keys)
    inverse_indices = np.empty(len(keys), np.int64)
    inverse_indices[order] = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(keys))
    )
    return keys.take(order[group_starts], axis=0), inverse_indices


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of ``values`` for each key."""
    order, group_starts = _group_keys(keys)
    return keys.take(order[group_starts], axis=0), np.add.reduceat(
        values.take(order, axis=0), group_starts
    )


def lookup_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the values for ``query_keys``, or zeros if missing. ``keys`` must be ascending."""
    if not len(keys):
        return np.zeros((len(query_keys), values.shape[1]), np.int64)
    key_codes, query_codes = np.split(
        _encode_sort_keys(np.vstack([keys, query_keys])), [len(keys)]
    )
    indices = np.minimum(key_codes.searchsorted(query_codes), len(key_codes) - 1)
    return values.take(indices, axis=0) * (key_codes[indices] == query_codes)[:, None]


def _group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes = _encode_sort_keys(keys)
    order = np.argsort(codes)
    return order, find_run_starts(codes[order])


def _encode_sort_keys(keys: np.ndarray) -> np.ndarray:
    """Encode each composite key as a single integer, preserving lexicographic order."""
    codes = np.zeros(len(keys), np.int64)
    for ids in keys.T:
        base = int(ids.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * base >= 1 << 63:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * base + ids
    return codes
