"""Serialize integer tables as compressed payloads (parcels) to avoid shuffling individual rows.

A table is a matrix of shape (columns, records).
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from siloscope.llm.arrays import run_starts, argsort_by_keys

MESSAGE_SCHEMA = "shard bigint, sender bigint, parcel binary"

_MERGE_AFTER = 1 << 21


def pack(table: Sequence[np.ndarray]) -> bytes:
    """Compress non-negative columns, using only the byte planes each column's maximum needs."""
    planes, widths = [], []
    for column in table:
        widths.append((int(column.max(initial=1)).bit_length() + 7) // 8)
        column_bytes = np.ascontiguousarray(column, "<i8").view(np.uint8).reshape(-1, 8)
        planes.append(np.ascontiguousarray(column_bytes[:, : widths[-1]].T))
    return bytes([len(widths), *widths]) + zstandard.compress(b"".join(planes), 1)


def unpack(parcel: bytes) -> np.ndarray:
    widths = parcel[1 : parcel[0] + 1]
    planes = np.frombuffer(zstandard.decompress(parcel[len(widths) + 1 :]), np.uint8)
    n_records = len(planes) // sum(widths)
    planes = iter(planes.reshape(sum(widths), n_records))
    table = np.zeros((len(widths), n_records, 8), np.uint8)
    for column, width in zip(table, widths):
        for byte in range(width):
            column[:, byte] = next(planes)
    return table.view("<i8")[..., 0]


def partition_by_shard(
    table: Sequence[np.ndarray], shards: np.ndarray, sender: int
) -> pa.RecordBatch:
    """Partition a table into one message per non-empty shard, preserving record order."""
    order = argsort_by_keys(shards)
    starts = run_starts(shards[order])
    partitions = (order[start:end] for start, end in pairwise([*starts, len(order)]))
    payloads = [pack([column[indices] for column in table]) for indices in partitions]
    return build_message_batch(shards[order[starts]], sender, payloads)


def build_message_batch(
    shards: Sequence[int], sender: int, payloads: list[bytes]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.array(shards, pa.int64()),
            "sender": np.full(len(payloads), sender, np.int64),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def deserialize_messages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the shard, sender and deserialized table of each message."""
    for batch in batches:
        for shard, sender, payload in zip(
            batch["shard"], batch["sender"], batch["parcel"]
        ):
            yield shard.as_py(), sender.as_py(), unpack(payload.as_py())


def batch_messages(
    messages: Iterable[tuple[int, int, np.ndarray]], batch_size: int
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Group deserialized messages into (senders, tables) batches of about ``batch_size`` records."""
    senders, tables, n_buffered = [], [], 0
    for _, sender, table in messages:
        senders.append(sender)
        tables.append(table)
        if (n_buffered := n_buffered + table.shape[1]) >= batch_size:
            yield senders, tables
            senders, tables, n_buffered = [], [], 0
    if tables:
        yield senders, tables


def sum_by_key(table: Sequence[np.ndarray], keys: int) -> np.ndarray:
    """Group by the first ``keys`` columns and sum the rest. The result is sorted by key."""
    order = argsort_by_keys(*table[:keys])
    starts = run_starts(*(column[order] for column in table[:keys]))
    first_indices = order[starts]
    result = np.empty((len(table), len(starts)), np.int64)
    for column, target in zip(table[:keys], result):
        column.take(first_indices, out=target, mode="clip")
    for column, target in zip(table[keys:], result[keys:]):
        np.add.reduceat(column[order], starts, out=target)
    return result


def sum_stream_by_key(tables: Iterable[np.ndarray], keys: int) -> np.ndarray:
    """Apply :func:`sum_by_key` across one or more tables, in memory proportional to the result."""
    buffer, n_merged, n_pending = [], 0, 0
    for table in tables:
        if n_pending > max(n_merged, _MERGE_AFTER):
            buffer = [sum_by_key(np.hstack(buffer), keys)]
            n_merged, n_pending = buffer[0].shape[1], 0
        buffer.append(table)
        n_pending += table.shape[1]
    buffer = np.hstack(buffer)
    return sum_by_key(buffer, keys)
