"""Shuffle numeric columns between blocks and partitions as compressed messages.

With one message per sender and receiver, the message count would grow quadratically with corpus
size. Each sender therefore emits at most ``FAN_OUT`` messages. If there are more receivers, rows
are hashed into buckets of receivers, and each further shuffle merges a bucket's messages and
splits them again.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tipsmith.llm.batches import (
    lengths_to_offsets,
    compress_columns,
    concat_ranges,
    decompress_columns,
)

FAN_OUT = 512
ROWS_AT_ONCE = 2_000_000
MESSAGE_SCHEMA = (
    "bucket long, origin long, size long, runs binary, rows binary, reals binary"
)


@dataclass(frozen=True)
class Mail:
    """A columnar payload whose rows are grouped into runs with the same sender and receiver.

    Integer columns must precede float columns. A run is never split or internally reordered in
    transit, so responses match requests by position and need no join keys.
    """

    senders: np.ndarray
    receivers: np.ndarray
    sizes: np.ndarray
    columns: Sequence[np.ndarray]

    @classmethod
    def addressed(
        cls, sender: int, receivers: np.ndarray, columns: Sequence[np.ndarray]
    ) -> "Mail":
        """Group one sender's rows into runs by receiver, in ``argsort_by_receiver`` order."""
        order = argsort_by_receiver(receivers)
        receivers, *columns = (column.take(order) for column in (receivers, *columns))
        run_starts = np.flatnonzero(
            np.append(len(order) > 0, receivers[1:] != receivers[:-1])
        )
        sizes = np.diff(run_starts, append=len(order))
        return cls(
            np.full(len(run_starts), sender), receivers[run_starts], sizes, columns
        )

    @classmethod
    def opened(cls, messages: Sequence[dict]) -> "Mail":
        def decode_columns(message: dict) -> list[np.ndarray]:
            float_columns = np.frombuffer(message["reals"]).reshape(-1, message["size"])
            return [*decompress_columns(message["rows"]), *float_columns]

        runs = np.concatenate(
            [np.frombuffer(message["runs"], "<i8") for message in messages]
        )
        columns = map(np.concatenate, zip(*map(decode_columns, messages)))
        return cls(*runs.reshape(-1, 3).T, list(columns))

    def answered(self, columns: Sequence[np.ndarray]) -> "Mail":
        """Build a response with one row per request row, addressed to the original sender."""
        return Mail(self.receivers, self.senders, self.sizes, columns)

    def sorted_by(self, keys: np.ndarray) -> "Mail":
        """Return a copy with the runs stably sorted by ``keys``, which holds one key per run."""
        order = np.argsort(keys, kind="stable")
        row_idx = concat_ranges(
            lengths_to_offsets(self.sizes)[order], self.sizes[order]
        )
        run_fields = (
            values[order] for values in (self.senders, self.receivers, self.sizes)
        )
        return Mail(*run_fields, [column[row_idx] for column in self.columns])


@dataclass(frozen=True)
class Route:
    """A multi-hop shuffle from senders to receivers. ``rising`` is passed to ``compress_columns``."""

    n_senders: int
    n_receivers: int
    rising: int = 0
    fan_out: int = field(default_factory=lambda: FAN_OUT)

    def send(self, payload: Mail) -> Iterator[tuple]:
        """Serialize one sender's payload into ``MESSAGE_SCHEMA`` rows."""
        if len(payload.sizes):
            yield from self._parcels(
                payload, int(_mix_hash(payload.senders)[0]) % self.n_senders, 1
            )

    def delivered(self, messages: DataFrame, hop: int = 1) -> DataFrame:
        """Relay messages through further shuffles until each ``bucket`` equals its receiver."""
        if self._arrives(hop):
            return messages
        schema = ddl_to_arrow_schema(MESSAGE_SCHEMA)

        def relay(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for payload in unpack_in_chunks(iter_rows(batches)):
                yield to_record_batch(
                    self._parcels(payload, key[1].as_py(), hop + 1), schema
                )

        relayed_df = messages.groupBy("bucket", "origin").applyInArrow(
            relay, MESSAGE_SCHEMA
        )
        return self.delivered(relayed_df, hop + 1)

    def _arrives(self, hop: int) -> bool:
        return self.fan_out**hop >= self.n_receivers

    def _parcels(self, payload: Mail, origin: int, hop: int) -> Iterator[tuple]:
        buckets = payload.receivers
        if not self._arrives(hop):
            buckets = _mix_hash(buckets) % self.fan_out**hop
        if len(np.unique(buckets)) < len(buckets):
            payload, buckets = payload.sorted_by(buckets), np.sort(buckets)
        runs = np.column_stack(
            [payload.senders, payload.receivers, payload.sizes]
        ).astype("<i8")
        run_bounds = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
        row_bounds = lengths_to_offsets(payload.sizes)[run_bounds]
        for run_start, run_stop, row_start, row_stop in zip(
            run_bounds, run_bounds[1:], row_bounds, row_bounds[1:]
        ):
            bucket_columns = [column[row_start:row_stop] for column in payload.columns]
            int_bytes = compress_columns(
                [column for column in bucket_columns if column.dtype.kind != "f"],
                self.rising,
            )
            float_bytes = b"".join(
                column.tobytes()
                for column in bucket_columns
                if column.dtype.kind == "f"
            )
            header = buckets[run_start], origin // self.fan_out, row_stop - row_start
            yield *header, runs[run_start:run_stop].tobytes(), int_bytes, float_bytes


def argsort_by_receiver(receivers: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by ascending receiver."""
    # Downcast because NumPy uses radix sort for integers of up to 16 bits.
    min_dtype = np.min_scalar_type(receivers.max(initial=0))
    return np.argsort(receivers.astype(min_dtype), kind="stable")


def unpack_in_chunks(messages: Iterable[dict]) -> Iterator[Mail]:
    """Deserialize messages in chunks of bounded row count, however many a receiver gets."""
    pending, n_rows = [], 0
    for message in messages:
        pending.append(message)
        if (n_rows := n_rows + message["size"]) >= ROWS_AT_ONCE:
            yield Mail.opened(pending)
            pending, n_rows = [], 0
    if pending:
        yield Mail.opened(pending)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _mix_hash(numbers: np.ndarray) -> np.ndarray:
    mixed = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(32)).astype(np.int64)
