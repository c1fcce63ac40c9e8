"""A corpus as rows of compressed blocks, and the Arrow steps in which tasks work on those."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.llm.staging import get_shuffle_partitions, store

BLOCK_BYTES = 4 << 20
PAYLOAD_SCHEMA = "key long, payload binary"
MESSAGE_SCHEMA = "key long, sender long, payload binary"

# What a row weighs beside its text, so that a block of empty texts is bounded too.
_ROW_BYTES = 64


def _make_schema_caster(schema: str) -> Callable[[pa.Table | dict], pa.Table]:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.table(
        {name: columns[name] for name in fields.names}
    ).cast(fields)


def rebatch_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Table]:
    """Regroup batches of any size into blocks that hold at most ``block_bytes`` of ``text`` beyond their last one."""
    held, room = [], block_bytes
    for batch in batches:
        while len(batch):
            filled = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES)
            rows = min(np.searchsorted(filled, room) + 1, len(batch))
            held.append(batch[:rows])
            batch = batch[rows:]
            room = room - filled[rows - 1]
            if room <= 0:
                yield pa.Table.from_batches(held)
                held, room = [], block_bytes
    if held:
        yield pa.Table.from_batches(held)


def map_text_blocks(
    frame: DataFrame,
    step: Callable[[pa.Table], pa.Table | dict],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply a step to each block of consecutive rows with a ``text``, without a shuffle."""
    conform = _make_schema_caster(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_into_blocks(batches, block_bytes):
            yield from conform(step(block)).combine_chunks().to_batches()

    return frame.mapInArrow(run, schema)


def map_payloads(
    frame: DataFrame, step: Callable[[int, bytes], pa.Table | dict], schema: str
) -> DataFrame:
    """Apply a step to the ``key`` and ``payload`` of each row, without a shuffle."""
    conform = _make_schema_caster(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, payload in zip(batch["key"], batch["payload"]):
                yield from conform(step(key.as_py(), payload.as_py())).to_batches()

    return frame.select("key", "payload").mapInArrow(run, schema)


def map_groups(
    frame: DataFrame, step: Callable[[int, pa.Table], pa.Table | dict], schema: str
) -> DataFrame:
    """Apply a step to each ``key`` and its rows. The caller chooses keys so that these are of bounded size."""
    conform = _make_schema_caster(schema)
    return frame.groupBy("key").applyInArrow(
        lambda key, rows: conform(step(key[0].as_py(), rows)), schema
    )


def map_groups_balanced(
    frame: DataFrame, step: Callable[[int, pa.Table], pa.Table | dict], schema: str
) -> DataFrame:
    """:func:`gather` for costly steps on keys that count from 0. Tasks take those in turn, where hashes would clump."""
    conform = _make_schema_caster(schema)
    tasks = get_shuffle_partitions(frame.sparkSession)
    dealt = frame.withColumn(
        "task", (F.col("key") % tasks).cast("int")
    ).repartitionById(tasks, "task")
    return dealt.groupBy("task", "key").applyInArrow(
        lambda key, rows: conform(step(key[1].as_py(), rows)), schema
    )


def deliver(
    frame: DataFrame,
    messages: DataFrame,
    step: Callable[[int, bytes | None, pa.Table], pa.Table | dict],
    schema: str,
) -> DataFrame:
    """Apply a step to each ``key``, its ``payload`` in the frame if it has one, and the messages addressed to it."""
    conform = _make_schema_caster(schema)

    def run(key, own, received):
        return conform(
            step(
                key[0].as_py(),
                own["payload"][0].as_py() if len(own) else None,
                received,
            )
        )

    # Fresh column identities, as the messages usually derive from the same frame.
    payloads = frame.select(
        F.col("key").alias("key"), F.col("payload").alias("payload")
    )
    return (
        payloads.groupBy("key")
        .cogroup(messages.groupBy("key"))
        .applyInArrow(run, schema)
    )


def pack_table(table: pa.Table) -> bytes:
    """A table as a compressed Arrow stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack_table(payload: bytes) -> pa.Table:
    """The inverse of :func:`pack_table`."""
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Equally long columns of 64-bit numbers, compressed byte position by byte position and without leading zeros."""
    numbers = [np.ascontiguousarray(column).view("<u8") for column in columns]
    widths = [
        (int(column.max(initial=0)).bit_length() + 7) // 8 or 1 for column in numbers
    ]
    planes = [
        column.view(np.uint8)[position::8]
        for column, width in zip(numbers, widths)
        for position in range(width)
    ]
    return bytes([len(widths), *widths]) + zstandard.compress(np.concatenate(planes), 1)


def unpack(payload: bytes) -> np.ndarray:
    """The columns given to :func:`pack`, as the rows of an integer matrix."""
    widths = payload[1 : 1 + payload[0]]
    planes = np.frombuffer(
        zstandard.decompress(payload[1 + len(widths) :]), np.uint8
    ).reshape(sum(widths), -1)
    numbers = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
    places = (
        (column, position)
        for column, width in enumerate(widths)
        for position in range(width)
    )
    for (column, position), plane in zip(places, planes):
        numbers[column, :, position] = plane
    return numbers.view("<i8")[:, :, 0]


@dataclass(frozen=True)
class BlockStore:
    """Stored blocks of rows with a ``text``. A row's block and position never change, whichever task is retried."""

    frame: DataFrame
    rows: int
    size: int

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        encode: Callable[[pa.Table], bytes] = pack_table,
    ) -> BlockStore:
        """Pack a frame's rows where they lie."""

        def packed(rows: pa.Table) -> dict:
            payload = encode(rows.drop_columns("key"))
            return {
                "key": rows["key"][:1],
                "payload": [payload],
                "rows": [len(rows)],
                "size": [rows["text"].nbytes],
            }

        numbered = texts.withColumn("key", F.monotonically_increasing_id())
        frame = map_text_blocks(
            numbered,
            packed,
            "key long, payload binary, rows long, size long",
            block_bytes,
        )
        frame = store(frame, "blocks")
        rows, size = frame.agg(F.sum("rows"), F.sum("size")).first()
        return cls(frame, rows or 0, size or 0)
