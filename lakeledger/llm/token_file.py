"""A file format for token ids: one concatenated id array with compressed document boundaries.

Each row of the stored table is a segment: the ids of many documents, one after another, and the documents'
end positions as an Elias-Fano code. The lowest bits of each end are stored as they are; the high parts, which
never fall, are a bit row in which the i-th set bit lies at (high part of end i) + i. A select structure, the
position of every 512th set bit, finds any document's end without decoding those before it. A boundary takes
about 2 + log2(mean document length) bits instead of 64. Ids take two bytes where a segment's all fit.

Segments are Parquet rows with binary columns, so any storage that Spark reaches can hold them. Documents lie
in ascending order of their key; a segment ends at ``SEGMENT_TOKENS`` ids, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEGMENT_TOKENS = 2_000_000
SELECT_EVERY = 512
#: Writing tasks whose start positions (two integers each) are sent to every reading task; more are joined.
BROADCAST_PARTS = 100_000

SEGMENT_SCHEMA = (
    "part int, part_start long, n_tokens long, n_docs int, without_id int, doc_ids binary, id_bytes int, ids binary, "
    "low_width int, low_bits binary, high_bits binary, select_samples binary"
)


class EliasFano:
    """A sorted list of non-negative integers with random access, in near-minimal space."""

    def __init__(self, low_width: int, low_bits: bytes, high_bits: bytes, select_samples: bytes):
        self.low_width, self.low_bits, self.high_bits = low_width, low_bits, high_bits
        self.select_samples = select_samples
        self._high = np.frombuffer(high_bits, np.uint8)
        self._samples = np.frombuffer(select_samples, "<u4")

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """``values``: ascending, all under 2^31."""
        values = np.asarray(values, np.int64)
        width = max(0, int(values[-1] // len(values)).bit_length() - 1) if len(values) else 0
        low = (values[:, None] >> np.arange(width)) & 1
        set_bits = (values >> width) + np.arange(len(values))
        high = np.zeros(int(set_bits[-1]) + 1 if len(values) else 0, np.uint8)
        high[set_bits] = 1
        return cls(
            width,
            np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(),
            set_bits[::SELECT_EVERY].astype("<u4").tobytes(),
        )

    def _select(self, i: int) -> int:
        """The position of the i-th set bit, from the nearest sample before it."""
        at = int(self._samples[i // SELECT_EVERY])
        left = i % SELECT_EVERY
        byte = at // 8
        bits = int(self._high[byte]) >> (at % 8) << (at % 8)
        while bits.bit_count() <= left:
            left -= bits.bit_count()
            byte += 1
            bits = int(self._high[byte])
        for _ in range(left):
            bits &= bits - 1
        return byte * 8 + (bits & -bits).bit_length() - 1

    def __getitem__(self, i: int) -> int:
        first = i * self.low_width
        window = int.from_bytes(self.low_bits[first // 8 : (first + self.low_width + 7) // 8], "little")
        low = (window >> (first % 8)) & ((1 << self.low_width) - 1)
        return (self._select(i) - i) << self.low_width | low

    def decode(self, n: int) -> np.ndarray:
        """All ``n`` values at once."""
        high = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[:n] - np.arange(n)
        low = np.unpackbits(np.frombuffer(self.low_bits, np.uint8), count=n * self.low_width, bitorder="little")
        weights = 1 << np.arange(self.low_width, dtype=np.int64)
        return (high << self.low_width) + low.reshape(n, self.low_width) @ weights


def _segment(part: int, part_start: int, doc_ids: list[int | None], tokens: list[bytes]) -> dict:
    without_id = doc_ids.count(None)  # they come first
    ids = np.frombuffer(b"".join(tokens), "<u4")
    width = 2 if not len(ids) or ids.max() < 2**16 else 4
    ends = EliasFano.encode(np.cumsum([len(row) // 4 for row in tokens]))
    return {
        "part": part, "part_start": part_start, "n_tokens": len(ids), "n_docs": len(doc_ids),
        "without_id": without_id, "doc_ids": np.array(doc_ids[without_id:], "<i8").tobytes(), "id_bytes": width, "ids": ids.astype(f"<u{width}").tobytes(),
        "low_width": ends.low_width, "low_bits": ends.low_bits, "high_bits": ends.high_bits,
        "select_samples": ends.select_samples,
    }


def write_token_file(
    docs: DataFrame, path: str, make_encoder: Callable[[], Callable[[str | None], bytes]]
) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to the new folder ``path`` in ``doc_id`` order.

    ``make_encoder`` runs once a task and returns a function from a text, which may be null, to packed
    little-endian 32-bit ids. Documents without ids keep their boundary. Rows with a null ``doc_id`` come
    first; rows that share a ``doc_id`` are all kept, side by side.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_encoder()
        part = TaskContext.get().partitionId()
        schema = None
        doc_ids, tokens, held, start = [], [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if held >= SEGMENT_TOKENS:
                    yield _batch(_segment(part, start, doc_ids, tokens))
                    start += held
                    doc_ids, tokens, held = [], [], 0
                doc_ids.append(doc_id)
                tokens.append(encode(text.as_py()))
                held += len(tokens[-1]) // 4
        if doc_ids:
            yield _batch(_segment(part, start, doc_ids, tokens))

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.option("compression", "zstd").parquet(path)


_ARROW_TYPES = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
_SEGMENT_FIELDS = [tuple(field.split()) for field in SEGMENT_SCHEMA.split(", ")]


def _batch(row: dict) -> pa.RecordBatch:
    return pa.record_batch({name: pa.array([row[name]], _ARROW_TYPES[kind]) for name, kind in _SEGMENT_FIELDS})


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers)."""
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row for each task that wrote: a running sum over so few is no burden for one task.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("tokens_before"))

    if parts.count() <= BROADCAST_PARTS:
        parts = F.broadcast(parts)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                (row,) = batch.slice(at, 1).to_pylist()
                boundaries = EliasFano(row["low_width"], row["low_bits"], row["high_bits"], row["select_samples"])
                ends = boundaries.decode(row["n_docs"])
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4").tobytes()
                yield pa.record_batch(
                    {
                        "doc_id": pa.array([None] * row["without_id"] + np.frombuffer(row["doc_ids"], "<i8").tolist(), pa.int64()),
                        "start": pa.array(row["tokens_before"] + row["part_start"] + starts),
                        "n_tokens": pa.array(ends - starts),
                        "ids": pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                    }
                )

    return stored.join(parts, "part").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
