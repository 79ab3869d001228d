"""Packing of documents into training sequences of equal cost.

Attention makes a long document dearer than several short ones with as many
tokens, so sequences of equal length can differ widely in cost. Documents
are assigned, longest first, to the sequence with the lowest estimated cost
that still has room. What fits nowhere whole is cut to fill the rooms left,
so no sequence needs padding.

Every task packs the documents it reads, window by window. Nothing is
shuffled, and a lost task gives the same sequences when it runs again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.tokens import WordTokenizer, vocabulary_path
from gridpulse.sources.tables import table_path

CAPACITY = 4096
END_OF_DOCUMENT = 2
# Tokens packed together; bounds a task's memory.
WINDOW = 4_000_000
# Cost of a token, and of a pair of tokens that attend to each other, in
# units of one token's cost in the linear layers of a mid-sized model.
LINEAR_COST, PAIR_COST = 1.0, 1 / 8192

PIECE_FIELDS = (
    "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_cost double"
)


def attention_cost(length):
    return LINEAR_COST * length + PAIR_COST * length * length


def sequence_sizes(tokens: int, capacity: int) -> list[int]:
    """Full sequences, then powers of two for the rest: sizes without padding."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def assign(lengths: list[int], capacity: int) -> tuple[list[tuple[int, int, int, int, int]], np.ndarray]:
    """Pieces (document, start, length, sequence, offset), and the sequences' costs.

    Every token lies in one piece and every sequence is filled to its size.
    Ties go to the earlier document and the earlier sequence.
    """
    pieces: list[tuple[int, int, int, int, int]] = []
    rest: list[tuple[int, int, int]] = []
    whole = 0
    for doc, n in enumerate(lengths):
        full = n // capacity
        pieces += [(doc, i * capacity, capacity, whole + i, 0) for i in range(full)]
        whole += full
        if n % capacity:
            rest.append((doc, full * capacity, n % capacity))
    room = np.array(sequence_sizes(sum(n for _, _, n in rest), capacity), np.int64)
    used = np.zeros(len(room), np.int64)
    cost = np.zeros(len(room))

    def put(doc: int, start: int, n: int, at: int) -> None:
        pieces.append((doc, start, n, whole + at, int(used[at])))
        room[at] -= n
        used[at] += n
        cost[at] += attention_cost(n)

    homeless = []
    for doc, start, n in sorted(rest, key=lambda p: -p[2]):
        at = int(np.argmin(np.where(room >= n, cost, np.inf)))
        if room[at] >= n:
            put(doc, start, n, at)
        else:
            homeless.append((doc, start, n))
    open_ = sorted(np.flatnonzero(room), key=lambda i: (-room[i], i))
    for doc, start, n in homeless:
        while n:
            at = int(open_[0])
            part = min(n, int(room[at]))
            put(doc, start, part, at)
            start, n = start + part, n - part
            if not room[at]:
                open_.pop(0)
    return pieces, np.concatenate([np.full(whole, attention_cost(capacity)), cost])


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, special_tokens: bool = False) -> DataFrame:
    """Token sequences of at most ``capacity`` tokens that hold all of ``docs``.

    ``tokenizer`` is the path of a vocabulary file, readable on every machine.
    Returns one row per piece of a document: its id, ``start`` (tokens of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and the
    sequence's estimated cost. A document ends with one end-of-document id; a
    null or empty text is that id alone. Names of special tokens inside a text
    are ordinary text unless ``special_tokens`` is set. Each row of ``docs`` is a document of
    its own, also when ids repeat or are null. Other columns are ignored. An
    empty table gives no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")

    def packed(window: list[tuple[object, np.ndarray]], first: int, type_: pa.DataType) -> tuple[Iterator[pa.RecordBatch], int]:
        pieces, cost = assign([len(ids) for _, ids in window], capacity)
        pieces.sort(key=lambda p: (p[3], p[4]))

        def batches() -> Iterator[pa.RecordBatch]:
            for i in range(0, len(pieces), 1000):
                part = pieces[i : i + 1000]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([window[d][0] for d, *_ in part], type_),
                        pa.array([p[1] for p in part], pa.int64()),
                        pa.array([p[2] for p in part], pa.int64()),
                        pa.array([window[d][1][s : s + n].tobytes() for d, s, n, *_ in part], pa.binary()),
                        pa.array([len(window[d][1]) for d, *_ in part], pa.int64()),
                        pa.array([first + p[3] for p in part], pa.int64()),
                        pa.array([p[4] for p in part], pa.int64()),
                        pa.array([float(cost[p[3]]) for p in part], pa.float64()),
                    ],
                    names=[id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_cost"],
                )

        return batches(), first + len(cost)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordTokenizer(tokenizer, special_tokens=special_tokens).encode
        end = np.array([END_OF_DOCUMENT], np.uint32)
        sequence = TaskContext.get().partitionId() << 33
        window, tokens, type_ = [], 0, pa.int64()
        for batch in batches:
            type_ = batch.schema.field(0).type
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    window.append((doc_id, np.concatenate([encode(text), end]).astype("<u4")))
                    tokens += len(window[-1][1])
                    if tokens >= WINDOW:
                        out, sequence = packed(window, sequence, type_)
                        yield from out
                        window, tokens = [], 0
        if window:
            yield from packed(window, sequence, type_)[0]

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, {PIECE_FIELDS}")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences, with a checksum of each piece's ids."""
    pieces = pack(spark.read.parquet(table_path(data_dir, "documents")), vocabulary_path(), special_tokens=True)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_cost"
    )
