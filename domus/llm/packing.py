"""Packing documents into training sequences of a fixed length.

Documents are packed by best-fit decreasing in many partitions at once. Lower bounds
from dual feasible functions tell which partitions can't be packed any tighter; the
others exchange their loosely filled sequences and are packed again.
"""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from domus.llm.batches import without
from domus.llm.tokens import shared_tokenizer
from domus.operators.keys import stage

SEQUENCE_LENGTH = 2048
_PIECE = "piece int, start bigint, length bigint, ids_crc32 bigint"


def cut_into_pieces(
    documents: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH, end_id: int = 0, keep_ids: bool = False
) -> DataFrame:
    """The token ids of every ``text``, closed by ``end_id``, in pieces of at most ``length``.

    ``tokenizer`` is the path of a tokenizer file, read on the driver. Returns the
    other columns with ``piece`` (from 0), ``start`` (ids before it), its ``length`` and
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers), and with
    ``keep_ids`` the ``ids``. Only texts with more ids are cut; then all pieces but
    the first are full. A null text is like an empty one: its one id is the end.
    Repeated rows are cut one by one; columns named like the results are replaced.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    added = StructType.fromDDL(_PIECE + (", ids array<int>" if keep_ids else ""))
    kept = without(documents, ["text", *added.fieldNames()])
    rows = without(documents.withColumn("_text", F.col("text")), ["text", *added.fieldNames()])
    schema = StructType([*kept.schema.fields, *added.fields])
    end = np.uint32(end_id).tobytes()

    def run(batches):
        encoder = shared_tokenizer(shared.value)
        for batch in batches:
            source, pieces = [], []
            texts = batch.column(batch.num_columns - 1).to_pylist()
            encoded = itertools.chain.from_iterable(encoder.ids(texts[i : i + 500]) for i in range(0, len(texts), 500))
            for row, ids in enumerate(encoded):
                ids += end
                n = len(ids) // 4
                at, number = 0, 0
                size = n % length or min(n, length)
                while at < n:
                    part = ids[4 * at : 4 * (at + size)]
                    source.append(row)
                    pieces.append((number, at, size, zlib.crc32(part), *([np.frombuffer(part, np.int32)] if keep_ids else [])))
                    at, number, size = at + size, number + 1, length
            columns = [batch.column(i).take(pa.array(source, pa.int32())) for i in range(batch.num_columns - 1)]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            columns += [pa.array(values, t) for values, t in zip(zip(*pieces), types)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return rows.mapInArrow(run, schema)


def lower_bound(count: np.ndarray) -> int:
    """Sequences needed at least by ``count[n]`` documents of each length n up to the capacity.

    The largest bound of two families of dual feasible functions: one rounds large
    lengths up to a full sequence and drops small ones, the other rounds all lengths
    to multiples of a fraction of the sequence.
    """
    capacity = len(count) - 1
    size = np.arange(capacity + 1)
    n_from = lambda x: np.cumsum(count[::-1])[::-1][x]  # documents of length x or more
    total = np.concatenate([[0], np.cumsum(count * size)])
    k = np.arange(0, capacity // 2 + 1)
    full = np.where(k > 0, n_from(np.minimum(capacity - k + 1, capacity)), 0)
    middle = total[capacity - k + 1] - total[k]
    best = int((-(-(full * capacity + middle) // capacity)).max())
    for m in range(1, 21):
        grid = (m + 1) * size
        # in units of 1 / (capacity * m)
        value = np.where(grid % capacity == 0, size * m, grid // capacity * capacity)
        best = max(best, int(-(-(count * value).sum() // (capacity * m))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each document, the longest placed first, each where it leaves least room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # rooms: a bit for each amount of room that some sequence has
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at, used = capacity, used, used + 1
        sequence[i], offset[i] = at, capacity - room
        left = room - n
        if left:
            with_room[left].append(at)
            rooms |= 1 << left
    return sequence, offset


def _repack(group: pd.DataFrame, capacity: int, number: int) -> pd.DataFrame:
    """Pack one partition; ``open`` marks the documents that the next exchange may move.

    A partition that has been packed before keeps its sequences unless the new ones
    are fewer.
    """
    lengths = group["length"].to_numpy(np.int64)
    sequence, offset = best_fit_decreasing(lengths, capacity)
    used, before = sequence.max() + 1, group["sequence_id"].nunique()
    if number == 0 or used < before:
        # unique numbers: round, partition, place in the partition
        base = (number << 56) + (int(group["_partition"].iloc[0]) << 28)
        group = group.assign(sequence_id=base + sequence, offset=offset)
    else:
        sequence, used = pd.factorize(group["sequence_id"])[0], before
    room = capacity - np.bincount(sequence, lengths, minlength=used).astype(np.int64)
    if used == lower_bound(np.bincount(lengths, minlength=capacity + 1)):
        loose = room == room.max()  # certified: only the emptiest sequence may still share with other partitions'
    else:
        loose = room > capacity // 256
    return group.assign(open=(loose & (room > 0))[sequence])


def _repacker(columns: list[str], capacity: int, number: int):
    return lambda group: _repack(group, capacity, number)[columns]


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, partition_rows: int = 100_000, rounds: int = 4) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each, in as few sequences as can be reached.

    Needs ``length`` (1 to ``capacity``); other columns are carried along and those
    named like the results replaced. Rows are dealt evenly to partitions of about
    ``partition_rows``, whatever their values. After each round the total is compared
    with the lower bound of all lengths, of which only the histogram reaches the
    driver. While there is a gap, loosely filled sequences are dealt to new
    partitions with others' and packed again, for at most ``rounds`` rounds; a round
    never needs more sequences than the one before. An empty table packs to an empty one.
    """
    rows = without(pieces, ["sequence_id", "offset"])
    schema = StructType([*rows.schema.fields, *StructType.fromDDL("sequence_id bigint, offset bigint, open boolean").fields])
    result = [f.name for f in schema.fields if f.name != "open"]
    deal = F.xxhash64(F.monotonically_increasing_id())
    todo = stage(rows, "pieces").withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint"), "open": F.lit(True)})
    done: list[DataFrame] = []
    for number in range(rounds):
        partitions = max(1, -(-todo.count() // partition_rows))
        dealt = todo.withColumn("_partition", F.pmod(deal, F.lit(partitions)))
        packed = stage(dealt.groupBy("_partition").applyInPandas(_repacker(schema.fieldNames(), capacity, number), schema), "packed")
        done.append(packed.filter("not open").select(result))
        todo = packed.filter("open")
        # what is still open: can its lengths do with fewer sequences?
        count = np.zeros(capacity + 1, np.int64)
        for n, k in todo.groupBy("length").count().collect():
            count[n] = k
        if todo.select("sequence_id").distinct().count() <= lower_bound(count):
            break
        deal = F.xxhash64("sequence_id", F.lit(number))
    done.append(todo.select(result))
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionByName(part)
    return whole
