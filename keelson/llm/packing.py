"""Packing documents into full training sequences.

Every partition tokenises its documents and packs their pieces by best fit, longest first.  Nearly
full sequences are finished.  The others travel on as single items into fewer partitions, where they
are packed again, until one task holds the rest or nothing fits together any more.  Only lengths and
piece descriptions move between tasks, never texts or token ids.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.texts import saved

# Split pattern of the byte-level vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_encoder(tokenizer_json: str):
    """An encoder (text -> uint32 ids) for a byte-level BPE vocabulary in ``tokenizers`` format.

    The vocabulary is run by ``tiktoken``, which gives the same ids several times faster.  Added
    tokens inside a text get their own ids, as in the original library.
    """
    import tiktoken

    spec = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # Printable bytes stand for themselves, the others for the code points from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)


def cut(length: int, capacity: int) -> list[int]:
    """Piece lengths of a document: full pieces, the remainder first."""
    return [length % capacity] * (length % capacity > 0) + [capacity] * (length // capacity)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of every item: longest items first, each into the open bin with the least room
    that still holds it."""
    bins = np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some open bin has room r
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b, opened = capacity, opened, opened + 1
        bins[i] = b
        if room > need:
            with_room[room - need].append(b)
            rooms |= 1 << (room - need)
    return bins


def pack_items(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Pack all items of a partition (``length``, ``members``) into items of at most ``capacity``."""
    items = pa.Table.from_batches(list(batches) or [pa.RecordBatch.from_pylist([])]).combine_chunks()
    if not items.num_rows:
        return
    members = items["members"].combine_chunks()
    if isinstance(members, pa.ChunkedArray):
        members = members.chunk(0)
    bins = best_fit(items["length"].to_numpy(), capacity)
    order = np.argsort(bins, kind="stable")
    sizes = np.diff(members.offsets.to_numpy())[order]
    starts = np.flatnonzero(np.diff(bins[order], prepend=-1))  # first item of each bin
    parts = members.take(pa.array(order)).flatten()
    first = np.concatenate(([0], np.cumsum(sizes)))[starts]  # first member of each bin
    lengths = parts.field("length").to_numpy()
    before = np.cumsum(lengths) - lengths
    counts = np.diff(first, append=len(parts))
    fields = {f.name: parts.field(f.name) for f in parts.type}
    fields["place"] = pa.array(before - np.repeat(before[first], counts), pa.int64())
    parts = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = pa.array(np.append(first, len(parts)), pa.int32())
    filled = np.add.reduceat(lengths, first)
    packed = pa.RecordBatch.from_arrays(
        [pa.array(filled, pa.int64()), pa.ListArray.from_arrays(offsets, parts)], ["length", "members"])
    for at in range(0, packed.num_rows, 4096):
        yield packed.slice(at, 4096)


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text", spare: int = 4,
                   items_per_task: int = 200_000, fan_in: int = 8) -> DataFrame:
    """Pack every document, tokenised and closed by ``end_id``, into sequences of ``capacity`` tokens.

    Only documents longer than a sequence are cut: into full pieces, the remainder first.  Returns one
    row per piece: the id, ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``sequence_id`` and
    ``offset`` (its place in the sequence, without gaps).

    Sequences with at most ``spare`` free tokens are finished at once; the others are merged in rounds
    over ``fan_in`` times fewer tasks, with about ``items_per_task`` items in a task at most.

    A null or empty text is just the end token.  Repeated rows are packed as often as they occur, null
    ids are kept, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"length long, members array<struct<id:{id_type},piece:int,start:long,length:long,"
              "ids_crc32:long,place:long>>")
    packed_vocabulary = base64.b64encode(zlib.compress(tokenizer_json.encode()))

    def pieces(batches):
        encode = byte_level_encoder(zlib.decompress(base64.b64decode(packed_vocabulary)).decode())
        end = np.array([end_id], "<u4")
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                ids = np.concatenate((encode(text.as_py() or ""), end))
                at = 0
                for n, size in enumerate(cut(len(ids), capacity)):
                    row.append(i)
                    piece.append(n)
                    start.append(at)
                    length.append(size)
                    crc.append(zlib.crc32(ids[at:at + size].tobytes()))
                    at += size
            long = pa.int64()
            members = pa.StructArray.from_arrays(
                [batch.column("id").take(pa.array(row, long)), pa.array(piece, pa.int32()), pa.array(start, long),
                 pa.array(length, long), pa.array(crc, long), pa.array([0] * len(row), long)],
                ["id", "piece", "start", "length", "ids_crc32", "place"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(length, long), pa.ListArray.from_arrays(pa.array(range(len(row) + 1), pa.int32()), members)],
                ["length", "members"])

    def first_round(batches):
        return pack_items(pieces(batches), capacity)

    def next_round(batches):
        return pack_items(batches, capacity)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    packed = saved(source.mapInArrow(first_round, schema), "packed")
    full = F.col("length") >= capacity - spare
    finished, open_items = packed.where(full), packed.where(~full)
    left, tasks = open_items.count(), None
    while left > 1 and tasks != 1:
        wanted = -(-left // items_per_task)
        tasks = wanted if tasks is None else max(wanted, tasks // fan_in, 1)
        # Dealt by the first member, so that a rerun of a lost task packs the same items again.
        key = F.xxhash64(F.col("members")[0])
        packed = saved(open_items.repartition(tasks, key).sortWithinPartitions("length", key)
                       .mapInArrow(next_round, schema), "packed")
        now = packed.where(~full).count()
        finished, open_items = finished.unionAll(packed.where(full)), packed.where(~full)
        if now > 0.99 * left:  # what is left does not fit together
            break
        left = now
    sequences = finished.unionAll(open_items).withColumn("sequence_id", F.monotonically_increasing_id())
    return (sequences.select("sequence_id", F.explode("members").alias("m"))
            .select(F.col("m.id").alias(id_col), F.col("m.piece").alias("piece"), F.col("m.start").alias("start"),
                    F.col("m.length").alias("length"), F.col("m.ids_crc32").alias("ids_crc32"), "sequence_id",
                    F.col("m.place").alias("offset")))
