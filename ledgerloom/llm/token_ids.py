"""Token ids of whole texts, with every distinct piece encoded once.

Texts are split into the pieces a tokenizer encodes separately. A block of texts keeps the order of
its pieces as numbers and sends each distinct piece to the task in charge of its hash range. There
the pieces of all blocks meet, each distinct one is encoded once, and the ids return to the blocks,
which put them in place. Arrays travel packed, so a block and a range exchange one row.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.pieces import pieces_with_spaces
from ledgerloom.llm.words import gather, span_hashes, text_groups

BLOCK_BYTES = 8_000_000
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_codec = pa.Codec("zstd", compression_level=5)


def pack(values: np.ndarray) -> bytes:
    """An array of whole numbers as compressed bytes, one plane for each byte of a number."""
    raw = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T) if len(values) else np.zeros(0, np.uint8)
    return raw.size.to_bytes(8, "little") + _codec.compress(raw.tobytes(), asbytes=True)


def unpack(data: bytes, kind) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    raw = np.frombuffer(_codec.decompress(data[8:], size, asbytes=True), np.uint8) if size else np.zeros(0, np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def take_spans(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """values[start: start + size] of all spans, joined."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


def encode_texts(docs: DataFrame, encoder: Callable[[], Callable[[list[str]], list[list[int]]]], split=pieces_with_spaces,
                 prepare: Callable[[pa.Array], pa.Array] | None = None, id_col: str = "doc_id", text_col: str = "text",
                 split_twice: bool = False, finish: Callable[[bytes], bytes] | None = None,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit numbers) of every text.

    ``encoder()`` is called on an executor and returns a function from pieces to their ids;
    ``split`` finds the pieces, ``prepare`` changes the texts first and ``finish`` each text's ids last.
    Texts are worked on in blocks of about ``block_bytes``; smaller ones need less memory and send more. A null or empty text has no
    ids. Repeated rows and null doc_ids (a long) are kept; other columns are ignored.

    The order of the pieces passes through both exchanges. With ``split_twice`` it skips the first
    one, for the price of splitting the texts again: about a third less data. ``docs`` must then
    give its rows in the same order each time, as a stored table does; if not, the job fails.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "part int, block long, first long, a binary, b binary, c binary, d binary"
    arrow = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("first", pa.int64()), *[(c, pa.binary()) for c in "abcd"]])

    def send(batches: Iterator[pa.RecordBatch], heads: bool = True, pieces: bool = True) -> Iterator[pa.RecordBatch]:
        block = None
        for held in gather(batches, block_bytes):
            block = held.column("slice")[0].as_py() << 32 if block is None else block
            ids, texts = held.column("doc_id").combine_chunks(), held.column("text").combine_chunks()
            for row, data, at in text_groups(prepare(texts) if prepare else texts, block_bytes):
                starts, ends = split(data, at)
                hashes = _piece_hashes(data, starts, ends)
                distinct, where, place, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                rows = []
                if heads:
                    order = np.argsort(-count, kind="stable").astype(np.uint32)  # frequent pieces get small numbers
                    rank = np.empty(len(order), np.uint32)
                    rank[order] = np.arange(len(order), dtype=np.uint32)
                    own = ids[row: row + len(at) - 1]
                    rows.append((block % parts, block, -1, pack(rank[place]), pack(order), pack(np.diff(np.searchsorted(starts, at)).astype(np.uint32)),
                                 distinct.sum(dtype=np.uint64).tobytes() + np.asarray(own.fill_null(0)).astype(np.int64).tobytes() + np.asarray(own.is_null()).tobytes()))
                if pieces:
                    sizes = (ends - starts)[where]
                    cuts = [0, *np.searchsorted(distinct, np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts)).tolist(), len(distinct)]
                    for p, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])):
                        if j > i:
                            letters = take_spans(data, starts[where[i:j]], sizes[i:j])
                            rows.append((p, block, i, pack(letters), pack(sizes[i:j].astype(np.uint32)), None, distinct[i:j].sum(dtype=np.uint64).tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow.types)], schema=arrow)
                block += 1

    def encode(pdf: pd.DataFrame) -> pd.DataFrame:
        asked = pdf["first"] >= 0
        if not asked.any():
            return pdf
        sizes = [unpack(b, np.uint32) for b in pdf.loc[asked, "b"]]
        data = np.concatenate([unpack(a, np.uint8) for a in pdf.loc[asked, "a"]])
        size = np.concatenate(sizes).astype(np.int64)
        ends = np.cumsum(size)
        _, where, place = np.unique(_piece_hashes(data, ends - size, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        found = encoder()([raw[ends[w] - size[w]: ends[w]].decode() for w in where.tolist()])
        length = np.array([len(f) for f in found], np.int64)
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(length.sum()))
        begin, done, out = np.cumsum(length) - length, 0, []
        for n in map(len, sizes):
            own = place[done: done + n]
            out.append((pack(take_spans(ids, begin[own], length[own])), pack(length[own].astype(np.uint32))))
            done += n
        pdf = pdf.copy()
        pdf.loc[asked, "a"] = pd.Series([a for a, _ in out], index=pdf.index[asked], dtype=object)
        pdf.loc[asked, "b"] = pd.Series([b for _, b in out], index=pdf.index[asked], dtype=object)
        return pdf

    def place_back(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("first")
        head, rest = pdf.iloc[0], pdf.iloc[1:]
        whole, docs_of = head["d"][:8], head["d"][8:]
        if head["first"] >= 0 or whole != np.frombuffer(b"".join(rest["d"]), np.uint64).sum(dtype=np.uint64).tobytes():
            raise ValueError("the rows to encode changed their order between two reads; write them to a table first")
        order, n_pieces = unpack(head["b"], np.uint32), unpack(head["c"], np.uint32).astype(np.int64)
        ids = np.concatenate([unpack(a, np.uint32) for a in rest["a"]] or [np.zeros(0, np.uint32)])
        length = np.concatenate([unpack(b, np.uint32) for b in rest["b"]] or [np.zeros(0, np.uint32)]).astype(np.int64)
        place = order[unpack(head["a"], np.uint32)]
        all_ids = take_spans(ids, (np.cumsum(length) - length)[place], length[place]).astype("<u4")
        total = np.concatenate(([0], np.cumsum(length[place])))
        cut = (4 * total[np.concatenate(([0], np.cumsum(n_pieces)))]).tolist()
        raw, n = all_ids.tobytes(), len(n_pieces)
        doc = pd.array(np.frombuffer(docs_of[: 8 * n], np.int64), dtype="Int64")
        doc[np.frombuffer(docs_of[8 * n:], bool)] = pd.NA
        own = [raw[i:j] for i, j in zip(cut[:-1], cut[1:])]
        return pd.DataFrame({"doc_id": doc, "ids": own if finish is None else [finish(i) for i in own]})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.spark_partition_id().alias("slice"))  # unlike a task's number, the same in a union
    sent = rows.mapInArrow(partial(send, heads=not split_twice), schema).groupBy("part").applyInPandas(encode, schema)
    if split_twice:
        sent = sent.unionAll(rows.mapInArrow(partial(send, pieces=False), schema))
    return sent.groupBy("block").applyInPandas(place_back, "doc_id long, ids binary")


def _piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int = 2_000_000) -> np.ndarray:
    """Hashes of spans in order, worked on in parts of about ``step`` bytes to keep memory low."""
    out, i = [np.zeros(0, np.uint64)], 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + step, "right")))
        out.append(span_hashes(data[starts[i]: ends[j - 1]], starts[i:j] - starts[i], ends[i:j] - starts[i]))
        i = j
    return np.concatenate(out)


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte sequences of a rank file with their ids."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encode_bytes_bpe(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``ids`` of every text under a byte-level vocabulary, without special tokens.

    ``docs`` is read twice and should be a stored table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary, whatever the data

    def encoder():
        import tiktoken

        own = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        return lambda pieces: [own.encode_ordinary(p) for p in pieces]

    return encode_texts(docs, encoder, split_twice=True)


def decode_bytes(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes its ``ids`` stand for, by the table of token bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = np.zeros(max(shared.value.values()) + 1, np.int64)
        for token, rank in shared.value.items():
            size[rank] = len(token)
        letters = np.frombuffer(b"".join(t for t, _ in sorted(shared.value.items(), key=lambda x: x[1])), np.uint8)
        begin = np.cumsum(size) - size
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                ids = [np.frombuffer(x, "<u4") for x in part.column("ids").to_pylist()]
                text = [take_spans(letters, begin[i], size[i]).tobytes() for i in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(text, pa.binary())], [*part.schema.names, "decoded"])

    kinds = ", ".join(f"{c} {t}" for c, t in encoded.dtypes)
    return encoded.mapInArrow(decode, f"{kinds}, decoded binary")
