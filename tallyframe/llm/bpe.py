"""Byte-level BPE encoding and decoding inside each partition.

The distinct pre-tokens of some texts are merged side by side, as one column of
tokens: each step joins the leftmost pair of lowest rank of every pre-token that
has one left. A text's ids are those of its pre-tokens, looked up in that
result. Nothing is kept from one slice of texts to the next, so what a task
holds depends on the slice alone.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tallyframe.llm.common import extended, text_slices
from tallyframe.llm.pretokens import pretokens

NEVER = 2**31 - 1  # rank of a pair that doesn't merge
MERGED_AT_ONCE = 8_192  # pre-tokens; small columns stay in the processor's cache


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings of a .tiktoken file and their ranks, which are their ids."""
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in f if line.strip())}


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.LargeBinaryArray:
    """``data`` cut into values of so many bytes."""
    ends = np.append(0, np.cumsum(sizes)).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _joined(values: pa.LargeBinaryArray, counts: np.ndarray) -> list[bytes]:
    """The first ``counts[0]`` values as one, then the next ``counts[1]``, and so on."""
    ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset :][np.append(0, np.cumsum(counts))] if len(values) else np.zeros(len(counts) + 1, np.int64)
    data = memoryview(values.buffers()[2] or b"")
    return [bytes(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


class Codec:
    """Encodes and decodes with one vocabulary, in this process. Ids are bytes: little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = pa.array([*ranks], pa.large_binary())
        self.ids = np.array([*ranks.values()], np.int64)
        self.place = np.full(self.ids.max() + 1, -1)  # of an id among the tokens
        self.place[self.ids] = np.arange(len(self.ids))
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.pairs, self.merged = np.array(sorted([*pairs, (2**63 - 1, NEVER)]), np.int64).T.copy()
        self.byte_pairs = self._rank(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What each pair of tokens merges into, which is its rank too."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], NEVER)

    def _merge(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Ids of each piece; none is empty."""
        sizes = pc.binary_length(pieces).to_numpy()
        raw = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
        word, token = np.repeat(np.arange(len(sizes)), sizes), self.byte_ids[raw]
        rank = np.append(self.byte_pairs[raw[:-1].astype(np.int64) << 8 | raw[1:]], NEVER)  # of a token with the next
        rank[np.cumsum(sizes) - 1] = NEVER
        done = [(word[:0], token[:0])]
        while len(token):
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), np.cumsum(sizes) - sizes)
            open_ = best >> 32 != NEVER
            kept = np.repeat(open_, sizes)
            done.append((word[~kept], token[~kept]))
            best, sizes = best[open_], sizes[open_] - 1
            at = best & 0xFFFFFFFF
            token[at] = best >> 32
            kept[at + 1] = False
            at = np.cumsum(kept)[at] - 1
            word, token, rank = word[kept], token[kept], rank[kept]
            ends = np.cumsum(sizes)
            left = np.concatenate([at[at > ends - sizes] - 1, at[at < ends - 1]])  # pairs that hold the new token
            rank[at] = NEVER
            rank[left] = self._rank(token[left], token[left + 1])
        word, token = (np.concatenate(d) for d in zip(*done))
        return _binary(token[np.argsort(word, kind="stable")].astype("<u4"), 4 * np.bincount(word, minlength=len(pieces)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        split, counts = [], []
        for text in texts:
            found = pretokens(text)
            split += found
            counts.append(len(found))
        coded = pa.array(split, pa.large_string()).dictionary_encode()
        pieces = coded.dictionary.cast(pa.large_binary())
        known = pc.index_in(pieces, self.tokens)  # a pre-token that is in the vocabulary stays whole
        whole = _binary(self.ids[known.drop_null().to_numpy()].astype("<u4"), np.full(len(known) - known.null_count, 4))
        cut = known.is_null().to_numpy(zero_copy_only=False)
        place = np.where(cut, len(whole) + np.cumsum(cut), np.cumsum(~cut)) - 1
        rest = pieces.filter(pa.array(cut))
        ids = pa.concat_arrays([whole, *(self._merge(rest.slice(at, MERGED_AT_ONCE)) for at in range(0, len(rest), MERGED_AT_ONCE))])
        return _joined(ids.take(pa.array(place[coded.indices.to_numpy()])), np.array(counts, np.int64))

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """Bytes that each text's ids stand for."""
        token = np.frombuffer(b"".join(ids), "<u4").astype(np.int64)
        place = np.where(token < len(self.place), self.place[np.minimum(token, len(self.place) - 1)], -1)
        if (place < 0).any():
            raise ValueError(f"not in the vocabulary: {np.unique(token[place < 0])[:5].tolist()}")
        return _joined(self.tokens.take(pa.array(place)), np.array([len(i) // 4 for i in ids], np.int64))


_CODECS: dict[str, Codec] = {}  # of this worker, by broadcast


def _shared_codec(docs: DataFrame, ranks_file: str):
    """A function that gives a task its worker's codec."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    number = uuid.uuid4().hex

    def codec() -> Codec:
        if number not in _CODECS:
            _CODECS.clear()
            _CODECS[number] = Codec(shared.value)
        return _CODECS[number]

    return codec


def encode(docs: DataFrame, ranks_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` added as an array of long.

    Null and empty texts have no ids. No special tokens are added or recognised.
    """
    return _map(docs, ranks_file, text, {ids: "array<bigint>"}, lambda _, found: [[np.frombuffer(i, "<u4").astype(np.int64) for i in found]])


def round_trip_digests(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """``docs`` with n_tokens, and SHA-256 of the ids and of the bytes they decode to.

    ``text`` itself is left out. The ids are hashed as little-endian unsigned 32-bit integers.
    """
    add = {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}

    def made(codec: Codec, found: list[bytes]) -> list[list]:
        return [[len(i) // 4 for i in found], *([hashlib.sha256(x).hexdigest() for x in of] for of in (found, codec.decode(found)))]

    return _map(docs, ranks_file, text, add, made, keep_text=False)


def _map(docs: DataFrame, ranks_file: str, text: str, add: dict[str, str], made: Callable[[Codec, list[bytes]], list[list]], keep_text: bool = True) -> DataFrame:
    """``docs`` with the columns that ``made`` gives for the ids of some texts."""
    codec = _shared_codec(docs, ranks_file)
    kept = [c for c in docs.columns if c not in add and (keep_text or c != text)]

    schema = extended(docs.select(*[F.col(f"`{c}`") for c in kept]).schema, **add)
    source = text if text in kept else "text to encode"
    kinds = [to_arrow_type(schema[name].dataType) for name in add]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices((t.as_py() for t in batch.column(source)), 1 << 22):
                part = batch.slice(done, len(texts))
                done += len(texts)
                columns = [part.column(c) for c in kept]
                columns += [pa.array(values, kind) for values, kind in zip(made(codec(), codec().encode(texts)), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *add])

    return docs.select(*[F.col(f"`{c}`") for c in kept], *([] if text in kept else [F.col(text).alias(source)])).mapInArrow(run, schema)


def decode(rows: DataFrame, ranks_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``rows`` with the bytes of the token ids added as ``decoded`` (binary).

    Null counts as no ids; an id outside the vocabulary fails.
    """
    codec = _shared_codec(rows, ranks_file)
    kept = [c for c in rows.columns if c != decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = codec().decode([np.array(i or [], "<u4").tobytes() for i in part.column(ids).to_pylist()])
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(found, pa.binary())], names=[*kept, decoded])

    return rows.select(*kept).mapInArrow(run, extended(rows.select(*kept).schema, **{decoded: "binary"}))
