"""SentencePiece encoding and decoding through a table of distinct words.

SentencePiece writes each space as a marker and puts one before the text. In
the models accepted here no piece continues past the end of a word, so a word
with the markers before it is cut the same way wherever it stands. Each task
keeps a table of the distinct marked words it has met: the library cuts each
once, and a text's ids are those of its words, joined in order of position.
No word is shuffled.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tallyframe.llm.common import extended, text_slices

MARKER = "▁"
# What a task's table may hold, in characters; an entry counts ENTRY more than its word is long.
HELD = 60_000_000
ENTRY = 100
CUT_AT_ONCE = 5_000  # words

_MARKED_WORD = re.compile(f"{MARKER}({MARKER}*[^{MARKER}]*)")


def _load(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def check_model(model: bytes) -> None:
    """Fail unless the model cuts marked words independently of their neighbours."""
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = spec.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
        raise ValueError("only models that keep characters and spaces as they are, and put a space first, can be cut by words")
    if spec.trainer_spec.treat_whitespace_as_suffix or any(re.search(f"[^{MARKER}]{MARKER}", p.piece) for p in spec.pieces):
        raise ValueError("the model has pieces that continue past the end of a word")
    if not any(p.piece == MARKER for p in spec.pieces):
        raise ValueError("the model has no piece for a single space")


class WordTable:
    """Marked words, each without its first marker: their ids as decimal text, and what those decode to."""

    def __init__(self, model: bytes):
        self.library = _load(model)
        self.entries: dict[str, tuple[str, str]] = {}
        self.held = 0

    def _look_up(self, words: list[str]) -> list[tuple[str, str]]:
        new = [w for w in words if w not in self.entries]
        if self.held + (size := sum(map(len, new)) + ENTRY * len(new)) > HELD:
            self.entries, self.held, new = {}, 0, words
            size = sum(map(len, new)) + ENTRY * len(new)
        self.held += size
        for at in range(0, len(new), CUT_AT_ONCE):
            cut = new[at : at + CUT_AT_ONCE]
            # The library puts the first marker back. A marker alone can't be asked for that way.
            ids = [i if w else [self.library.piece_to_id(MARKER)] for w, i in zip(cut, self.library.encode(cut, num_threads=1))]
            decoded = self.library.decode(ids, num_threads=1)
            self.entries.update(zip(cut, zip((",".join(map(str, i)) for i in ids), decoded)))
        return [self.entries[w] for w in words]

    def encoded(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Of each text, its ids in decimal, joined by commas, and the text they decode to."""
        marked = [t.replace(" ", MARKER) for t in texts]
        apart = [MARKER + MARKER in m or m[:1] == MARKER for m in marked]  # texts with several markers in a row
        plain = pc.split_pattern(pa.array([m for m, a in zip(marked, apart) if m and not a], pa.large_string()), MARKER)
        others = pa.array([_MARKED_WORD.findall(MARKER + m) for m, a in zip(marked, apart) if a], plain.type)
        words = pa.chunked_array([plain, others]).combine_chunks()
        table = words.flatten().dictionary_encode()
        found = self._look_up(table.dictionary.to_pylist())
        starts = words.offsets.to_numpy()

        def joined(values: list[str]) -> list[bytes]:
            """The words' values in order of position, for each text of ``words``."""
            each = pa.array(values, pa.large_binary()).take(table.indices)
            at = np.frombuffer(each.buffers()[1], np.int64)[starts].tolist()
            data = memoryview(each.buffers()[2] or b"")
            return [bytes(data[a:b]) for a, b in zip(at[:-1], at[1:])]

        ids, decoded = joined([f"{i}," for i, _ in found]), joined([f" {d}" for _, d in found])
        place = [0, len(plain)]  # next text of each kind
        for m, a in zip(marked, apart):
            # The last comma goes, and so does the space that stands before every text.
            yield (ids[place[a]][:-1], decoded[place[a]][1:]) if m else (b"", b"")
            place[a] += bool(m)


_TABLES: dict[str, WordTable] = {}  # of this worker, by broadcast


def _shared(rows: DataFrame, model_file: str) -> Callable[[], WordTable]:
    """A function that gives a task its worker's table."""
    with open(model_file, "rb") as f:
        model = f.read()
    check_model(model)
    shared = rows.sparkSession.sparkContext.broadcast(model)
    number = uuid.uuid4().hex

    def table() -> WordTable:
        if number not in _TABLES:
            _TABLES.clear()
            _TABLES[number] = WordTable(shared.value)
        return _TABLES[number]

    return table


def _added(docs: DataFrame, source: str, keep: list[str], add: dict[str, str], made: Callable[[pa.Array], Iterator[list[dict]]]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and those of ``add``, which ``made`` yields in lists of rows from column ``source``."""
    kept = docs.select(*[F.col(f"`{c}`") for c in keep])
    schema = extended(kept.schema, **add)
    kinds = [to_arrow_type(schema[name].dataType) for name in add]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for rows in made(batch.column(len(keep))):
                part = batch.slice(done, len(rows))
                done += len(rows)
                new = [pa.array([r[name] for r in rows], kind) for name, kind in zip(add, kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *new], names=[*keep, *add])

    return docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{source}`").alias("▁source")).mapInArrow(run, schema)


def encode(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the ids of ``text`` added as an array of int, as the sentencepiece library gives them.

    No begin or end ids. Null and empty texts have no ids. A column that is named
    like ``ids`` already is replaced; all others stay.
    """
    table = _shared(docs, model_file)

    def made(texts: pa.Array) -> Iterator[list[dict]]:
        for part in text_slices((t.as_py() for t in texts), 1 << 22):
            yield [{ids: np.array(i.split(b",") if i else [], np.int32)} for i, _ in table().encoded(part)]

    return _added(docs, text, [c for c in docs.columns if c != ids], {ids: "array<int>"}, made)


def decode(rows: DataFrame, model_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``rows`` with the text that each list of ids stands for added as ``decoded``.

    Null counts as no ids; an id outside the vocabulary fails. A column that is
    named like ``decoded`` already is replaced.
    """
    table = _shared(rows, model_file)

    def made(lists: pa.Array) -> Iterator[list[dict]]:
        for at in range(0, len(lists), 256):
            found = table().library.decode([i or [] for i in lists.slice(at, 256).to_pylist()], num_threads=1)
            yield [{decoded: t} for t in found]

    return _added(rows, ids, [c for c in rows.columns if c != decoded], {decoded: "string"}, made)


def round_trip_digests(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, but with n_tokens and SHA-256 of the ids and of the text they decode to.

    The ids are hashed as decimal numbers joined by commas, the text as UTF-8.
    Columns that have one of the three names already are replaced.
    """
    table = _shared(docs, model_file)
    add = {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}

    def digests(ids: bytes, decoded: bytes) -> dict:
        hashes = (hashlib.sha256(s).hexdigest() for s in (ids, decoded))
        return dict(zip(add, (ids.count(b",") + 1 if ids else 0, *hashes)))

    def made(texts: pa.Array) -> Iterator[list[dict]]:
        for part in text_slices((t.as_py() for t in texts), 1 << 22):
            yield [digests(*pair) for pair in table().encoded(part)]

    return _added(docs, text, [c for c in docs.columns if c != text and c not in add], add, made)
