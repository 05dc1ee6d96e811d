"""Count the tokens of texts without storing or shuffling any pre-token.

The driver counts pre-tokens in a bounded sample and broadcasts the lengths, in
tokens, of the most frequent. Each task looks words up in that table first,
then in a cache that lives as long as its worker, and encodes only what neither
knows. The sample decides what is fast, never what is counted.
"""

from __future__ import annotations

import json
import os
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import text_slices
from tallyframe.llm.pretokens import split_spaced

SAMPLE_ROWS = 2_000
FREQUENT = 50_000
CACHED = 1_000_000


class TokenLengths:
    """Tokens of whole texts, as the tokenizers library counts them by default.

    Special strings in a text count as one token, as the library has it.
    """

    def __init__(self, tokenizer_json: str, frequent: dict[str, int]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a worker for each core
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        pre = spec.get("pre_tokenizer") or {}
        if pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True) or spec.get("normalizer"):
            raise ValueError("only byte-level tokenizers without normalizer or prefix space can be counted by pre-token")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.frequent = frequent
        self.lengths = dict(frequent)

    def encoded(self, texts: list[str]) -> list[int]:
        """Tokens of each text, straight from the library."""
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        split = [None if any(s in t for s in self.special) else split_spaced(t) for t in texts]
        asked = set().union(*(s[1] for s in split if s))
        if len(self.lengths) + len(missing := asked - self.lengths.keys()) > CACHED:
            self.lengths = dict(self.frequent)
            missing = asked - self.lengths.keys()
        missing = list(missing)
        self.lengths.update(zip(missing, self.encoded([" " + w for w in missing])))
        length = self.lengths.__getitem__
        starts = self.encoded([s[0] if s else t for s, t in zip(split, texts)])
        return [start + sum(map(length, s[1] if s else ())) for start, s in zip(starts, split)]


_COUNTERS: dict[str, TokenLengths] = {}  # of this worker, by broadcast


def frequent_words(docs: DataFrame, text: str, tokenizer_json: str, sample_rows: int = SAMPLE_ROWS, size: int = FREQUENT) -> dict[str, int]:
    """Tokens of ' ' + word for at most ``size`` frequent words of about ``sample_rows`` texts."""
    rows = docs.count()
    if not rows:
        return {}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for texts in text_slices((t.as_py() for t in batch.column(0))):
                for t in texts:
                    if s := split_spaced(t):
                        counts.update(s[1])
        counter = TokenLengths(tokenizer_json, {})
        words = [w for w, n in counts.most_common(size) if n > 1 and not any(s in " " + w for s in counter.special)]
        lengths = counter.encoded([" " + w for w in words])
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(lengths, pa.int32())], names=["word", "tokens"])

    sample = docs.select(text).sample(min(1.0, sample_rows / rows), seed=7).repartition(1)
    return {r.word: r.tokens for r in sample.mapInArrow(measure, "word string, tokens int").collect()}


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of every text: ``key``, n_bytes, n_tokens.

    One row per row of ``docs``; null counts as the empty text, with 0 of both.
    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library; the
    driver reads it and sends it to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((spec, frequent_words(docs, text, spec)))
    number = uuid.uuid4().hex

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if number not in _COUNTERS:
            _COUNTERS.clear()
            _COUNTERS[number] = TokenLengths(*shared.value)
        counter = _COUNTERS[number]
        for batch in batches:
            tokens: list[int] = []
            for texts in text_slices((t.as_py() for t in batch.column("text")), 1 << 22):
                tokens += counter.count(texts)
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("key"), size, pa.array(tokens, pa.int64())], names=["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("key", key)
