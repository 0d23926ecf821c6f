"""Token ids of a corpus as compact binary blocks.

A block holds whole documents in doc_id order: their token ids, one after the
other in as few bytes as the vocabulary allows, and where each document ends.
The ends never fall, so they are kept in Elias-Fano form, about two bits and
log2(tokens / documents) for each document, in place of a table of 64-bit
offsets; samples of its bit vector let a reader find any one document's offset
without decoding the others.  Blocks are the rows of a Parquet data set, so
Spark commits them like any other table and any store that Spark reaches can
hold them.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from headcount.session import work_folder
from headcount.sources.folder import read_dataset

BLOCK_TOKENS = 4_000_000  # a block ends with the document that reaches this
SAMPLE = 256  # set bits between two samples of the select structure
BLOCK = "block long, n_docs long, n_tokens long, content binary"


class EliasFano:
    """Non-decreasing whole numbers from 0 up in near-minimal space, with direct access."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel())
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(n + (top >> low_bits) + 1, dtype=np.uint8)
        high[ones] = 1
        return cls(n, low_bits, low, np.packbits(high), ones[::SAMPLE].astype(np.uint32))

    def _low(self, i: int, n: int) -> np.ndarray:
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8 : (first + n * self.low_bits + 7) // 8])[first % 8 :][: n * self.low_bits]
        return bits.reshape(n, self.low_bits).astype(np.uint64) @ (np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64))

    def values(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self.high))[: self.n] - np.arange(self.n)
        return ((ones.astype(np.uint64) << np.uint64(self.low_bits)) | self._low(0, self.n)).astype(np.int64)

    def __getitem__(self, i: int) -> int:
        """Value ``i``, read from the nearest sample on."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        start, skip = int(self.samples[i // SAMPLE]), i % SAMPLE
        at = start // 8
        skip += int(np.bitwise_count(self.high[at] >> (8 - start % 8))) if start % 8 else 0
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[at : at + SAMPLE]))
            if skip < len(ones):
                high = at * 8 + int(ones[skip]) - i
                return (high << self.low_bits) | int(self._low(i, 1)[0])
            skip -= len(ones)
            at += SAMPLE

    def parts(self) -> tuple[list[int], list[bytes]]:
        return [self.n, self.low_bits], [self.low.tobytes(), self.high.tobytes(), self.samples.astype("<u4").tobytes()]

    @classmethod
    def from_parts(cls, numbers: list[int], data: list[memoryview]) -> EliasFano:
        return cls(*numbers, np.frombuffer(data[0], np.uint8), np.frombuffer(data[1], np.uint8), np.frombuffer(data[2], "<u4"))


class TokenBlock:
    """One block's documents: ``doc_id(i)``, ``tokens(i)``, or everything at once.

    Layout: the length of a JSON header (4 bytes, little-endian), the header,
    then the parts it lists: the Elias-Fano parts of the document ends, those
    of the ids above the smallest, and the token ids (little-endian).
    """

    def __init__(self, content: bytes):
        view = memoryview(content)
        size = int.from_bytes(view[:4], "little")
        head, at, parts = json.loads(bytes(view[4 : 4 + size])), 4 + size, []
        for n in head["parts"]:
            parts.append(view[at : at + n])
            at += n
        self.without_id, self.first_id = head["without_id"], head["first_id"]
        self.ends = EliasFano.from_parts(head["ends"], parts[:3])
        self.ids = EliasFano.from_parts(head["ids"], parts[3:6])
        self.all_tokens = np.frombuffer(parts[6], head["type"])

    @staticmethod
    def pack(doc_ids: list[int | None], lengths: list[int], tokens: np.ndarray, kind: str) -> bytes:
        """A block of documents sorted by id, those without one first."""
        known = np.array([i for i in doc_ids if i is not None], dtype=np.int64)
        first = int(known[0]) if len(known) else 0
        ends, ids = EliasFano.of(np.cumsum(lengths)), EliasFano.of(known.view(np.uint64) - np.array(first).astype(np.uint64))
        data = [*ends.parts()[1], *ids.parts()[1], tokens.astype(kind).tobytes()]
        head = json.dumps({
            "type": kind, "without_id": len(doc_ids) - len(known), "first_id": first, "ends": ends.parts()[0], "ids": ids.parts()[0], "parts": [len(x) for x in data],
        }).encode()
        return b"".join([len(head).to_bytes(4, "little"), head, *data])

    def __len__(self) -> int:
        return self.ends.n

    def doc_id(self, i: int) -> int | None:
        return None if i < self.without_id else self.first_id + self.ids[i - self.without_id]

    def tokens(self, i: int) -> np.ndarray:
        return self.all_tokens[self.ends[i - 1] if i else 0 : self.ends[i]]

    def doc_ids(self) -> list[int | None]:
        return [None] * self.without_id + (self.ids.values() + self.first_id).tolist()


class Growing:
    """An array that is added to often; ``data`` is what it holds."""

    def __init__(self):
        self.store, self.size = np.empty(1024, np.int64), 0

    def add(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.store):
            self.store = np.concatenate([self.data, np.empty(max(end, self.size), np.int64)])
        self.store[self.size : end] = values
        self.size = end

    @property
    def data(self) -> np.ndarray:
        return self.store[: self.size]


class TextEncoder:
    """Token ids of texts for a tokenizer that works word by word, encoding each distinct word once.

    For tokenizers that lower-case, split by a pattern and then merge within
    words.  Texts up to Latin Extended-B are split here by the tokenizer's own
    pattern, since their normal form is the lower-cased text; other scripts,
    control characters, and texts that name a special token, go through the
    tokenizer whole.
    ``limit`` bounds the words that are remembered; it changes speed, never ids.
    """

    OTHER = re.compile("[^\t-\r\x20-\x7e\x80-\u024f]")

    def __init__(self, tokenizer_file: str, limit: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_file(tokenizer_file), limit
        steps = json.loads(self.tokenizer.to_str())
        split = next(x for x in steps["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special = [x["content"] for x in steps["added_tokens"]]
        self.places: dict[str, int] = {}
        self.flat, self.starts, self.lengths = Growing(), Growing(), Growing()

    def _learn(self, words: list[str]) -> None:
        tokenize = self.tokenizer.model.tokenize
        found = [
            [t.id for t in tokenize(w)] if w.isascii() else self.tokenizer.encode(w, add_special_tokens=False).ids for w in words
        ]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.starts.add(self.flat.size + np.cumsum(lengths) - lengths)
        self.lengths.add(lengths)
        self.flat.add(np.fromiter(chain.from_iterable(found), np.int64, int(lengths.sum())))

    def encode(self, text: str) -> np.ndarray:
        if self.OTHER.search(text) or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.int64)
        words = self.words.findall(text.lower())
        if not words:
            return np.empty(0, np.int64)
        if len(self.places) > self.limit:
            self.places.clear()
            self.flat.size = self.starts.size = self.lengths.size = 0
        if new := set(words).difference(self.places):
            self._learn(list(new))
        at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        lengths = self.lengths.data[at]
        offsets = np.cumsum(lengths) - lengths
        return self.flat.data[np.repeat(self.starts.data[at] - offsets, lengths) + np.arange(int(lengths.sum()))]


@cache
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder for each Python worker, so that later tasks know the words of earlier ones."""
    return TextEncoder(tokenizer_file)


def _blocks(tokenizer_file: str, end_id: int, block_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        kind = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        number = TaskContext.get().partitionId() << 32
        ids: list[int | None] = []
        tokens: list[np.ndarray] = []
        held = 0

        def block() -> pa.RecordBatch:
            content = TokenBlock.pack(ids, [len(t) for t in tokens], np.concatenate(tokens), kind)
            return pa.RecordBatch.from_pydict(
                {"block": [number], "n_docs": [len(ids)], "n_tokens": [held], "content": pa.array([content], pa.binary())},
            )

        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for doc_id, text in zip(doc_ids, texts):
                ids.append(doc_id)
                tokens.append(np.append(encoder.encode(text or ""), end_id).astype(kind))
                held += len(tokens[-1])
                if held >= block_tokens:
                    yield block()
                    number, ids, tokens, held = number + 1, [], [], 0
        if ids:
            yield block()

    return run


def write_token_blocks(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every text and write the blocks to a new folder ``path``.

    Needs ``doc_id`` (whole numbers) and ``text``; a null text is an empty one,
    and every document ends with ``end_id``.  Null ids come first, and rows
    that repeat an id are ordered by a hash of their text.  ``tokenizer_file``
    must be readable by every executor under the same path.  A column
    ``block`` numbers the blocks in document order.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    placed = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    placed.mapInArrow(_blocks(tokenizer_file, end_id, block_tokens), BLOCK).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, content in zip(batch.column("block").to_pylist(), batch.column("content")):
            block = TokenBlock(content.as_buffer())
            ends = block.ends.values()
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            wide = block.all_tokens.astype("<u4")
            sums = [zlib.crc32(wide[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([number] * len(block), pa.int64()), "doc_id": pa.array(block.doc_ids(), pa.int64()),
                "within": pa.array(starts), "n_tokens": pa.array(ends - starts), "ids_crc32": pa.array(sums, pa.int64()),
            })


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """What the blocks under ``path`` hold: for each document ``doc_id``, ``start``
    (tokens of all documents before it), ``n_tokens`` with the end id, and
    ``ids_crc32``, the checksum of its ids as 32-bit numbers."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = blocks.select("block", "n_tokens").select("block", before.alias("before"))
    docs = blocks.select("block", "content").mapInArrow(_documents, "block long, doc_id long, within long, n_tokens long, ids_crc32 long")
    return docs.join(sizes, "block").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def token_index_query(spark: SparkSession, folder: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Encode the documents table into token blocks and list what they hold.

    The vocabulary defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_folder(spark, "tokens")
    write_token_blocks(read_dataset(spark, folder, "documents"), path, tokenizer_file, end_id)
    return token_index(spark, path)
