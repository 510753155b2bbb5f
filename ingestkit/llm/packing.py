"""Tokenize documents and pack them into training sequences of a fixed length.

Each task packs the documents it reads while it reads them: bounded-space best-fit puts a
piece into the open sequence with the least room that still holds it. The number of open
sequences is fixed, their free space is the key of a bitset, and the fullest closes first.
Text and tokens are never shuffled, and a lost task repeats its own sequences only.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.words import in_slices
from ingestkit.sources.tables import read_table

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 4096
SEPARATOR = 0
TOKENIZER_FILE = "word_bpe_49k.json"
#: Chunks and words that a worker remembers: about 100 MB.
_CHUNKS, _WORDS = 150_000, 500_000


class ChunkTokens(dict):
    """Token ids, as little-endian unsigned 32-bit bytes, of text between two spaces.

    The tokenizer drops white space and never joins text across it, so a text's ids are
    those of its chunks in a row. Chunks recur, which makes remembering them several times
    faster than tokenizing whole texts. Memory is bounded by starting afresh.
    """

    #: The tokenizer's own split, as it applies to printable lower-case ASCII without spaces.
    ASCII_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.parts: dict[str, bytes] = {}

    #: Other text splits alike where ASCII signs meet words that are all letters.
    WORDS = re.compile(r"[^!-@\[-`{-~]+|[0-9]|[!-/:-@\[-`{-~]+")

    def __missing__(self, chunk: str) -> bytes:
        plain = chunk.isprintable() and "<|" not in chunk
        if plain and chunk.isascii():
            parts = self.ASCII_PARTS.findall(chunk.lower())
        elif plain and "'" not in chunk:
            parts = self.WORDS.findall(chunk)
            plain = all(p.isascii() or p.isalpha() for p in parts)
        else:
            plain = False
        if plain:
            ids = b"".join([self.parts.get(p) or self._part(p) for p in parts])
        else:
            ids = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= _CHUNKS:
            self.clear()
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids

    def _part(self, part: str) -> bytes:
        if part.isascii():
            found = [t.id for t in self.model.tokenize(part.lower())]
        else:
            found = self.tokenizer.encode(part, add_special_tokens=False).ids
        ids = np.array(found, "<u4").tobytes()
        if len(self.parts) >= _WORDS:
            self.parts.clear()
        if len(part) <= 64:
            self.parts[part] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        for space in "\n\r\t":
            text = text.replace(space, " ")
        return b"".join([self[c] for c in text.split(" ") if c])


_loaded: dict[str, ChunkTokens] = {}


def chunk_tokens(path: str) -> ChunkTokens:
    """The tokenizer of a worker process, which keeps it between tasks."""
    if path not in _loaded:
        _loaded[path] = ChunkTokens(path)
    return _loaded[path]


class BestFit:
    """Places pieces into open sequences; memory doesn't grow with the number of pieces."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.by_room: dict[int, list[int]] = defaultdict(list)
        self.rooms = 0  # bit r is set while a sequence with room r is open
        self.open = self.made = 0

    def _take(self, room: int) -> int:
        found = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms &= ~(1 << room)
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Number of the sequence and the place in it for a piece of ``length`` tokens."""
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.size, self.made
            self.made += 1
        left = room - length
        if left:
            self.by_room[left].append(sequence)
            self.rooms |= 1 << left
            self.open += 1
            if self.open > self.most_open:  # the fullest closes, which may be this one
                self._take((self.rooms & -self.rooms).bit_length() - 1)
        return sequence, self.size - room


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS,
                   open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Pieces of tokenized documents with their places in sequences of ``size`` tokens.

    A document is its text's ids and a closing 0; a null or empty text is the 0 alone. Only
    documents of more than ``size`` tokens are cut, into full pieces and a last shorter one.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit values), ``sequence_id`` and
    ``offset``; pieces fill a sequence from 0 without gaps. Repeated rows are packed each.
    ``tokenizer`` is a tokenizer file that every worker can read, splits at white space and
    lower-cases. Within a batch of rows longer documents are placed first, which leaves less
    room unused.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, fit = chunk_tokens(tokenizer), BestFit(size, open_sequences)
        base = TaskContext.get().partitionId() << 40
        close = np.array([SEPARATOR], "<u4").tobytes()
        for part in in_slices(batches, 8 << 20):
            ids = [tokens.encode(t) + close for t in part.column("text").to_pylist()]
            pieces = [(min(size, len(x) // 4 - at), i, at) for i, x in enumerate(ids)
                      for at in range(0, len(x) // 4, size)]
            pieces.sort(key=lambda p: -p[0])
            placed = [fit.place(length) for length, _, _ in pieces]
            length, doc, start = (np.array(c, np.int64) for c in zip(*pieces))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(doc)), pa.array((start // size).astype(np.int32)),
                pa.array(start), pa.array(length),
                pa.array([ids[i][4 * at:4 * (at + n)] for n, i, at in pieces], pa.binary()),
                pa.array([base + s for s, _ in placed], pa.int64()),
                pa.array([o for _, o in placed], pa.int64()),
            ], ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    source = docs.select("doc_id", "text")
    return source.mapInArrow(pack, (
        f"doc_id {source.schema['doc_id'].dataType.simpleString()}, piece int, start long, "
        "length long, ids binary, sequence_id long, offset long"))


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training sequences, with a checksum of each piece."""
    return packing_report(pack_documents(read_table(spark, folder, "documents"), tokenizer_path()))


def packing_report(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 in place of their ids."""
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
