"""Pack tokenized documents into fixed-length training sequences of balanced attention cost."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondwx.llm.words import BYTE_CODES, hash_spans, row_blocks, text_bytes
from diamondwx.sources.tables import read_table

#: Bytes of text packed together: enough for some four hundred sequences.
BLOCK_BYTES = 3_000_000
#: Pieces of text tokenized in one call, as the tokenizer's results take much memory.
PIECES = 20_000
#: First bytes of white space outside ASCII; no text is cut before them.
_NO_CUT = [0xC2, 0xE1, 0xE2, 0xE3]
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = True
_ALNUM = np.array([chr(byte).isalnum() and byte < 128 for byte in range(256)])
#: Punctuation, but for the bar, which closes special tokens such as <|endoftext|>.
_MARK = _VISIBLE & ~_ALNUM
_MARK[ord("|")] = False


def _piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts may be cut without changing their tokens.

    Byte-level vocabularies split texts into words first: a blank belongs to the visible
    character after it, and letters stand apart from the punctuation or single line feed
    next to them. Cutting there leaves each word whole.
    """
    before, after = np.append(0, data[:-1]), np.append(data[1:], 0)
    cut = (data == 32) & (after > 32) & ~np.isin(after, _NO_CUT)
    cut |= _MARK[data] & _ALNUM[before]
    cut[2:] |= _ALNUM[data[2:]] & (data[1:-1] == 10) & _VISIBLE[data[:-2]]
    firsts = bounds[:-1][np.diff(bounds) > 0]
    for inside in (firsts, firsts[firsts + 1 < len(data)] + 1):
        cut[inside] = False
    cut[firsts] = True
    return np.flatnonzero(cut)


class PieceTokenizer:
    """Tokenizes texts piece by piece and remembers the ids of pieces met before.

    Texts repeat most of their words, so few pieces reach the tokenizer. The memory holds
    at most ``remember`` pieces; it is emptied when full.
    """

    def __init__(self, vocabulary: str, remember: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.remember = Tokenizer.from_str(vocabulary), remember
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.begins, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        lots = (pieces[begin : begin + PIECES] for begin in range(0, len(pieces), PIECES))
        encoded = (self.tokenizer.encode_batch_fast(lot, add_special_tokens=False) for lot in lots)
        ids = [piece.ids for lot in encoded for piece in lot]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        begins = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum())))
        merged = np.append(self.hashes, hashes)
        order = np.argsort(merged)
        self.hashes = merged[order]
        self.begins = np.append(self.begins, begins)[order]
        self.lengths = np.append(self.lengths, lengths)[order]

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, each closed by end_id, and where each text's ids begin."""
        data, bounds = text_bytes(column)
        starts = _piece_starts(data, bounds)
        hashes, firsts, kinds = np.unique(hash_spans(data, starts, BYTE_CODES), return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > self.remember:
            self._forget()
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        ends, raw = np.append(starts[1:], len(data))[firsts[new]], data.tobytes()
        if new.any():
            spans = zip(starts[firsts[new]].tolist(), ends.tolist())
            self._learn(hashes[new], [raw[begin:end].decode() for begin, end in spans])
        known = np.searchsorted(self.hashes, hashes)[kinds]

        parts = np.searchsorted(starts, bounds)
        begins, lengths = self.begins[known], self.lengths[known]
        filled = np.concatenate([[0], np.cumsum(lengths)])
        tokens = self.ids[np.arange(filled[-1]) + np.repeat(begins - filled[:-1], lengths)]
        closed = filled[parts[1:]]
        return np.insert(tokens, closed, end_id), np.concatenate([[0], closed + np.arange(1, len(parts))])


@lru_cache(1)
def _piece_tokenizer(vocabulary: str) -> PieceTokenizer:
    """One for each Python worker, whose tasks share what it remembers."""
    return PieceTokenizer(vocabulary)


def balance(lengths: list[int], capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Place documents in sequences: (document, start, length, sequence, offset) for each piece.

    Whole multiples of the capacity fill sequences of their own. What remains goes, longest
    first, to the sequence of the lowest estimated cost that has room, cut where the room
    ends, so that all sequences together leave less than one sequence empty.
    """
    placed, rest, used = [], [], 0
    for document, length in enumerate(lengths):
        full = length // capacity
        placed += [(document, i * capacity, capacity, used + i, 0) for i in range(full)]
        used += full
        if length % capacity:
            rest.append((length % capacity, document, full * capacity))
    rest.sort(key=lambda piece: (-piece[0], piece[1]))
    count = -(-sum(piece[0] for piece in rest) // capacity)
    open_sequences = [(0.0, used + i, 0) for i in range(count)]
    for length, document, start in rest:
        while length:
            cost, sequence, filled = heapq.heappop(open_sequences)
            part = min(length, capacity - filled)
            placed.append((document, start, part, sequence, filled))
            length, start, filled = length - part, start + part, filled + part
            if filled < capacity:
                heapq.heappush(open_sequences, (cost + linear * part + quadratic * part * part, sequence, filled))
    return placed


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    linear_cost: float = 1.0,
    quadratic_cost: float = 1 / 2048,
) -> DataFrame:
    """Pieces of documents with their places in sequences of at most ``capacity`` tokens.

    A document's tokens are those of the tokenizer file (read on every executor, or shipped
    with the job), closed by ``end_id``; null and empty texts consist of that id alone. Each
    token lies in exactly one piece. Documents read together are packed together, so no text
    is shuffled, and a block leaves less than one sequence of padding. Rows with equal ids
    are packed as documents of their own. Other columns are ignored.

    Returns the id column, start, tokens (binary, little-endian unsigned 32-bit ids), length,
    doc_tokens, sequence_id and offset. An empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _piece_tokenizer(vocabulary.value)
        next_sequence = TaskContext.get().partitionId() << 40
        for block in row_blocks(batches, "text", BLOCK_BYTES):
            tokens, bounds = tokenizer.encode(block.column("text"), end_id)
            lengths = np.diff(bounds)
            placed = np.array(balance(lengths.tolist(), capacity, linear_cost, quadratic_cost), np.int64)
            document, start, length, sequence, offset = placed.T
            begins = bounds[document] + start
            raw = [tokens[a:b].tobytes() for a, b in zip(begins.tolist(), (begins + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("id").take(pa.array(document)),
                    pa.array(start),
                    pa.array(raw, pa.binary()),
                    pa.array(length),
                    pa.array(lengths[document]),
                    pa.array(sequence + next_sequence),
                    pa.array(offset),
                ],
                ["id", "start", "tokens", "length", "doc_tokens", "sequence_id", "offset"],
            )
            next_sequence += int(sequence.max()) + 1

    narrow = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    pieces = narrow.mapInArrow(
        pack,
        f"id {kind}, start long, tokens binary, length long, doc_tokens long, sequence_id long, offset long",
    )
    return pieces.withColumnRenamed("id", id_column)


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with a checksum of each piece's ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(read_table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
