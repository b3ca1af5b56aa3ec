"""Packing tokenized documents into training sequences of one window length.

Each document becomes its token ids and a closing id. Whole windows are cut off
the document first; what remains (less than a window) is packed by minimum bin
slack: a bitset dynamic program over the remaining lengths finds the multiset of
lengths that comes closest to the window, and the multiset is used as often as
its lengths are in stock. Where the best multiset leaves a gap, the shortest
remaining piece that covers the gap is cut to close it, so only the last
sequence of a task has padding.

Every task packs the documents of its own input partition: nothing is shuffled,
and a task keeps only the lengths and checksums of pieces. A partition that is
computed again gives the same sequences, because sequence ids derive from the
partition number and the order of its rows.

Null or empty texts have just the closing id. Repeated rows are packed each.
Only the id and text columns are read, so other columns cannot clash.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contentpulse.llm.words import small_batches

WINDOW = 1024
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")
# The pre-tokenizer's own split rule, as the vocabulary's publisher states it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space before a word always starts a token; where spaces repeat, the last one does.
BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")
PLAIN = re.compile(r"[\n !-~¡-ɏ]*")
CACHED_CHUNKS = 400_000
LONGEST_CACHED = 40
# Remainders that a task gathers before it packs them; each is shorter than a window.
PACKED_TOGETHER = 20_000


class TokenBytes(dict):
    """Little-endian 32-bit ids of a text chunk that starts at a token boundary.

    Plain Latin chunks go through the faster encoder over the same vocabulary;
    chunks with any other character, or with the vocabulary's special token, go
    through the tokenizer file itself.
    """

    def __init__(self, path: str):
        super().__init__()
        self.exact = Tokenizer.from_file(path)
        self.special = [t.content for t in self.exact.get_added_tokens_decoder().values()]
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in self.exact.get_vocab(with_added_tokens=False).items()
                 if token not in self.special}
        self.fast = tiktoken.Encoding("same", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, chunk: str) -> bytes:
        if PLAIN.fullmatch(chunk) and not any(s in chunk for s in self.special):
            ids = self.fast.encode_ordinary(chunk)
        else:
            ids = self.exact.encode(chunk, add_special_tokens=False).ids
        value = struct.pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= LONGEST_CACHED and len(self) < CACHED_CHUNKS:
            self[chunk] = value
        return value

    def of(self, text: str) -> bytes:
        if "  " in text:
            chunks = BETWEEN_WORDS.split(text)
        else:
            first, *rest = text.split(" ")
            chunks = [first, *(" " + x for x in rest)]
        return b"".join(map(self.__getitem__, chunks))


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def closest_multiset(stock: np.ndarray, window: int) -> dict[int, int]:
    """Lengths with counts, out of stock[length], whose sum is the largest that fits the window.

    sums[k] is a bitset of the sums that the first k kinds of length can reach;
    the counts are read back from the last bitset to the first.
    """
    kinds = [int(x) for x in np.flatnonzero(stock)[::-1]]
    full = (1 << (window + 1)) - 1
    sums = [1]
    for length in kinds:
        reach, copies, step = sums[-1], min(int(stock[length]), window // length), 1
        while copies:
            step = min(step, copies)
            reach |= (reach << (step * length)) & full
            copies -= step
            step *= 2
        sums.append(reach)
        if reach >> window & 1:
            break
    left = sums[-1].bit_length() - 1
    chosen: dict[int, int] = {}
    for k in range(len(sums) - 1, 0, -1):
        length = kinds[k - 1]
        while not sums[k - 1] >> left & 1:
            chosen[length] = chosen.get(length, 0) + 1
            left -= length
    return chosen


def pack_lengths(lengths: np.ndarray, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (piece, from, to); lengths are those of the pieces, each below the window."""
    waiting: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for piece, length in enumerate(lengths.tolist()):
        waiting[length].append((piece, 0, length))
    stock = np.zeros(window + 1, np.int64)
    for length, pieces in waiting.items():
        stock[length] = len(pieces)
    while stock.any():
        chosen = closest_multiset(stock, window)
        gap = window - sum(length * count for length, count in chosen.items())
        times = 1 if gap else min(int(stock[length]) // count for length, count in chosen.items())
        for length, count in chosen.items():
            stock[length] -= count * times
        for _ in range(times):
            sequence = [waiting[length].pop() for length, count in chosen.items() for _ in range(count)]
            longer = np.flatnonzero(stock[gap + 1:]) if gap else ()
            if len(longer):
                length = gap + 1 + int(longer[0])
                piece, start, end = waiting[length].pop()
                stock[length] -= 1
                sequence.append((piece, start, start + gap))
                waiting[length - gap].append((piece, start + gap, end))
                stock[length - gap] += 1
            yield sequence


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: where it starts, its length and checksum, and its place in a sequence."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenBytes(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        names = [field.split()[0] for field in PIECES.split(", ")]
        next_id = TaskContext.get().partitionId() << 33
        rests: list[tuple[int | None, int, int, int]] = []
        rest_bytes: list[bytes] = []

        def rows(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found) if found else [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            found = []
            for sequence in pack_lengths(np.array([r[2] for r in rests], np.int64), window):
                offset = 0
                for piece, start, to in sequence:
                    doc, at, _, total = rests[piece]
                    crc = zlib.crc32(rest_bytes[piece][4 * start:4 * to])
                    found.append((doc, at + start, to - start, crc, total, next_id, offset))
                    offset += to - start
                next_id += 1
            yield rows(found)
            rests.clear()
            rest_bytes.clear()

        for batch in small_batches(batches):
            found = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = tokens.of(text or "") + end
                total = len(ids) // 4
                whole = total // window * window
                for at in range(0, whole, window):
                    found.append((doc, at, window, zlib.crc32(ids[4 * at:4 * (at + window)]), total, next_id, 0))
                    next_id += 1
                if total > whole:
                    rests.append((doc, whole, total - whole, total))
                    rest_bytes.append(ids[4 * whole:])
            yield rows(found)
            if len(rests) >= PACKED_TOGETHER:
                yield from packed()
        yield from packed()

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(pack, PIECES)


def default_tokenizer(file: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)
