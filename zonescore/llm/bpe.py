"""Byte-level BPE encoding and decoding with a public rank file.

A text is cut into pre-tokens, and each of them is encoded on its own.  Many are
in the vocabulary as a whole, so a minimal perfect hash over it answers all
distinct pre-tokens of a block of texts at once.  The others are merged from
single bytes: a heap yields the pair with the lowest rank, and the bytes are
linked, so a merge costs a logarithm of the length, also in a pre-token of
megabytes.

Texts are handled in blocks of about a million characters.  Long texts are cut
between a visible character and white space, where a pre-token always ends.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from zonescore.llm.words import mixed

BLOCK = 1 << 20
#: Merged pre-tokens to remember from block to block.
REMEMBERED = 100_000
_BORDER = re.compile(r"(?<=\S)(?=[ \n])")
_LETTER, _DIGIT, _SIGN, _WHITE, _END = range(5)


@cache
def _kinds() -> np.ndarray:
    """Kind of every code point: letter, digit, white space or another sign."""
    every = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    kinds = np.full(0x110000, _SIGN, np.uint8)
    for kind, members in ((_LETTER, r"\p{L}+"), (_DIGIT, r"\p{N}+"), (_WHITE, r"\s+")):
        for run in regex.finditer(members, every):
            kinds[run.start():run.end()] = kind
    return kinds


def pre_tokens(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The pre-tokens of all texts in order, and the text that each belongs to.

    A pre-token is a run of letters, of digits or of other signs, with one
    space before it; an English contraction (``'s``, ``'t``, ``'re``, ``'ve``,
    ``'m``, ``'ll``, ``'d``) that doesn't follow a sign or a space; or white
    space that is left.  Together they are the text.
    """
    text = "\n".join(texts) + "\n"
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = _kinds()[code]
    ends = np.cumsum([len(x) + 1 for x in texts]) - 1
    kind[ends] = _END
    start = np.ones(len(code) + 3, bool)
    start[1:len(code)] = (kind[1:] != kind[:-1]) | (kind[1:] == _END)
    last = np.flatnonzero((kind[:-1] == _WHITE) & (kind[1:] < _WHITE))  # white space before something visible
    start[last] = True
    start[last[code[last] == ord(" ")] + 1] = False
    quote = np.flatnonzero((code == ord("'")) & start[:len(code)])
    after, then = (np.append(code, [0, 0])[quote + i] for i in (1, 2))
    one = np.isin(after, [ord(x) for x in "stmd"])
    two = np.any([(after == ord(x)) & (then == ord(y)) for x, y in ("re", "ve", "ll")], axis=0)
    start[quote[one | two] + 1] = False
    start[quote[two] + 2] = False
    start[quote[one] + 2] = True
    start[quote[two] + 3] = True
    first = np.flatnonzero(start[:len(code)])
    data = text.encode()
    at = np.concatenate(([0], np.cumsum(1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))))
    offsets = at[np.append(first, len(code))].astype(np.int32)
    every = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data)])
    real = kind[first] != _END
    return every.filter(pa.array(real)), np.searchsorted(ends, first[real])


class PerfectHash:
    """Numbers the given distinct 64-bit keys 0..n-1 without gaps.

    Every level hashes the keys that are left into a bit table; keys alone at
    their bit are settled there, the others go to the next level.  A key's
    number is the count of set bits before its own.  Any other key gets some
    number or -1, so the caller compares what is stored there.
    """

    def __init__(self, keys: np.ndarray):
        if len(np.unique(keys)) != len(keys):
            raise ValueError("keys repeat")
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        settled = 0
        while len(keys):
            at = self._places(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(at, minlength=2 * len(keys)) == 1
            self.levels.append((alone, settled + np.cumsum(alone) - alone))
            settled += int(alone.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        step = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        return (mixed(keys + step) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (alone, number) in enumerate(self.levels):
            at = self._places(keys[left], level, len(alone))
            found[left[alone[at]]] = number[at[alone[at]]]
            left = left[~alone[at]]
        return found


def merge(piece: bytes, heap: list[int], ranks: dict[bytes, int], lengths: list[int]) -> list[int]:
    """Token ids of one pre-token: neighbours with the lowest rank merge first, the leftmost of equals.

    ``heap`` holds rank << 32 | place of every pair of bytes in the vocabulary,
    in order; ``lengths`` has the number of bytes of every rank.
    """
    n, rank_of, push, pop = len(piece), ranks.get, heapq.heappush, heapq.heappop
    after = list(range(1, n + 2))  # where the token that starts here ends; n if none starts here
    before = list(range(-1, n))  # where the token before starts
    while heap:
        pair = pop(heap)
        start = pair & 0xFFFFFFFF
        middle, end = after[start], start + lengths[pair >> 32]
        if middle >= n or after[middle] != end:
            continue  # one of the two has merged with another neighbour
        after[start], after[middle] = end, n
        if end < n:
            before[end] = start
            rank = rank_of(piece[start:after[end]])
            if rank is not None:
                push(heap, rank << 32 | start)
        left = before[start]
        if left >= 0:
            rank = rank_of(piece[left:end])
            if rank is not None:
                push(heap, rank << 32 | left)
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:after[start]]])
        start = after[start]
    return ids


def _blocks(text: str) -> Iterator[str]:
    """The text in parts of about BLOCK characters, cut only where a pre-token ends."""
    start = 0
    while len(text) - start > BLOCK and (border := _BORDER.search(text, start + BLOCK)):
        yield text[start:border.start()]
        start = border.start()
    yield text[start:]


def _objects(tokens: pa.Array) -> np.ndarray:
    """The tokens as Python bytes."""
    return tokens.to_numpy(zero_copy_only=False)


def _hashes(tokens: pa.Array) -> np.ndarray:
    return pd.util.hash_array(_objects(tokens), categorize=False)


class Vocabulary:
    """Encodes and decodes Arrow arrays; made once and sent to every task."""

    def __init__(self, ranks: dict[bytes, int]):
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the vocabulary lacks {len(missing)} of the 256 single bytes")
        self.ranks = ranks
        tokens = pa.array(list(ranks), pa.binary())
        ids = np.fromiter(ranks.values(), np.int32, len(ranks))
        hashes = _hashes(tokens)
        self.numbers = PerfectHash(hashes)
        order = np.argsort(self.numbers(hashes))
        self.whole, self.whole_ids = tokens.take(pa.array(order)), ids[order]
        by_id = np.full(int(ids.max()) + 1, -1, np.int64)
        by_id[ids] = np.arange(len(ids))
        self.by_id = tokens.take(pa.array(by_id, mask=by_id < 0))
        self.lengths = pc.fill_null(pc.binary_length(self.by_id), 0).to_pylist()
        self.pairs = np.full(1 << 16, -1, np.int64)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.pairs[token[0] << 8 | token[1]] = rank

    def _merge_each(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of every pre-token, as 32-bit integers."""
        data = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        ends = np.cumsum([len(x) for x in pieces])
        rank = self.pairs[data[:-1] << 8 | data[1:]]
        rank[ends[:-1] - 1] = -1
        at = np.flatnonzero(rank >= 0)
        owner = np.searchsorted(ends, at, "right")
        pairs = rank[at] << 32 | at - np.concatenate(([0], ends))[owner]
        pairs = pairs[np.lexsort((pairs, owner))].tolist()
        cuts = np.searchsorted(owner, np.arange(len(pieces) + 1)).tolist()
        return [np.array(merge(piece, pairs[a:b], self.ranks, self.lengths), np.int32).tobytes()
                for piece, a, b in zip(pieces, cuts, cuts[1:])]

    def _ids_of(self, tokens: pa.Array, merged: dict[bytes, bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, how many per token) of distinct pre-tokens; ``merged`` remembers ids of earlier ones."""
        at = self.numbers(_hashes(tokens))
        whole = pc.equal(self.whole.take(pa.array(np.maximum(at, 0))), tokens).to_numpy(zero_copy_only=False) & (at >= 0)
        others = tokens.filter(pa.array(~whole))
        pieces = _objects(others).tolist()
        if len(merged) > REMEMBERED:
            merged.clear()
        new = [x for x in pieces if x not in merged]
        if new:
            merged.update(zip(new, self._merge_each(new)))
        made = [merged[x] for x in pieces]
        count = np.ones(len(tokens), np.int64)
        count[~whole] = [len(x) >> 2 for x in made]
        ids = np.empty(int(count.sum()), np.int32)
        single = np.repeat(whole, count)
        ids[single] = self.whole_ids[at[whole]]
        ids[~single] = np.frombuffer(b"".join(made), np.int32)
        return ids, count

    def _encode(self, texts: list[str], merged: dict[bytes, bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, how many per text) of a block of texts."""
        tokens, text = pre_tokens(texts)
        tokens = tokens.dictionary_encode()
        ids, count = self._ids_of(tokens.dictionary, merged)
        use = tokens.indices.to_numpy()
        many = count[use]
        ends = np.concatenate(([0], np.cumsum(many)))
        starts = (np.cumsum(count) - count)[use]
        return (ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], many)],
                np.bincount(text, many, len(texts)).astype(np.int64))

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of token ids for every text; none for a null one.  Bytes that aren't UTF-8 count as U+FFFD."""
        ids, count = [np.empty(0, np.int32)], np.zeros(len(texts), np.int64)
        block: list[str] = []
        rows: list[int] = []
        merged: dict[bytes, bytes] = {}

        def flush() -> None:
            if block:
                made, many = self._encode(block, merged)
                ids.append(made)
                np.add.at(count, rows, many)
                block.clear()
                rows.clear()

        size = 0
        for row, text in enumerate(texts.cast(pa.large_binary())):
            for part in _blocks((text.as_py() or b"").decode("utf-8", "replace")):
                block.append(part)
                rows.append(row)
                size += len(part)
                if size >= BLOCK:
                    flush()
                    size = 0
        flush()
        ends = np.concatenate(([0], np.cumsum(count)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of every list of token ids; none for a null list.  An unknown id is an error."""
        flat = ids.flatten()
        if not len(flat):
            return pa.array([b""] * len(ids), pa.binary())
        pieces = self.by_id.take(flat)
        if pieces.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        count = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        starts = np.frombuffer(pieces.buffers()[1], np.int32, len(pieces) + 1, pieces.offset * 4)
        ends = starts[np.concatenate(([0], np.cumsum(count)))]
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.tobytes()), pieces.buffers()[2]])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their rank from a file of lines "base64 rank", which the driver can open."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class Codec:
    """Token ids of text columns, and the bytes of id columns.

    ``encode`` gives an ``array<int>`` and ``decode`` a ``binary``; decoding
    what was encoded returns the text's own bytes.  A null text has no tokens,
    a null list no bytes.  Special tokens in a text are ordinary text.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        known = spark.sparkContext.broadcast(Vocabulary(read_ranks(ranks_path)))

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return known.value.encode(texts)

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            return known.value.decode(ids)

        # Spark may evaluate a deterministic function again for every use of its result.
        self._encode, self._decode = encode.asNondeterministic(), decode

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)


@F.arrow_udf(BinaryType())
def little_endian(ids: pa.Array) -> pa.Array:
    """The ids as unsigned 32-bit integers, least byte first."""
    values = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")
    count = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    ends = np.concatenate(([0], np.cumsum(count * 4))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(values.tobytes())])
