"""Word and shingle hashes of whole texts, computed with numpy inside Spark tasks.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z are lower-cased first.  A word's hash
is a polynomial over its bytes modulo 2^64.  Texts are hashed a block of about
128 KB at a time: short texts share a block, long ones are cut between words,
so memory is bounded and the vector operations stay in the processor's cache.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_SPACES = (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r")
_BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 17
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for at least n bytes."""
    size = max(BLOCK * 2, 1 << (n - 1).bit_length())
    if size not in _powers:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers.clear()
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order is as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _block_hashes(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word of a block."""
    data = np.frombuffer(block.lower(), np.uint8)
    word = np.zeros(len(data) + 2, np.int8)
    word[1:-1] = (data != 32) & (data - np.uint8(9) > 4)
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    values = data.astype(np.uint64)
    values += np.uint64(1)
    values *= power[:len(data)]
    np.cumsum(values, out=total[1:])
    return mixed((total[ends] - total[starts]) * inverse[starts]), starts


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text cut at white space into blocks; one word is never cut."""
    at = 0
    while len(text) - at > BLOCK:
        end = max(text.rfind(c, at, at + BLOCK) for c in _SPACES)
        if end <= at:
            after = [i for c in _SPACES if (i := text.find(c, at + BLOCK)) >= 0]
            end = min(after, default=len(text))
        yield text[at:end]
        at = end
    yield text[at:]


def words_of_each(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The word hashes of every text, in order; an absent text has none."""
    block: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        if block:
            hashes, starts = _block_hashes(b"\n".join(block))
            ends = np.cumsum([len(x) + 1 for x in block])
            cuts = np.searchsorted(starts, ends)
            yield from (hashes[a:b] for a, b in zip([0, *cuts[:-1]], cuts, strict=True))

    for text in texts:
        text = text or b""
        if size + len(text) > BLOCK:
            yield from flush()
            block, size = [], 0
        if len(text) > BLOCK:
            yield np.concatenate([_block_hashes(x)[0] for x in _pieces(text)])
        else:
            block.append(text)
            size += len(text) + 1
    yield from flush()


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of k words.

    With fewer than k words, the whole sequence is the one shingle; without
    words there is none.
    """
    if not len(words):
        return words
    k = min(k, len(words))
    n = len(words) - k + 1
    h = np.full(n, k, np.uint64)
    for i in range(k):
        h = h * np.uint64(0xD6E8FEB86659FD93) + words[i:i + n]
    h = mixed(h)
    h.sort()
    return h[np.concatenate(([True], h[1:] != h[:-1]))]


def with_words(columns: dict[str, pa.DataType], row: Callable[[np.ndarray], tuple],
               ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow: replace column ``text`` by the columns that ``row(word hashes)`` returns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = (x.as_py() for x in batch.column(at).cast(pa.large_binary()))
            made = list(zip(*(row(w) for w in words_of_each(texts)), strict=True)) or [()] * len(columns)
            kept = [i for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in kept]
                + [pa.array(x, kind) for x, kind in zip(made, columns.values(), strict=True)],
                names=[batch.schema.names[i] for i in kept] + list(columns))
    return run
