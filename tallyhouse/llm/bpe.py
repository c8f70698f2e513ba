"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

A text is cut into slices as the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

would cut it, but without a regular expression: every character becomes a
symbol of a small automaton, the automaton's transition functions are combined
by an associative scan over the whole batch, and a slice starts where the state
before a character does not continue through it.  Each distinct slice is merged
into tokens once and then answered from a cache.
"""

from __future__ import annotations

import base64
import heapq
import sys
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters handled at once; a longer text is a batch of its own.
BATCH_CHARS = 1 << 20
CACHED_SLICES = 1 << 19
LONG_SLICE = 48  # bytes; longer slices are merged one by one
NO_RANK = 1 << 60

# Symbols of a character, given what follows it.
LETTER, NUMBER, OTHER, SHORT_SUFFIX, LONG_SUFFIX, SPACES, JOINING_SPACE, LONE_SPACE, TEXT_END = range(9)
# States: between slices, inside a run of one kind, after a joining space, one or two characters before the end of a suffix.
BETWEEN, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, JOINING, LAST_ONE, LAST_TWO = range(8)


@cache
def _character_kinds() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACES for every code point."""
    kinds = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    by_category = {"L": LETTER, "N": NUMBER, "Z": SPACES}
    for code in range(sys.maxunicode + 1):
        kind = by_category.get(unicodedata.category(chr(code))[0])
        if kind is not None:
            kinds[code] = kind
    kinds[[9, 10, 11, 12, 13, 0x85]] = SPACES
    return kinds


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """Next state, and whether a slice starts at the character."""
    if symbol == TEXT_END:
        return BETWEEN, True
    if state == LAST_TWO:
        return LAST_ONE, False
    if state == LAST_ONE:
        return BETWEEN, False
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SHORT_SUFFIX: IN_OTHERS, LONG_SUFFIX: IN_OTHERS, SPACES: IN_SPACES}.get(symbol)
    if run is not None and (state == run or (state == JOINING and run != IN_SPACES)):
        return run, False
    return {SHORT_SUFFIX: LAST_ONE, LONG_SUFFIX: LAST_TWO, JOINING_SPACE: JOINING, LONE_SPACE: BETWEEN}.get(symbol, run), True


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The transition functions that symbols generate, their compositions, and where slices start.

    ``functions[f, state]`` is the state after function ``f``, the first nine
    being the symbols' own; ``then[f, g]`` is the number of "f, then g".
    """
    functions = [tuple(_step(state, symbol)[0] for state in range(8)) for symbol in range(9)]
    own = len(functions)
    known = {f: i for i, f in reversed(list(enumerate(functions)))}
    for f in functions:  # grows while it is read
        for g in functions[:own]:
            made = tuple(g[state] for state in f)
            if made not in known:
                known[made] = len(functions)
                functions.append(made)
    then = np.array([[known[tuple(g[state] for state in f)] for g in functions] for f in functions], dtype=np.uint16)
    starts = np.array([[_step(state, symbol)[1] for symbol in range(9)] for state in range(8)])
    return np.array(functions, dtype=np.uint8), then, starts, np.array([known[f] for f in functions[:own]], dtype=np.uint16)


def _scan(items: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Inclusive scan of transition functions under composition, in blocks side by side."""
    n = len(items)
    if n <= 64:
        out = items.copy()
        for i in range(1, n):
            out[i] = then[out[i - 1], items[i]]
        return out
    blocks = -(-n // 64)
    grid = np.zeros(blocks * 64, dtype=np.uint16)
    grid[:n] = items
    grid = np.ascontiguousarray(grid.reshape(blocks, 64).T)
    flat, size = then.ravel(), len(then)
    for i in range(1, 64):
        grid[i] = flat.take(grid[i - 1].astype(np.int32) * size + grid[i])
    before = _scan(grid[-1], then)[:-1]
    grid[:, 1:] = flat.take(before.astype(np.int32)[None, :] * size + grid[:, 1:])
    return grid.T.reshape(-1)[:n]


def slice_starts(codes: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Positions where slices start in a run of texts, each followed by one end mark.

    ``codes`` are code points; ``text_ends`` the positions of the end marks,
    each of which is a slice of its own.
    """
    symbols = _character_kinds()[codes]
    symbols[text_ends] = TEXT_END
    spaces = np.flatnonzero(symbols == SPACES)
    joins = spaces[symbols[np.minimum(spaces + 1, len(symbols) - 1)] <= OTHER]  # a word follows
    quotes = np.flatnonzero(codes == ord("'"))
    symbols[joins] = np.where(codes[joins] == ord(" "), JOINING_SPACE, LONE_SPACE)
    after = np.append(codes, [0, 0])
    first, second = after[quotes + 1], after[quotes + 2]
    symbols[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT_SUFFIX
    pairs = [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]
    symbols[quotes[np.isin(first.astype(np.int64) << 32 | second, pairs)]] = LONG_SUFFIX
    functions, then, starts, own = _automaton()
    states = functions[:, BETWEEN].take(_scan(own.take(symbols), then))
    symbols[1:] += states[:-1] * np.uint8(starts.shape[1])  # the state before and the symbol, as one number
    return np.flatnonzero(starts.ravel().take(symbols))


class Slices(dict):
    """Cache from slices to entries, each a range in one long list of token ids."""

    def __init__(self) -> None:
        super().__init__()
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.ids, self.cuts = array("i"), array("q", [0])

    def add(self, piece: str, ids: Iterable[int]) -> None:
        self.ids.extend(ids)
        self.cuts.append(len(self.ids))
        self[piece] = len(self.cuts) - 2

    def tokens_of(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The list of ids, and where each entry's range starts and how long it is."""
        cuts = np.array(self.cuts)
        return np.array(self.ids), cuts[entries], np.diff(cuts)[entries]


class Codec:
    """One vocabulary: token bytes and ranks, with a cache from slices to token ids."""

    def __init__(self, ranks_file: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines()) if token}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.slices = Slices()
        self.single = np.array([self.ranks.get(bytes([i]), -1) for i in range(256)])
        pairs = [
            (self.ranks[token[:i]] * len(tokens) + self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        self.pairs, self.pair_ranks = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2).T.copy()

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of two neighbouring tokens as one, or NO_RANK."""
        if not len(self.pairs):
            return np.full(left.shape, NO_RANK)
        code = left * len(self.lengths) + right
        at = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
        return np.where(self.pairs[at] == code, self.pair_ranks[at], NO_RANK)

    def merge_together(self, pieces: list[bytes]) -> list[list[int]]:
        """Merge slices of one length side by side: each round merges the lowest pair of every slice."""
        out: list[list[int]] = [[]] * len(pieces)
        rows = np.arange(len(pieces))
        tokens = self.single[np.frombuffer(b"".join(pieces), dtype=np.uint8).reshape(len(pieces), -1)]
        ranks = self.rank_of(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            width = tokens.shape[1]
            best = ranks.argmin(axis=1) if width > 1 else np.zeros(len(rows), dtype=np.int64)
            lowest = ranks[np.arange(len(rows)), best] if width > 1 else np.full(len(rows), NO_RANK)
            going = lowest < NO_RANK
            for row, ids in zip(rows[~going].tolist(), tokens[~going].tolist(), strict=True):
                out[row] = ids
            rows, tokens, ranks, best, lowest = rows[going], tokens[going], ranks[going], best[going], lowest[going]
            if not len(rows):
                break
            at = np.arange(len(rows))
            tokens[at, best] = lowest
            keep = np.ones(tokens.shape, dtype=bool)
            keep[at, best + 1] = False
            tokens = tokens[keep].reshape(len(rows), width - 1)
            keep = np.ones(ranks.shape, dtype=bool)
            keep[at, best] = False
            ranks = ranks[keep].reshape(len(rows), width - 2)
            for first in (best - 1, best):
                near = np.flatnonzero((first >= 0) & (first < width - 2))
                place = first[near]
                ranks[near, place] = self.rank_of(tokens[near, place], tokens[near, place + 1])
        return out

    def learn(self, pieces: Iterable[str]) -> None:
        """Merge slices that the cache lacks."""
        by_length: dict[int, list[str]] = {}
        for piece in pieces:
            by_length.setdefault(len(piece.encode()), []).append(piece)
        for length, same in by_length.items():
            raw = [piece.encode() for piece in same]
            for piece, ids in zip(same, self.merge_together(raw) if length <= LONG_SLICE else map(self.merge, raw), strict=True):
                self.slices.add(piece, ids)

    def merge(self, piece: bytes) -> list[int]:
        """Merge the neighbours of lowest rank, leftmost first, until none can be merged.

        A heap keeps this about linear for runs of thousands of characters.
        """
        ranks, n = self.ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        end = list(range(1, n + 1))  # of the part that starts at a position; 0 once merged away
        previous = list(range(-1, n - 1))
        waiting = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, i, stop = heapq.heappop(waiting)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two has changed since
            end[i], end[middle] = stop, 0
            if stop < n:
                previous[stop] = i
            for left, right in ((i, end[stop] if stop < n else 0), (previous[i], stop)):
                if left >= 0 and right and (rank := ranks.get(piece[left:right])) is not None:
                    heapq.heappush(waiting, (rank, left, right))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i : end[i]]])
            i = end[i]
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        joined = "\0".join([*texts, ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = slice_starts(codes, ends)
        places = starts.tolist()
        if len(self.slices) > CACHED_SLICES:
            self.slices.forget()
        pieces = list(map(joined.__getitem__, map(slice, places, places[1:])))
        entries = np.fromiter(map(self.slices.get, pieces, repeat(-1)), dtype=np.int64, count=len(pieces))
        missing = np.flatnonzero(entries < 0).tolist()
        self.learn({pieces[i] for i in missing})
        entries[missing] = [self.slices[pieces[i]] for i in missing]
        table, firsts, counts = self.slices.tokens_of(entries)
        stops = np.concatenate([[0], np.cumsum(counts)])
        ids = table[np.repeat(firsts - stops[:-1], counts) + np.arange(stops[-1])]
        last = np.searchsorted(starts, ends)
        first = np.concatenate([[0], last[:-1] + 1])
        return [ids[a:b] for a, b in zip(stops[first].tolist(), stops[last].tolist(), strict=True)]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes of a run of tokens; ``ends`` are the byte offsets where they end."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        from_here = self.offsets[ids] - (ends - lengths)
        places = np.repeat(from_here, lengths) + np.arange(ends[0] - lengths[0], ends[-1])
        return self.bytes[places].tobytes()


@cache
def codec(ranks_file: bytes) -> Codec:
    """One codec per vocabulary and Python process, so its cache outlives a task."""
    return Codec(ranks_file)


def batches(texts: pd.Series) -> Iterator[list[str]]:
    """Texts in lists of about BATCH_CHARS characters, to bound memory; null counts as empty."""
    held, size = [], 0
    for text in texts:
        text = text or ""
        if held and size + len(text) > BATCH_CHARS:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def encoded(text: Column, ranks_file: bytes, with_bytes: bool = False) -> Column:
    """Tokens of a text column: a struct of ``ids`` and ``ends``, the byte offset where each token ends.

    ``ranks_file`` is the content of a rank file: one token in base 64 and its
    rank per line.  ``with_bytes`` adds ``bytes``, decoded from the tokens at once,
    for checks of the round trip.  Null and empty texts have no tokens; special
    tokens are not recognised.
    """
    columns = "ids array<int>, ends array<int>" + (", bytes binary" if with_bytes else "")

    @F.pandas_udf(columns)
    def encode(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(ranks_file)
        for texts in series:
            for batch in batches(texts):
                ids = own.encode(batch)
                ends = [np.cumsum(own.lengths[x], dtype=np.int32) for x in ids]
                out = {"ids": ids, "ends": ends}
                if with_bytes:
                    out["bytes"] = [own.decode(x, y) for x, y in zip(ids, ends, strict=True)]
                yield pd.DataFrame(out)

    return encode(text)


def decoded(tokens: Column, ranks_file: bytes) -> Column:
    """The bytes that tokens stand for, from their struct of ``ids`` and ``ends``."""

    @F.pandas_udf("binary")
    def decode(series: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        own = codec(ranks_file)
        for ids, ends in series:
            yield pd.Series([own.decode(a, b) for a, b in zip(ids, ends, strict=True)], dtype=object)

    return decode(tokens["ids"], tokens["ends"])
