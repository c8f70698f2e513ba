"""Spelling variants: rare words one edit away from a much more frequent one.

One edit changes the letter counts of a word by at most two: it takes one letter
away, adds one, or both.  So the neighbours of a word lie in a small box around its
vector of letter counts.  The words of each length are kept in k-d trees over these
vectors; the words of the same length and of the length below search them, prune
every branch their box does not reach, and compare letters only in the leaves left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import stored

#: Letters share this many counters by code point, which keeps a-z apart.
COUNTERS = 32
#: Words that one tree holds, about; a length with more is split over several.
TREE_WORDS = 40_000
#: Words in a leaf of a tree.
LEAF_WORDS = 8
#: Searching words that are followed through a tree at once, to bound memory.
SEARCH_WORDS = 8_192

NONE, BARRED = -1, -2


def letter_runs(text: Column) -> Column:
    """The maximal runs of Latin letters of a text, with A-Z in lower case; none for a null text."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit("([a-zÀ-ÿ]+)"), F.lit(1))


def letters(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, a row for each, in one byte each where they fit."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), length)
    return codes.astype(np.uint8) if codes.max(initial=0) < 256 else codes


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each counter's letters occur in each row."""
    rows = np.repeat(np.arange(len(codes)), codes.shape[1])
    flat = rows * COUNTERS + codes.ravel().astype(np.int64) % COUNTERS
    return np.bincount(flat, minlength=len(codes) * COUNTERS).reshape(-1, COUNTERS).astype(np.int32)


class CountTree:
    """A k-d tree over letter counts; each node halves its words at a count of one letter."""

    def __init__(self, counts: np.ndarray) -> None:
        self.order = np.arange(len(counts))
        self.letter, self.most, self.low, self.high, self.first, self.stop = [], [], [], [], [], []
        self._grow(counts)
        for name in ("letter", "most", "low", "high", "first", "stop"):
            setattr(self, name, np.array(getattr(self, name), dtype=np.int32))

    def _add(self, first: int, stop: int) -> int:
        for values, value in zip(
            (self.letter, self.most, self.low, self.high, self.first, self.stop), (NONE, 0, NONE, NONE, first, stop), strict=True
        ):
            values.append(value)
        return len(self.letter) - 1

    def _grow(self, counts: np.ndarray) -> None:
        waiting = [self._add(0, len(counts))]
        while waiting:
            node = waiting.pop()
            first, stop = self.first[node], self.stop[node]
            if stop - first <= LEAF_WORDS:
                continue
            here = self.order[first:stop]
            rows = counts[here]
            above = np.stack([(rows > most).sum(axis=0) for most in (0, 1)])
            most, letter = np.unravel_index(np.argmin(np.abs(2 * above - len(here))), above.shape)
            if above[most, letter] in (0, len(here)):
                spread = rows.max(axis=0) - rows.min(axis=0)
                letter = int(spread.argmax())
                if not spread[letter]:
                    continue  # anagrams of one another
                most = int(rows[:, letter].min() + (spread[letter] - 1) // 2)
            right = rows[:, letter] > most
            self.order[first:stop] = np.concatenate([here[~right], here[right]])
            middle = stop - int(right.sum())
            self.letter[node], self.most[node] = int(letter), int(most)
            self.low[node], self.high[node] = self._add(first, middle), self._add(middle, stop)
            waiting += [self.low[node], self.high[node]]

    def within_edit(self, counts: np.ndarray, may_lose: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (searching row, word in the tree) whose counts allow one edit.

        The word may have one letter more than the searching row and, with
        ``may_lose``, one letter less.  ``gained`` and ``lost`` hold the letter that a
        path has already spent on this.
        """
        row = np.arange(len(counts))
        node = np.zeros(len(counts), dtype=np.int32)
        gained = np.full(len(counts), NONE)
        lost = np.full(len(counts), NONE if may_lose else BARRED)
        rows, leaves = [], []
        while len(row):
            letter = self.letter[node]
            ended = letter == NONE
            rows.append(row[ended])
            leaves.append(node[ended])
            row, node, gained, lost, letter = (x[~ended] for x in (row, node, gained, lost, letter))
            count = counts[row, letter] + (gained == letter) - (lost == letter)
            most = self.most[node]
            right = count > most
            more = (count == most) & (gained == NONE) & (lost != letter)
            less = (count == most + 1) & (lost == NONE) & (gained != letter)
            node, row, gained, lost = (
                np.concatenate([np.where(right, self.high[node], self.low[node]), self.high[node[more]], self.low[node[less]]]),
                np.concatenate([row, row[more], row[less]]),
                np.concatenate([gained, letter[more], gained[less]]),
                np.concatenate([lost, lost[more], letter[less]]),
            )
        row, leaf = np.concatenate(rows), np.concatenate(leaves)
        sizes = self.stop[leaf] - self.first[leaf]
        ends = np.cumsum(sizes)
        places = np.repeat(self.first[leaf] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        return np.repeat(row, sizes), self.order[places]


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of equal length differ in exactly one place."""
    return (a != b).sum(axis=1) == 1


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the long row is the short one with one letter put in."""
    length = short.shape[1]
    before, after = short != long[:, :-1], short != long[:, 1:]
    first = np.where(before.any(axis=1), before.argmax(axis=1), length)
    last = np.where(after.any(axis=1), length - 1 - after[:, ::-1].argmax(axis=1), -1)
    return last < first


def near_words(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    """Links between the words of one tree and all words that search it."""
    length = int(key[0])
    sizes = group["word"].str.len().to_numpy()
    named, times, held = group["word"].to_numpy(dtype=object), group["n"].to_numpy(), np.flatnonzero(group["held"])
    codes = letters(named[held].tolist(), length)
    tree = CountTree(letter_counts(codes))
    left, right = [held[:0]], [held[:0]]
    for shorter in (0, 1):
        searching = np.flatnonzero(sizes == length - shorter)
        for start in range(0, len(searching) if len(held) else 0, SEARCH_WORDS):
            part = searching[start : start + SEARCH_WORDS]
            own = letters(named[part].tolist(), length - shorter)
            row, other = tree.within_edit(letter_counts(own), may_lose=not shorter)
            near = (one_inserted if shorter else one_replaced)(own[row], codes[other])
            row, other = part[row[near]], held[other[near]]
            # A longer word never searches for a shorter one, so these links count both ways.
            left += [row, other] if shorter else [row]
            right += [other, row] if shorter else [other]
    word, near = np.concatenate(left), np.concatenate(right)
    return pd.DataFrame({"word": pd.Series(named[word], dtype=object), "near": pd.Series(named[near], dtype=object), "near_n": times[near]})


def dealt_to_trees(words: DataFrame) -> DataFrame:
    """Words with the trees that hold them and those that they search: ``length, tree, held``.

    A length with more than about TREE_WORDS words gets one tree for each combination of
    "has the letter" over its most evenly spread letters.  These are the top levels of one
    large k-d tree; a search visits the combinations that its box reaches.
    """
    lengths = words.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("words")).where(F.col("words") > TREE_WORDS)
    large = {r.length: r.words for r in lengths.collect()}  # as many rows as there are crowded lengths

    def holding(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, group in batch.groupby(batch["word"].str.len()):
                if length in large:
                    has = (letter_counts(letters(group["word"].tolist(), length)) > 0).sum(axis=0)
                    yield pd.DataFrame({"length": length, "letter": np.arange(COUNTERS), "has": has})

    splits: dict[int, np.ndarray] = {}
    if large:
        shares = words.select("word").mapInPandas(holding, "length long, letter long, has long")
        shares = shares.groupBy("length", "letter").agg(F.sum("has").alias("has")).toPandas()  # COUNTERS rows a length
        for length, group in shares.groupby("length"):
            even = (2 * group["has"] - large[length]).abs()
            levels = int(np.ceil(np.log2(large[length] / TREE_WORDS)))
            splits[length] = group["letter"].to_numpy()[np.lexsort((group["letter"], even))][:levels]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, group in batch.groupby(batch["word"].str.len()):
                counts = letter_counts(letters(group["word"].tolist(), length))
                for longer in (0, 1):
                    split = splits.get(length + longer, np.empty(0, dtype=np.int64))
                    here, bits = counts[:, split], 1 << np.arange(len(split))
                    own = (here > 0) @ bits
                    steps = [(np.ones(len(group), dtype=bool), np.zeros(len(group), dtype=np.int64))]
                    gains = [(here[:, i] == 0, np.full(len(group), bit)) for i, bit in enumerate(bits)]
                    steps += gains
                    if not longer:
                        losses = [(here[:, i] == 1, np.full(len(group), -bit)) for i, bit in enumerate(bits)]
                        steps += losses + [(a & b, x + y) for a, x in gains for b, y in losses]
                    for i, (which, step) in enumerate(steps):
                        if which.any():
                            yield group[which].assign(length=length + longer, tree=(own + step)[which], held=not i and not longer)

    return words.mapInPandas(deal, "word string, n long, length long, tree long, held boolean")


def spelling_variants(occurrences: DataFrame, min_letters: int = 5, min_count: int = 3, dominance: float = 2.0) -> DataFrame:
    """Group the words of a corpus by spelling.

    ``occurrences`` has a row for each occurrence in its column ``word``; null and
    words of fewer than ``min_letters`` code points or ``min_count`` occurrences are left
    out.  Two words are near if one inserted, deleted or replaced code point turns one
    into the other.  A word's form is its near word with the most occurrences (ties: the
    first in code-point order), if that has at least ``dominance`` times as many as the word.

    Returns ``word``; ``form`` (null without one); ``root``, the last of the forms from the
    word on; ``n``, the word's occurrences; ``n_near``, how many words are near; ``form_n``.
    An empty table gives no rows.
    """
    counted = occurrences.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = stored(counted.where(F.col("n") >= min_count), "spelling-words")
    dealt = dealt_to_trees(words)
    # Searches cost far more than their few bytes suggest, so each tree gets a place of its own.
    trees = max(1, min(4096, 16 + 4 * words.count() // TREE_WORDS))
    links = dealt.repartition(trees, "length", "tree").groupBy("length", "tree").applyInPandas(near_words, "word string, near string, near_n long")
    near = links.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    joined = words.join(near, "word", "left")
    strong = -F.col("best.less") >= dominance * F.col("n")
    found = stored(
        joined.select(
            "word",
            F.when(strong, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(strong, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = last_forms(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one.

    A form has more occurrences than its word, so chains end; each pass doubles the
    steps taken, and only whether anything moved reaches the driver.
    """
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = stored(forms.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), "onward"), "spelling-roots")
        forms = moved.select("word", "root")
        if moved.where("onward IS NOT NULL").isEmpty():
            return forms
