"""Token-id files compressed by a grammar, readable from any position.

Documents are encoded, put in order of their ids and cut into shards.  Within a shard
the most frequent pairs of neighbouring ids are replaced by new symbols, again and
again, until no pair is frequent enough (Re-Pair).  A shard keeps the rules, the
number of tokens that each new symbol stands for, and the symbols left.  With these
lengths a reader finds the symbol that holds any token and expands only what it needs.

The files are Parquet tables with one row per shard:

    part, shard        place of the shard in document order
    first_token        tokens before it in its part
    n_tokens           tokens in it
    ids                ids of its documents
    doc_symbols        number of symbols of each document
    n_plain            symbols below this are token ids
    rules              the two symbols behind each new symbol, little-endian 32-bit
    rule_lengths       tokens behind each new symbol, little-endian 32-bit
    symbols            the documents, little-endian, in 16 bits if all symbols fit, else 32
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import Slices

#: Tokens after which a shard ends; one longer document is a shard of its own.
SHARD_TOKENS = 1 << 21
#: A pair is worth a rule from this many occurrences in its shard on.
LEAST_PAIRS = 64
#: Pairs are first counted in two to this power buckets.
BUCKET_BITS = 18
#: Characters encoded at once, and words whose ids are remembered.
BATCH_CHARS = 1 << 22
CACHED_WORDS = 1 << 20
#: Words the tokenizer encodes at once; its results take many times the memory of their ids.
WORDS_AT_ONCE = 1 << 13

#: Tokenizers that put letters in lower case and split words by this pattern treat plain words as PLAIN_PIECE does.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_STEPS = {
    "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": WORD_PATTERN}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
    "post_processor": None,
}
#: Printable ASCII and the letters of Latin-1: nothing that could be composed or is white space.
PLAIN_WORD = re.compile("[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
PLAIN_PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[^a-z0-9\u00df-\u00f6\u00f8-\u00ff]+")

SHARD_DDL = (
    "part long, shard long, first_token long, n_tokens long, ids array<long>, doc_symbols array<long>, "
    "n_plain long, rules binary, rule_lengths binary, symbols binary"
)


class WordEncoder:
    """Encodes texts by a tokenizer that drops white space; each distinct word is encoded once."""

    def __init__(self, tokenizer_file: bytes) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self.tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.words = Slices()
        settings = json.loads(tokenizer_file)
        self.splits_plainly = all(settings.get(step) == wanted for step, wanted in WORD_STEPS.items())
        self.added = re.compile("|".join(re.escape(token["content"]) for token in settings["added_tokens"]) or "(?!)", re.IGNORECASE)
        # The tokenizer writes a letter beyond ASCII as one character for each of its bytes.
        letters = [chr(code) for code in range(0xDF, 0x100) if code != 0xF7] if self.splits_plainly else []
        self.letters = str.maketrans({letter: self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0] for letter in letters})

    def learn(self, words: Iterable[str]) -> None:
        """Encode words that the cache lacks.

        Plain words fall into few distinct pieces, which the tokenizer's model encodes
        without its steps for text in general; any other word takes all steps.
        """
        other, pieces, model = [], {}, self.tokenizer.model
        for word in words:
            if not self.splits_plainly or not PLAIN_WORD.fullmatch(word) or self.added.search(word):
                other.append(word)
                continue
            ids = []
            for piece in PLAIN_PIECE.findall(word.lower()):
                if piece not in pieces:
                    pieces[piece] = [token.id for token in model.tokenize(piece if piece.isascii() else piece.translate(self.letters))]
                ids += pieces[piece]
            self.words.add(word, ids)
        for first in range(0, len(other), WORDS_AT_ONCE):
            some = other[first : first + WORDS_AT_ONCE]
            for word, encoding in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                self.words.add(word, encoding.ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and how many each text has."""
        if len(self.words) > CACHED_WORDS:
            self.words.forget()
        # Only ASCII white space separates here; the tokenizer sees to any other.
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        self.learn([word for word in words if word not in self.words])
        entries = np.fromiter(map(self.words.__getitem__, words), dtype=np.int64, count=len(words))
        table, firsts, counts = self.words.tokens_of(entries)
        place = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(counts[place])])
        return gathered(table, firsts[place], counts[place]), np.diff(ends[split.offsets.to_numpy()])


@cache
def word_encoder(tokenizer_file: bytes) -> WordEncoder:
    """One encoder per tokenizer and Python process, so its cache outlives a task."""
    return WordEncoder(tokenizer_file)


def gathered(table: np.ndarray, firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges ``firsts`` to ``firsts + counts`` of a table, one after another."""
    ends = np.cumsum(counts)
    return table[np.repeat(firsts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)]


def pair_buckets(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A bucket for each pair of symbols."""
    return (left * np.uint32(0x9E3779B1) ^ right * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS)


def compressed(ids: np.ndarray, counts: np.ndarray, n_plain: int, least: int = LEAST_PAIRS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs within documents: rules (two symbols each), symbols, symbols of each document.

    A pass replaces all pairs that occur ``wanted`` times or more, and the next one wants a
    quarter of that, so the most frequent pairs go first.  Pairs are counted in buckets, then
    exactly where a bucket is full enough.  Where chosen pairs overlap, the leftmost goes; one
    that shares its bucket with another chosen pair waits for the next pass.
    """
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(symbols), dtype=bool)
    last[np.cumsum(counts)[counts > 0] - 1] = True
    rules, n_symbols = [np.empty((0, 2), dtype=np.int64)], n_plain
    wanted = max(least, len(symbols) // 128)
    while len(symbols) > 1:
        buckets = pair_buckets(symbols[:-1], symbols[1:])
        full = np.bincount(buckets, minlength=1 << BUCKET_BITS) >= wanted
        at = np.flatnonzero(full[buckets] & ~last[:-1])
        codes = symbols[at].astype(np.int64) << 32 | symbols[at + 1]
        pairs, times = np.unique(codes, return_counts=True)
        pairs = pairs[times >= wanted]
        own = pair_buckets((pairs >> 32).astype(np.uint32), pairs.astype(np.uint32))
        in_bucket = np.full(1 << BUCKET_BITS, -1)
        in_bucket[own] = pairs
        pairs = pairs[in_bucket[own] == pairs]
        at = at[in_bucket[buckets[at]] == codes]
        if len(at):
            # In a run of overlapping pairs every second one is replaced.
            new_run = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[(at - np.repeat(at[new_run], np.diff(np.append(new_run, len(at))))) % 2 == 0]
            rules.append(np.stack([pairs >> 32, pairs & 0xFFFFFFFF], axis=1))
            in_bucket[pair_buckets(*rules[-1].astype(np.uint32).T)] = np.arange(n_symbols, n_symbols + len(pairs))
            n_symbols += len(pairs)
            symbols[at], last[at] = in_bucket[buckets[at]], last[at + 1]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            symbols, last = symbols[keep], last[keep]
        elif wanted == least:
            break
        wanted = max(least, wanted // 4)
    left = np.zeros(len(counts), dtype=np.int64)
    left[counts > 0] = np.diff(np.flatnonzero(last) + 1, prepend=0)
    return np.concatenate(rules), symbols, left


def rule_lengths(rules: np.ndarray, n_plain: int) -> np.ndarray:
    """Tokens behind each new symbol."""
    lengths = [0] * len(rules)
    for i, (left, right) in enumerate(rules.tolist()):
        lengths[i] = (lengths[left - n_plain] if left >= n_plain else 1) + (lengths[right - n_plain] if right >= n_plain else 1)
    return np.array(lengths, dtype=np.int64)


class Shard:
    """A stored shard, opened for reading."""

    def __init__(self, n_plain: int, rules: bytes, rule_lengths: bytes, symbols: bytes) -> None:
        self.n_plain = n_plain
        self.rules = np.frombuffer(rules, dtype="<u4").reshape(-1, 2)
        wide = n_plain + len(self.rules) > 1 << 16
        self.symbols = np.frombuffer(symbols, dtype="<u4" if wide else "<u2").astype(np.int64)
        self.lengths = np.concatenate([np.ones(n_plain, dtype=np.int64), np.frombuffer(rule_lengths, dtype="<u4")])
        self.firsts = np.cumsum(self.lengths) - self.lengths
        table = np.arange(n_plain + int(self.lengths[n_plain:].sum()), dtype=np.uint32)
        for new, (left, right) in enumerate(self.rules.tolist(), n_plain):
            start, middle = self.firsts[new], self.firsts[new] + self.lengths[left]
            table[start:middle] = table[self.firsts[left] : self.firsts[left] + self.lengths[left]]
            table[middle : start + self.lengths[new]] = table[self.firsts[right] : self.firsts[right] + self.lengths[right]]
        self.table = table

    def tokens(self, first: int = 0, stop: int | None = None) -> np.ndarray:
        """Tokens ``first`` to ``stop`` of the shard; only the symbols that hold them are expanded."""
        lengths = self.lengths[self.symbols]
        ends = np.cumsum(lengths)
        stop = int(ends[-1]) if stop is None and len(ends) else min(stop or 0, int(ends[-1]) if len(ends) else 0)
        if first >= stop:
            return np.empty(0, dtype=np.uint32)
        a, b = np.searchsorted(ends, first, side="right"), np.searchsorted(ends, stop - 1, side="right") + 1
        skipped = first - int(ends[a] - lengths[a])
        return gathered(self.table, self.firsts[self.symbols[a:b]], lengths[a:b])[skipped : skipped + stop - first]


def write_tokens(documents: DataFrame, path: str, tokenizer_file: bytes, end_id: int, id_column: str = "doc_id") -> None:
    """Encode the texts of ``documents`` and write them as shards, in ascending order of their ids.

    Each document ends with ``end_id``; a null or empty text is that id alone.  A null id
    comes first; documents of one id follow each other in the order of a hash of their text.
    An empty table writes a table without shards.
    """

    def shards(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        part, shard, before = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def flushed() -> pa.RecordBatch:
            nonlocal shard, before, held
            names, ids, counts = ([x[i] for x in held] for i in range(3))
            flat, sizes = np.concatenate(ids), np.concatenate(counts)
            rules, symbols, left = compressed(flat, sizes, encoder.size)
            wide = encoder.size + len(rules) > 1 << 16
            row = {
                "part": part, "shard": shard, "first_token": before, "n_tokens": len(flat), "ids": [x for one in names for x in one],
                "doc_symbols": left.tolist(), "n_plain": encoder.size, "rules": rules.astype("<u4").tobytes(),
                "rule_lengths": rule_lengths(rules, encoder.size).astype("<u4").tobytes(), "symbols": symbols.astype("<u4" if wide else "<u2").tobytes(),
            }
            shard, before, held = shard + 1, before + len(flat), []
            return pa.RecordBatch.from_pylist([row], schema=SCHEMA)

        for batch in arrow:
            # Rows by the characters before them, so that each piece holds about BATCH_CHARS.
            before_row = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
            cuts = np.flatnonzero(np.diff(before_row // BATCH_CHARS, prepend=-1, append=-1))
            for first, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                piece = batch.slice(first, stop - first)
                ids, counts = encoder.encode(piece.column(1))
                held.append((piece.column(0).to_pylist(), np.insert(ids, np.cumsum(counts), end_id), counts + 1))
                if sum(len(x[1]) for x in held) >= SHARD_TOKENS:
                    yield flushed()
        if held:
            yield flushed()

    rows = documents.select(F.col(id_column).cast("long").alias("id"), "text")
    order = ["id", F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(shards, SHARD_DDL).write.parquet(path)


SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("part", "shard", "first_token", "n_tokens")]
    + [(name, pa.list_(pa.int64())) for name in ("ids", "doc_symbols")]
    + [("n_plain", pa.int64())]
    + [(name, pa.binary()) for name in ("rules", "rule_lengths", "symbols")]
)


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """The shards with ``start``, the number of tokens before each in all files."""
    shards = spark.read.schema(SHARD_DDL).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))  # as many rows as the writing job had tasks
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return shards.join(parts, "part").withColumn("start", F.col("before") + F.col("first_token")).drop("before")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``id``; ``start``, tokens before it in all files; ``n_tokens``; ``tokens``.

    ``tokens`` are the ids as little-endian unsigned 32-bit integers, the end id included.
    """

    def opened(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                shard = Shard(row.n_plain, row.rules, row.rule_lengths, row.symbols)
                sizes = np.add.reduceat(shard.lengths[shard.symbols], np.cumsum(row.doc_symbols) - row.doc_symbols)
                flat, ends = shard.tokens().astype("<u4").tobytes(), np.cumsum(sizes)
                tokens = [flat[4 * a : 4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                ids = pd.array(row.ids, dtype="Int64")
                yield pd.DataFrame({"id": ids, "start": row.start + ends - sizes, "n_tokens": sizes, "tokens": pd.Series(tokens, dtype=object)})

    return _placed(spark, path).mapInPandas(opened, "id long, start long, n_tokens long, tokens binary")


def read_token_range(spark: SparkSession, path: str, first: int, stop: int) -> DataFrame:
    """Tokens ``first`` to ``stop`` of all files in a row, in pieces: ``start`` and ``tokens``.

    Only the shards that hold some of them are opened, and only the symbols in question expanded.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                tokens = Shard(row.n_plain, row.rules, row.rule_lengths, row.symbols).tokens(max(0, first - row.start), stop - row.start)
                yield pd.DataFrame({"start": [max(first, row.start)], "tokens": [tokens.tolist()]})

    holds = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > first)
    return _placed(spark, path).where(holds).mapInPandas(cut, "start long, tokens array<long>")
