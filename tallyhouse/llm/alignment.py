"""Alignment of the tokens of two tokenizers, and how usual each aligned pair is in a corpus.

A byte-level BPE (A) and a piece model (B) cut the same bytes.  Wherever tokens of both
end at one byte, a group ends; all A tokens of a group are linked with all its B tokens.

How many documents link a pair of ids is answered by an inverted index of bitmaps.
Documents are numbered in blocks of at most 65,536.  For each pair and block there is one
compressed bitmap of the documents that link it, and one for each binary digit of
"times linked, less one".  Counting bits gives documents and links of a pair, and the
bitmaps carry each pair's count back to its documents.  A bitmap of fewer than 4,096
documents is a sorted list of 16-bit numbers, any other is 65,536 bits.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import stored
from tallyhouse.llm.grammar import gathered

BLOCK_DOCUMENTS = 1 << 16
#: Links held back before a block ends, to bound memory.
BLOCK_LINKS = 1 << 22
DENSE_DOCUMENTS = 1 << 12
BITMAP_BYTES = BLOCK_DOCUMENTS // 8
BATCH_CHARS = 1 << 21
CACHED_WORDS = 1 << 18
#: Neither tokenizer joins a word with the space after it, so both may be cut there.
WORD_START = re.compile(r"(?<=\S)(?= \S)")

LINKS_DDL = "block long, pair long, plane int, docs binary"
DOCUMENT_DDL = "place int, id {id}, n_a long, n_b long, n_groups long, n_links long, groups string"


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Words:
    """What is known of each distinct word: its groups in writing, its counts and its links."""

    def __init__(self) -> None:
        self.entries: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.empty((0, 5), dtype=np.int64)  # A tokens, B tokens, groups, links, whether both give its bytes
        self.pairs = self.times = np.empty(0, dtype=np.int64)
        self.cuts = np.zeros(1, dtype=np.int64)


class Aligner:
    """Both tokenizers, with a cache of aligned words."""

    def __init__(self, a_file: bytes, b_file: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self.a, self.b = Tokenizer.from_buffer(a_file), SentencePieceProcessor(model_proto=b_file)
        self.a.encode_special_tokens = True
        alphabet = byte_alphabet()
        named = {i: token for token, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.a_bytes = [bytes(alphabet[c] for c in named.get(i, "")) for i in range(max(named) + 1)]
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i in range(self.b.get_piece_size())
            for piece in [self.b.id_to_piece(i)]
        ]
        self.size = max(len(self.a_bytes), len(self.b_bytes))
        self.written = np.array([f"{i}{mark}" for mark in ",|;" for i in range(self.size)], dtype=object)
        self.words = Words()

    def learn(self, words: list[str]) -> None:
        """Align words that the cache lacks; each starts with the space before it."""
        if not words:
            return
        a = [x.ids for x in self.a.encode_batch_fast(words, add_special_tokens=False)]
        b = self.b.encode([word[1:] for word in words], num_threads=1)  # B puts the space there itself
        whole = [
            b"".join([self.a_bytes[i] for i in x]) == b"".join([self.b_bytes[i] for i in y]) == word.encode()
            for word, x, y in zip(words, a, b, strict=True)
        ]
        a = [x if good else [] for x, good in zip(a, whole, strict=True)]
        b = [x if good else [] for x, good in zip(b, whole, strict=True)]
        n_a, n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
        a, b = (np.array([i for one in x for i in one], dtype=np.int64) for x in (a, b))
        a_ends, b_ends = (
            np.cumsum(np.array([len(token) for token in tokens], dtype=np.int64)[ids]) for tokens, ids in ((self.a_bytes, a), (self.b_bytes, b))
        )
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        # A word's last token ends a group, so its groups end with that token's.
        groups_before = np.append(0, a_group + 1)[np.append(0, np.cumsum(n_a))]

        side = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(side, kind="stable")
        side, ids = side[order], np.concatenate([a, b])[order]
        marks = np.where(np.diff(side, append=-1) == 0, 0, 1 + side % 2)
        written = self.written[marks * self.size + ids].tolist()
        stops = np.cumsum(n_a + n_b)
        groups = ["".join(written[i:j]) for i, j in zip((stops - n_a - n_b).tolist(), stops.tolist(), strict=True)]

        a_kinds, a_times = np.unique(a_group * self.size + a, return_counts=True)
        b_kinds, b_times = np.unique(b_group * self.size + b, return_counts=True)
        group = a_kinds // self.size
        first = np.searchsorted(b_kinds // self.size, group)
        partners = np.searchsorted(b_kinds // self.size, group, side="right") - first
        left, right = np.repeat(np.arange(len(a_kinds)), partners), gathered(np.arange(len(b_kinds)), first, partners)
        pairs = a_kinds[left] % self.size * self.size + b_kinds[right] % self.size
        times = a_times[left] * b_times[right]
        link_cuts = np.searchsorted(group[left], groups_before)
        n_links = np.diff(np.append(0, np.cumsum(times))[link_cuts])

        known = self.words
        known.entries.update(zip(words, range(len(known.groups), len(known.groups) + len(words)), strict=True))
        known.groups += groups
        known.counts = np.concatenate([known.counts, np.stack([n_a, n_b, np.diff(groups_before), n_links, np.array(whole)], axis=1)])
        known.pairs, known.times = np.concatenate([known.pairs, pairs]), np.concatenate([known.times, times])
        known.cuts = np.concatenate([known.cuts, known.cuts[-1] + link_cuts[1:]])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and groups of each text, then its links: text, pair, times (a pair may come several times)."""
        if len(self.words.entries) > CACHED_WORDS:
            self.words = Words()
        split = [WORD_START.split(" " + text) if text else [] for text in texts]
        coded = pa.array([word for one in split for word in one], pa.string()).dictionary_encode()
        distinct, known = coded.dictionary.to_pylist(), self.words
        self.learn([word for word in distinct if word not in known.entries])
        entries = np.array([known.entries[word] for word in distinct], dtype=np.int64)[coded.indices.to_numpy()]
        text = np.repeat(np.arange(len(texts)), [len(one) for one in split])
        counts = np.stack([np.bincount(text, known.counts[entries, i], len(texts)) for i in range(5)], axis=1).astype(np.int64)
        whole = counts[:, 4] == [len(one) for one in split]
        counts = counts[:, :4] * whole[:, None]
        stops = np.cumsum([len(one) for one in split])
        flat, starts = entries.tolist(), np.append(0, stops)
        groups = [
            "".join([known.groups[i] for i in flat[a:b]])[:-1] if good else ""
            for a, b, good in zip(starts[:-1].tolist(), starts[1:].tolist(), whole.tolist(), strict=True)
        ]
        keys, repeats = np.unique(text[whole[text]] << 32 | entries[whole[text]], return_counts=True)
        text, entries = keys >> 32, keys & 0xFFFFFFFF
        first, links = known.cuts[entries], known.cuts[entries + 1] - known.cuts[entries]
        return counts, groups, np.repeat(text, links), gathered(known.pairs, first, links), gathered(known.times, first, links) * np.repeat(repeats, links)


@cache
def aligner(a_file: bytes, b_file: bytes) -> Aligner:
    """One aligner per pair of tokenizers and Python process, so its cache outlives a task."""
    return Aligner(a_file, b_file)


def bitmaps(keys: np.ndarray, times: np.ndarray) -> Iterator[dict[str, pa.Array]]:
    """Compressed bitmaps of a block from its links, ``pair << 16 | document`` and how often; all planes of all pairs."""
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    if not len(first):
        return
    keys, more = keys[first], np.add.reduceat(times, first) - 1  # merged: one bit for each pair and document
    for plane in range(int(more.max()).bit_length() + 1):
        held = keys if not plane else keys[more >> (plane - 1) & 1 == 1]
        pairs, places = held >> 16, held.astype("<u2")
        cuts = np.append(np.flatnonzero(np.diff(pairs, prepend=-1)), len(pairs))
        docs = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((2 * cuts).astype(np.int32)), pa.py_buffer(places)])
        dense = np.diff(cuts) >= DENSE_DOCUMENTS
        if dense.any():
            bits = []
            for i in np.flatnonzero(dense).tolist():
                row = np.zeros(BLOCK_DOCUMENTS, dtype=np.uint8)
                row[places[cuts[i] : cuts[i + 1]]] = 1
                bits.append(np.packbits(row, bitorder="little").tobytes())
            docs = pc.replace_with_mask(docs, pa.array(dense), pa.array(bits, pa.binary()))
        yield {"pair": pa.array(pairs[cuts[:-1]]), "plane": pa.array(np.full(len(cuts) - 1, plane, dtype=np.int32)), "docs": docs}


def aligned(documents: DataFrame, a_file: bytes, b_file: bytes, groups: Column | None = None, id_column: str = "doc_id") -> DataFrame:
    """Align every text, and index the links: rows of documents and rows of bitmaps in one stored table.

    A row of a document has ``pair`` null.  ``groups`` may replace the written groups, for
    example by a digest, before they are stored.
    """
    kind = documents.schema[id_column].dataType
    ddl = f"{LINKS_DDL}, {DOCUMENT_DDL.format(id=kind.simpleString())}"
    empty = documents.sparkSession.createDataFrame([], ddl)

    def index(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, task = aligner(a_file, b_file), TaskContext.get().partitionId()
        schema: pa.Schema | None = None
        block, place, keys, times = task << 32, 0, [], []

        def rows(length: int, **columns: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(length, f.type)).cast(f.type) for f in schema], schema=schema)

        def ended() -> Iterator[pa.RecordBatch]:
            if keys:
                for columns in bitmaps(np.concatenate(keys), np.concatenate(times)):
                    for start in range(0, len(columns["pair"]), 1 << 16):
                        part = {k: v.slice(start, 1 << 16) for k, v in columns.items()}
                        size = len(part["pair"])
                        yield rows(size, block=pa.array(np.full(size, block)), **part)

        for batch in arrow:
            if schema is None:
                plain = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
                names = [part.split(" ") for part in f"{LINKS_DDL}, {DOCUMENT_DDL}".split(", ")]
                schema = pa.schema([(name, plain.get(kind, batch.schema.field(0).type)) for name, kind in names])
            before_row = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
            cuts = np.flatnonzero(np.diff(before_row // BATCH_CHARS, prepend=-1, append=-1))
            for first, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                size = stop - first
                if place + size > BLOCK_DOCUMENTS or sum(map(len, keys)) > BLOCK_LINKS:
                    yield from ended()
                    block, place, keys, times = block + 1, 0, [], []
                counts, written, text, pair, often = own.align(batch.column(1).slice(first, size).to_pylist())
                keys.append(pair << 16 | text + place)
                times.append(often)
                yield rows(
                    size, block=pa.array(np.full(size, block)), place=pa.array(np.arange(place, place + size)), id=batch.column(0).slice(first, size),
                    n_a=pa.array(counts[:, 0]), n_b=pa.array(counts[:, 1]), n_groups=pa.array(counts[:, 2]), n_links=pa.array(counts[:, 3]), groups=pa.array(written, pa.string()),
                )
                place += size
        yield from ended()

    found = documents.select(F.col(id_column).alias("id"), "text").mapInArrow(index, empty.schema)
    return stored(found if groups is None else found.withColumn("groups", groups), "token-links")


def pair_counts(links: DataFrame) -> DataFrame:
    """Documents and links of every linked pair: ``pair``, ``n_docs``, ``n_links``."""
    size = F.octet_length("docs")
    bits = F.when(size < BITMAP_BYTES, (size / 2).cast("long")).otherwise(F.bitmap_count("docs"))
    return links.where("pair IS NOT NULL").groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, bits)).alias("n_docs"), F.sum(bits * plane_weight()).alias("n_links")
    )


def plane_weight() -> Column:
    """Links that a bit of a plane stands for: one for the first plane, then one, two, four and so on."""
    return F.when(F.col("plane") == 0, F.lit(1).cast("long")).otherwise(F.expr("shiftleft(1L, plane - 1)"))


def block_scores(key: tuple[pa.Scalar], postings: pa.Table) -> pa.Table:
    """Sum what each bitmap of a block brings to its documents."""
    totals = np.zeros((2, BLOCK_DOCUMENTS), dtype=np.int64)
    dense = pc.equal(pc.binary_length(postings["docs"]), BITMAP_BYTES)

    def worth(rows: pa.Table) -> list[np.ndarray]:
        return [rows["weight"].to_numpy() * rows[name].to_numpy() for name in ("n_docs", "best")]

    sparse = postings.filter(pc.invert(dense))
    places = np.frombuffer(b"".join(sparse["docs"].to_pylist()), dtype="<u2")
    sizes = pc.binary_length(sparse["docs"]).to_numpy() // 2
    for total, each in zip(totals, worth(sparse), strict=True):
        total += np.bincount(places, np.repeat(each, sizes), BLOCK_DOCUMENTS).astype(np.int64)
    full = postings.filter(dense)
    for docs, *each in zip(full["docs"].to_pylist(), *worth(full), strict=True):
        totals += np.unpackbits(np.frombuffer(docs, dtype=np.uint8), bitorder="little") * np.array(each)[:, None]
    found = np.flatnonzero(totals[0])
    return pa.table({"block": np.full(len(found), key[0].as_py()), "place": found.astype(np.int32), "count_sum": totals[0][found], "n_best": totals[1][found]})


def align_tokenizers(documents: DataFrame, a_file: bytes, b_file: bytes, groups: Column | None = None, id_column: str = "doc_id") -> DataFrame:
    """Align the tokens of two tokenizers over a corpus.

    ``a_file`` is a byte-level BPE in the JSON of the tokenizers library, ``b_file`` a piece model
    that puts a space before a text.  A text null or empty, or one whose bytes either tokenizer
    does not give back, has no tokens: its numbers are 0 and its groups empty.

    Returns a row for each document: ``id``; ``n_a``, ``n_b`` tokens; ``n_groups``; ``n_links``; ``n_best``,
    its links whose pair is linked in as many documents as any pair of that A id; ``count_sum``, over its
    links, of the documents that link the pair; and ``groups``, written as ``a1,a2|b1;a3|b2,b3``.
    """
    both = aligned(documents, a_file, b_file, groups, id_column)
    size = aligner(a_file, b_file).size
    counts = pair_counts(both).withColumn("most", F.max("n_docs").over(Window.partitionBy(F.expr(f"pair div {size}"))))
    counts = counts.select("pair", "n_docs", (F.col("n_docs") == F.col("most")).cast("long").alias("best"))
    postings = both.where("pair IS NOT NULL").select("block", "pair", plane_weight().alias("weight"), "docs").join(counts, "pair").drop("pair")
    scores = postings.groupBy("block").applyInArrow(block_scores, "block long, place int, count_sum long, n_best long")
    texts = both.where("pair IS NULL").select("block", "place", "id", "n_a", "n_b", "n_groups", "n_links", "groups")
    zero = F.lit(0).cast("long")
    return texts.join(scores, ["block", "place"], "left").select(
        "id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups"
    )
