"""Token files and tokenizer alignment against the tokenizer libraries themselves, text by text."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import alignment, grammar
from tallyhouse.llm.queries import tokenizer_file

ROWS = "doc_id long, text string, id string, pair string, tokens string"


def texts():
    """Made-up texts with odd white space, special tokens, rare scripts and long runs."""
    pick = random.Random(3)
    words = ["The", "colour", "won't", "naïve", "x" * 90, "12.5", "...", "tea,", "größer", "日本", "🙂", "<|endoftext|>", "\x1c", "á"]
    made = ["".join(pick.choice(words) + pick.choice((" ", " ", "  ", "\n", " ", " \t ")) for _ in range(n)) for n in (1, 3, 20, 300)]
    return [*made, None, "", " ", "\n\n", "one▁two", "<0x41><unk>", "same text again", "same text again", "é" * 5000, " " * 999]


def frame(spark, rows):
    """Documents with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], ROWS)


def test_token_files_give_back_every_document_and_any_range(spark, tmp_path):
    rows = list(enumerate(texts() * 30))
    random.Random(1).shuffle(rows)
    file = tokenizer_file("word_bpe_49k.json")
    grammar.write_tokens(frame(spark, rows).repartition(5), str(tmp_path / "files"), file, 1)
    own = Tokenizer.from_buffer(file)
    want = {i: [*own.encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows}
    flat = [x for i in sorted(want) for x in want[i]]
    found = grammar.read_tokens(spark, str(tmp_path / "files")).collect()
    assert {r.id: np.frombuffer(r.tokens, "<u4").tolist() for r in found} == want
    assert all(flat[r.start : r.start + r.n_tokens] == want[r.id] for r in found)
    for first, stop in ((0, 1), (777, 9_000), (len(flat) - 5, len(flat) + 5), (50, 50)):
        pieces = grammar.read_token_range(spark, str(tmp_path / "files"), first, stop).orderBy("start").collect()
        assert [x for r in pieces for x in r.tokens] == flat[first:stop]


def test_words_are_encoded_as_the_tokenizer_does_and_a_bounded_number_at_once(monkeypatch):
    file = tokenizer_file("word_bpe_49k.json")
    own, encoder, sizes = Tokenizer.from_buffer(file), grammar.WordEncoder(file), []

    class Watched:
        model = encoder.tokenizer.model

        def encode_batch_fast(self, words, **options):
            sizes.append(len(words))
            return own.encode_batch_fast(words, **options)

    monkeypatch.setattr(encoder, "tokenizer", Watched())
    # Made-up words: plain ones, suffixes, Latin-1 letters and signs, marks to compose, special tokens.
    odd = ["Don't", "'re'S''t", "ÀÉß÷×ÿµªº", "h\u0331H\u0331", "a<|ENDOFTEXT|>b", "<|endoftext|>", "x\u00a0y", "3.14,--", "\x01\x7f", "Ａ１", "ΑΣ", "İI"]
    text = " ".join(odd + [f"Ω{i}é" for i in range(20_000)] + [f"É{i}'ll," for i in range(500)])
    ids, counts = encoder.encode(pa.array([text, None, "'S"]))
    want = [own.encode(t, add_special_tokens=False).ids for t in (text, "", "'S")]
    assert ids.tolist() == sum(want, []) and counts.tolist() == [len(x) for x in want]
    assert max(sizes) <= 10_000


def test_an_empty_table_gives_token_files_without_documents(spark, tmp_path):
    grammar.write_tokens(frame(spark, []), str(tmp_path / "files"), tokenizer_file("word_bpe_49k.json"), 1)
    assert grammar.read_tokens(spark, str(tmp_path / "files")).count() == 0


@pytest.mark.parametrize("kinds", [2, 60, 40_000])
def test_grammar_is_lossless_and_smaller_on_repeated_pairs(kinds):
    pick = np.random.default_rng(kinds)
    ids = np.minimum(pick.zipf(1.3, 50_000), kinds) - 1
    counts = np.bincount(pick.integers(0, 400, len(ids)), minlength=405)  # the last documents are empty
    rules, symbols, left = grammar.compressed(ids, counts, kinds, least=8)
    lengths = grammar.rule_lengths(rules, kinds)
    wide = kinds + len(rules) > 1 << 16
    shard = grammar.Shard(kinds, rules.astype("<u4").tobytes(), lengths.astype("<u4").tobytes(), symbols.astype("<u4" if wide else "<u2").tobytes())
    assert (shard.tokens() == ids).all() and (shard.tokens(1234, 2345) == ids[1234:2345]).all()
    assert len(symbols) < 0.7 * len(ids) and left.sum() == len(symbols)
    sizes = [int(shard.lengths[part].sum()) for part in np.split(symbols, np.cumsum(left)[:-1])]
    assert sizes == counts.tolist()


def aligned_by_hand(rows, a_file, b_file):
    a_model, b_model = Tokenizer.from_buffer(a_file), SentencePieceProcessor(model_proto=b_file)
    a_model.encode_special_tokens = True
    alphabet, names = alignment.byte_alphabet(), {i: t for t, i in a_model.get_vocab().items()}

    def a_token(i):
        return bytes(alphabet[c] for c in names[i])

    def b_token(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    out, links = {}, {}
    for key, text in rows:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        raw = f" {text}".encode() if text else b""
        if b"".join(map(a_token, a)) != raw or b"".join(map(b_token, b)) != raw:
            a, b = [], []
        a_ends, b_ends = np.cumsum([len(a_token(i)) for i in a]), np.cumsum([len(b_token(i)) for i in b])
        groups, start = [], 0
        for end in sorted(set(a_ends.tolist()) & set(b_ends.tolist())):
            groups.append(tuple([i for i, e in zip(ids, ends, strict=True) if start < e <= end] for ids, ends in ((a, a_ends), (b, b_ends))))
            start = end
        links[key] = [(x, y) for left, right in groups for x in left for y in right]
        out[key] = (len(a), len(b), len(groups), len(links[key]), ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups))
    docs, most = Counter(pair for one in links.values() for pair in set(one)), defaultdict(int)
    for (x, _), n in docs.items():
        most[x] = max(most[x], n)
    return {k: (*out[k][:4], sum(docs[p] == most[p[0]] for p in links[k]), sum(docs[p] for p in links[k]), out[k][4]) for k in out}, docs, links


def test_alignment_equals_counting_by_hand(spark):
    """Enough repeats of one text for bitmaps of both kinds."""
    rows = list(enumerate(texts() + ["The the The tea"] * 5000))
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    want, docs, links = aligned_by_hand(rows, *files)
    found = alignment.align_tokenizers(frame(spark, rows).coalesce(2), *files)
    assert {r.id: tuple(r)[1:] for r in found.collect()} == want
    counts = alignment.pair_counts(alignment.aligned(frame(spark, rows).coalesce(2), *files, groups=F.lit(""))).collect()
    size, times = alignment.aligner(*files).size, Counter(pair for one in links.values() for pair in one)
    assert {divmod(r.pair, size): (r.n_docs, r.n_links) for r in counts} == {p: (docs[p], times[p]) for p in docs}


def test_no_documents_have_no_alignment(spark):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    assert alignment.align_tokenizers(frame(spark, []), *files).count() == 0
