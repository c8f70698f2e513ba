"""Tokens, pseudonyms, licences and vectors against libraries and brute force."""

import base64
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, licences, personal, vectors
from tallyhouse.llm.queries import rank_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEY = b"made up for the tests"


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file().splitlines())}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    parts = ["'", "s", "t", "re", "ve", "ll", "d", "m", " ", "  ", "\n", "\t", "a", "Z", "é", "1", "½", "!", "　", "漢", "😀", "\0", "the", "ing"]
    pick = random.Random(5)
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(2000)] + ["", "a" * 5000, " " * 700, "<|endoftext|>", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("t", bpe.encoded(F.col("text"), rank_file(), with_bytes=True))
    rows = rows.select("id", "t", bpe.decoded(F.col("t"), rank_file()).alias("again"))
    for row in rows.collect():
        text = texts[row.id] or ""
        assert row.t.ids == library.encode_ordinary(text)
        assert bytes(row.t.bytes) == bytes(row.again) == text.encode()
        assert (row.t.ends or [0])[-1] == len(text.encode())


def test_pseudonyms_keep_format_validity_and_links():
    # All values are made up or reserved for documentation.
    text = "a.b@example.com +1 (201) 555-0123 4111 1111 1111 1111, 4111111111111111 192.0.2.7 1980-02-29 29/02/1980 123-45-6789 GB82 WEST 1234 5698 7654 32"
    out, spans = personal.pseudonymise(text, KEY)
    found = [(kind, out[a:b]) for kind, a, b in spans]
    assert [k for k, _ in found] == ["email", "phone", "card", "card", "address", "date", "date", "social_security", "iban"]
    by_kind = dict(found)
    assert found[2][1].replace(" ", "") == found[3][1] and personal.is_card(found[3][1]) and personal.is_iban(by_kind["iban"])
    assert found[5][1].split("-") == found[6][1].split("/")[::-1]
    assert len(out) - len(by_kind["address"]) == len(text) - len("192.0.2.7")
    assert not any(part in out for part in ("4111", "a.b@", "555-0123", "1980"))
    clean = "Version 1.2.3 of 31.02.1999 sold 4111111111111112 at 300.1.1.1"
    assert personal.pseudonymise(clean, KEY) == (clean, [])
    assert sorted(personal.feistel(x, 1000, KEY, "test") for x in range(1000)) == list(range(1000))


def test_pseudonyms_and_licences_on_odd_rows(spark):
    rows = spark.createDataFrame([(None,), ("",), ("Released under the MIT License.",)], "text string")
    got = rows.select(personal.pseudonymised(F.col("text"), KEY).alias("p"), licences.licence_matches(F.col("text")).alias("m")).collect()
    assert [r.p.text for r in got] == [None, "", "Released under the MIT License."]
    assert [[m.licence for m in r.m] for r in got] == [[], [], ["MIT"]]


def test_licence_rules_take_the_fullest_wording():
    sentences = licences.SENTENCES
    wrapped = "# " + (sentences["mit-grant"] + ". " + sentences["mit-notice"] + ".").replace(" the ", "\n# the ")
    text = f"Some prose | with cells |\nThis work is licensed under the GNU General Public\nLicense, version 3.\n{wrapped}\nLicensed under CC BY-NC 4.0. The MIT License is short."
    found = licences.match_rules(licences.sentence_identifiers(text))
    assert [f[0] for f in found] == ["GPL-3.0", "MIT", "CC-BY-NC-4.0"]
    assert text[found[2][1] : found[2][2]] == "Licensed under CC BY-NC 4.0"


def table(spark, rows):
    values = [(i, None if v is None else [float(x) if x is not None else None for x in v], "clash") for i, v in enumerate(rows)]
    return spark.createDataFrame(values, "vec_id long, embedding array<float>, component string")


def test_pseudonyms_next_to_times_and_words():
    # Made-up values; the account number is a published example.
    cases = {
        "date": ("born 1985-03-12T10:00:00Z", "1985-03-12", "T10:00:00Z"),
        "iban": ("AT61 1904 3002 3457 3201 BIC", "AT61 1904 3002 3457 3201", " BIC"),
        "phone": ("call 555 123 4567 now", "555 123 4567", " now"),
    }
    for kind, (text, value, rest) in cases.items():
        made, spans = personal.pseudonymise(text, KEY)
        assert [s[0] for s in spans] == [kind] and value not in made and made.endswith(rest) and len(made) == len(text)
    made, spans = personal.pseudonymise("AT61 1904 3002 3457 3201 EUR", KEY)
    assert len(spans) == 1 and made.endswith(" EUR")


def test_vectors_equal_brute_force(spark):
    random_state = np.random.default_rng(2)
    centres = random_state.standard_normal((60, 16))
    rows = [c + random_state.standard_normal(16) * s for c in centres for s in (0.0, 0.05, 0.2, 0.35)] + [centres[0]] * 3
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    source = table(spark, [*rows, *odd])
    x = np.array(rows, dtype=np.float32).astype(float)
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    got = {r.id: r for r in vectors.near_duplicates(source, group_rows=64).collect()}
    assert len(got) == len(rows) + len(odd)
    assert sum(got[i].n_links == linked[i].sum() - 1 for i in range(len(rows))) >= 0.97 * len(rows)
    assert all(got[i].n_links == 0 and got[i].component == i for i in range(len(rows), len(got)))
    assert got[240].component == 0
    nearest = vectors.nearest_vectors(source, F.col("id") % 10 == 0, neighbours=5).collect()
    hits = 0
    for query in range(0, len(rows), 10):
        distances = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(len(x)), distances)) if i != query][:5]
        own = sorted((r.rank, r.id, r.distance) for r in nearest if r.query_id == query)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5] and all(abs(distances[i] - d) < 1e-9 for _, i, d in own)
        hits += len({r[1] for r in own} & set(want))
    assert hits >= 0.95 * 5 * len(range(0, len(rows), 10))


def test_vectors_of_one_direction_link_at_any_length(spark):
    around = 1 + np.random.default_rng(3).standard_normal((300, 32))  # the mean is far from zero
    got = {r.id: r for r in vectors.near_duplicates(table(spark, [*around, *around / 16]), threshold=0.99, group_rows=64).collect()}
    assert all(got[i].n_links == got[i + 300].n_links == 1 and got[i + 300].component == i for i in range(300))


def test_trees_are_added_until_links_are_found(spark):
    random_state = np.random.default_rng(4)
    topic = random_state.standard_normal(32) * 2  # all vectors are near each other, so that splits often part linked ones
    first = topic + random_state.standard_normal((300, 32))
    second = first + random_state.standard_normal((300, 32)) * 0.35
    x = np.concatenate([first, second]).astype(np.float32).astype(float)
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (units @ units.T >= 0.97).sum(axis=1) - 1
    got = {r.id: r.n_links for r in vectors.near_duplicates(table(spark, list(x)), threshold=0.97, trees=2, group_rows=64).collect()}
    assert sum(links > 0) > 200
    assert sum(got[i] == n for i, n in enumerate(links) if n) >= 0.98 * sum(links > 0)


def test_no_vectors(spark):
    none = table(spark, [None]).limit(0)
    assert vectors.near_duplicates(none).count() == 0
    assert vectors.nearest_vectors(none, F.col("id") % 10 == 0).count() == 0


def test_one_value_has_one_pseudonym_in_every_notation():
    # Made-up values.
    def made(text):
        out, spans = personal.pseudonymise(text, KEY)
        assert len(spans) == 1 and spans[0][1:] == (0, len(out)), text
        return out

    for year, month, day, name in ((1980, 2, 29, "February"), (1985, 3, 12, "March"), (2001, 9, 3, "September")):
        y, m, d = made(f"{year}-{month:02}-{day:02}").split("-")
        assert made(f"{day:02}.{month:02}.{year}") == f"{d}.{m}.{y}"
        new = personal.month_name[int(m)]
        assert made(f"{day} {name} {year}") == f"{int(d)} {new} {y}"
        assert made(f"{name[:3].upper()} {day}, {year}") == f"{new[:3].upper()} {int(d)}, {y}"
        assert made(f"{name} {day}th, {year}").split(" ")[1].rstrip("stndrh,") == str(int(d))
    assert made("02/29/1980").split("/") == [made("1980-02-29").split("-")[i] for i in (1, 2, 0)]
    plain = made("+12015550123")
    assert plain[:2] == "+1" and {"".join(c for c in made(t) if c.isdigit()) for t in ("+1 201 555 0123", "+1 (201) 555-0123")} == {plain[1:]}
    assert made("+442079460123")[:3] == "+44" and made("+442079460123")[3:] == made("+44 20 7946 0123")[3:].replace(" ", "")
    assert personal.pseudonymise("In May 2020 and on 31 June 2020", KEY)[1] == []


def test_licences_in_the_wordings_that_projects_use():
    def found(text):
        return [name for name, _, _ in licences.match_rules(licences.sentence_identifiers(text))]

    known = licences.SENTENCES
    bsd = ". ".join(known[k] for k in ("bsd-conditions", "bsd-source", "bsd-binary"))
    cases = {
        bsd + ". " + known["bsd-names"].replace("<name>", "the University of Somewhere, its schools"): ["BSD-3-Clause"],
        bsd + ". THIS SOFTWARE IS PROVIDED": ["BSD-2-Clause"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: (Apache-2.0 OR GPL-2.0-or-later)\nMIT": ["Apache-2.0", "GPL-2.0-or-later"],
        "SPDX-License-Identifier: unknown\nLicensed under the MIT License": ["MIT"],
        "Licensed under the GPL v3.0": ["GPL-3.0"],
        "This work is licensed under CC BY 3.0.": ["CC-BY-3.0"],
        "Released under a Creative Commons Attribution-ShareAlike 2.5 Generic License": ["CC-BY-SA-2.5"],
        "This project uses the MIT License.": ["MIT"],
        known["mit-grant"].replace(" ", "\n" + " " * 40): ["MIT"],
        "Neither the name of " + "word " * 5000: [],
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published"
        " by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": ["AGPL-3.0-or-later"],
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published"
        " by the Free Software Foundation.": ["GPL-2.0-only"],
        "The MIT people met under the bridge.": [],
    }
    for text, want in cases.items():
        assert found(text) == want, text[:80]
