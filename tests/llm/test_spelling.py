"""Spelling variants against a comparison of every two words."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_brute_force(words: list[str]) -> dict[str, tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= 5 and c >= 3}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: f for w, f in form.items() if n[f] >= 2 * n[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def found(spark, words):
    rows = spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.mark.parametrize("tree_words", [40_000, 20])
def test_variants_equal_brute_force(spark, monkeypatch, tree_words):
    """Made-up words over few letters have many neighbours, anagrams and ties; small trees make a length share several."""
    monkeypatch.setattr(spelling, "TREE_WORDS", tree_words)
    pick = random.Random(5)
    words = ["".join(pick.choices("abceé", k=pick.randint(4, 8))) for _ in range(400)]
    words = [w for w in words for _ in range(pick.choice((1, 3, 3, 7, 20)))]
    words += ["colour"] * 9 + ["color"] * 4 + ["colr"] * 9 + ["colours"] * 18 + ["x" * 4000] * 3 + ["x" * 3999 + "y"] * 6 + ["слово"] * 3 + ["слова"] * 6
    assert found(spark, words) == by_brute_force(words)
    assert found(spark, words)["color"][1] == "colours"


def test_no_words_give_no_rows(spark):
    assert found(spark, []) == {} and found(spark, [None, "", "abc"]) == {}


def test_letter_runs_keep_accents_and_lower_only_plain_letters(spark):
    df = spark.createDataFrame([("Été d'ÉTÉ, x2Y_z",), ("",), (None,)], "text string")
    runs = [r[0] for r in df.select(spelling.letter_runs(F.col("text"))).collect()]
    assert runs == [["Été", "d", "ÉtÉ", "x", "y", "z"], [], None]
