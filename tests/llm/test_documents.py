"""Document operations against brute force on small made-up texts, odd rows included."""

import random
import tempfile
from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import common, lines, mixing, pitman_yor, quality, simhash

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, component string, score string"
WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("n", "rt", "s", "ll")]


def made_up_texts(n: int, seed: int = 0) -> list[str]:
    pick = random.Random(seed)
    return [" ".join(pick.choices(WORDS, k=pick.randint(30, 80))) + "." for _ in range(n)]


def frame(spark, texts, sources=None, ids=None):
    """Documents with extra columns whose names clash with those of results."""
    sources, ids = sources or ["a"] * len(texts), ids or list(range(len(texts)))
    rows = [(i, t, "en", s, 0, "x", "y") for i, t, s in zip(ids, texts, sources, strict=True)]
    return spark.createDataFrame(rows, DOCUMENTS)


def components(pairs, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_and_groups_lose_no_pair(spark):
    links = [(i, i + 1) for i in range(0, 40) if i % 10 != 9] + [(5, 25), (50, 50)]
    found = {r.node: r.component for r in common.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components(links[:-1], range(41))  # the last links a node with itself
    assert found == {n: c for n, c in want.items() if Counter(want.values())[c] > 1}
    rows = spark.createDataFrame([(i, i // 3 if i < 30 else 99) for i in range(130)], "id long, key long")
    groups = common.comparison_groups(rows, ["key"], F.col("id"), 16, 130).groupBy("bundle", "part_a", "part_b").agg(F.collect_list("id").alias("ids"))
    met = {(a, b) for r in groups.collect() for a in r.ids for b in r.ids}
    assert all((a, b) in met for a in range(30, 130) for b in range(30, 130))
    assert max(len(r.ids) for r in groups.collect()) < 60


def test_simhash_components_equal_brute_force(spark):
    texts = made_up_texts(60)
    near = [t + " " + w for t in texts[:20] for w in ("ban", "dert")]
    texts += near + texts[:5] + [None, "", "  \n", "one two", "ONE two", "x " * 30000]
    got = {r.id: r for r in simhash.simhash_components(frame(spark, texts)).collect()}
    prints = {i: simhash.fingerprint(t, 3) for i, t in enumerate(texts)}
    pairs = [(a, b) for a in prints for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: r.component for i, r in got.items()} == components(pairs, prints)
    assert all(r.fingerprint % 2**64 == prints[i] for i, r in got.items())
    kept = simhash.drop_near_duplicates(frame(spark, [*texts, texts[0]], ids=[*range(len(texts)), 0]))
    assert kept.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
    clashing = frame(spark, texts[:3] * 2).withColumnsRenamed({"component": "surplus_id", "score": "twice_id"})
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(clashing).collect()) == [0, 1, 2]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, r in got.items() if r.component == i)


def test_boilerplate_goes_from_its_own_site_only(spark):
    texts = [f"Menu | Home\n{t}\n\n{t[:9]}" for t in made_up_texts(40)]
    copies = ["a page that was copied\nagain and again"] * 15
    documents = frame(spark, [*texts, *copies, "Menu | Home\nother", None, ""], ["a"] * 55 + ["b", None, None])
    got = {r.doc_id: r.text for r in lines.drop_boilerplate(documents).collect()}
    assert all(got[i] == t.removeprefix("Menu | Home\n") for i, t in enumerate(texts))
    assert got[40] == copies[0] and got[55] == "Menu | Home\nother" and got[56] is None and got[57] == ""


def test_near_copies_keep_their_lines(spark):
    """A third of a site are near copies of one page: their text stays, the site's menu goes everywhere."""
    pages = ["Menu | Home\n" + "\n".join(made_up_texts(6, seed)) for seed in range(30)]
    base = made_up_texts(12, 99)
    copies = ["\n".join(["Menu | Home", *[line + (" changed" if i == n % 12 else "") for i, line in enumerate(base)], f"copy {n}"]) for n in range(15)]
    documents = frame(spark, pages + copies).withColumnRenamed("component", "line_keys").withColumnRenamed("score", "host")
    got = {r.doc_id: r.text for r in lines.drop_boilerplate(documents).collect()}
    assert all(got[i] == text.removeprefix("Menu | Home\n") for i, text in enumerate(pages + copies))


def test_targets_are_those_of_repeated_clamping(spark):
    sizes, weights = {"a": 1000, "b": 10, "c": 200, "d": 0, None: 40}, {"a": 1.0, "b": 5.0, "c": 2.0, "d": 5.0, None: 9.0}
    rows = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size long, weight double")
    free, target, left = set(sizes), {}, float(sum(sizes.values()))
    while True:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        target |= {s: 3.0 * sizes[s] for s in over}
        left, free = left - sum(3 * sizes[s] for s in over), free - over
        if not over:
            break
    got = {r.source: r.target for r in mixing.water_fill(rows, 3.0).collect()}
    assert got == pytest.approx(target | share)


def test_mixture_comes_near_its_targets(spark):
    texts = [*made_up_texts(300), None, ""]
    documents = frame(spark, texts, [("a", "b", "c", None)[min(i % 7, 3)] for i in range(302)])
    plan = mixing.mixing_plan(documents, mixing.cycled_weights(documents, (5, 2, 1)))
    rows = mixing.with_repetitions(documents.withColumn("size", mixing.word_count(F.col("text"))), plan).collect()
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.size * r.repetitions for r in own) == pytest.approx(own[0].target, abs=80)
        assert max(r.repetitions for r in own) <= 3 and own[0].source_size == sum(r.size for r in own)
    mixed = mixing.mix_documents(documents, mixing.cycled_weights(documents, (5, 2, 1)))
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.repetitions for r in rows if r.repetitions})


def test_quality_on_held_out_texts(spark):
    good = made_up_texts(300)
    bad = [" ".join(w.upper() + "!!" for w in t.split()) for t in made_up_texts(60, 1)]
    documents = frame(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 360, 2)] + [(1, None), (2, 1)], "doc_id long, quality int")
    got = {r.id: r for r in quality.quality_scores(documents, labels, F.lit(True)).collect()}
    assert len(got) == 362 and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].good == (i < 300) for i in range(1, 360, 2)) >= 176


def test_language_model_base_is_exact_and_beaten_on_held_out_texts(spark):
    texts = [*made_up_texts(200), None, "Unseen unseen zzz"]
    got = {r.id: r for r in pitman_yor.text_scores(frame(spark, texts), F.col("id") % 10 != 0).collect()}
    tokens = {i: [*(t or "").lower().split(), ""] for i, t in enumerate(texts)}
    counts = Counter(w for i, t in tokens.items() if i % 10 for w in t)
    total, types = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        assert got[i].base_score == pytest.approx(sum(log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in words))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert got[i].score < 0
    held = [r for i, r in got.items() if i % 10 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) - 0.01 * sum(r.n_tokens for r in held)


def test_language_model_scores_depend_on_word_order(spark):
    rhyme = "ban bert fon dall gus kis"
    shuffled = "kis fon ban gus bert dall"
    got = {r.id: r for r in pitman_yor.text_scores(frame(spark, [rhyme, shuffled, *[rhyme] * 30, *made_up_texts(30)]), F.col("id") > 1).collect()}
    assert got[0].base_score == pytest.approx(got[1].base_score)
    assert got[0].score > got[1].score + 2


def test_language_model_averages_the_sampled_sweeps(spark, monkeypatch):
    texts = frame(spark, [*["ban bert ban bert fon", "bert ban fon"] * 3, *made_up_texts(20)]).coalesce(1)

    def scores(burn_in, samples):
        monkeypatch.setattr(pitman_yor, "PAIR_BURN_IN", burn_in)
        monkeypatch.setattr(pitman_yor, "PAIR_SAMPLES", samples)
        return np.array([r.score for r in pitman_yor.text_scores(texts, F.lit(True)).orderBy("id").collect()])

    first, second, both = scores(1, 1), scores(2, 1), scores(1, 2)
    apart = np.abs(first - second) > 0.1
    assert apart.any()
    assert (np.minimum(first, second)[apart] < both[apart]).all() and (both[apart] < np.maximum(first, second)[apart]).all()


def test_language_model_probabilities_of_all_texts_add_up_to_one(spark):
    every = [" ".join(words) for n in range(7) for words in product("abc", repeat=n)]
    learnt = ["a b", "a b c", "c", "b", "a b a", ""] * 20
    got = pitman_yor.text_scores(frame(spark, [*every, *learnt]), F.col("id") >= len(every)).where(F.col("id") < len(every)).collect()
    assert len(got) == len(every)
    assert 0.95 < sum(10**r.score for r in got) <= 1.0


def test_table_draws_agree_where_the_limit_takes_over():
    seating, random = pitman_yor.Seating(0.6), np.random.default_rng(1)
    for chance in (0.001, 0.05, 0.5):
        means = []
        for customers in (255, 256):
            tables = np.ones(4000, dtype=np.int64)
            for _ in range(12):
                tables = seating.draw(np.full(4000, customers), tables, 499 + tables, np.full(4000, chance), random)
            means.append(tables.mean())
        assert means[0] == pytest.approx(means[1], rel=0.06)


def test_spelling_probabilities_add_up_to_one():
    words = ["ab", "abb", "ba", "b"]
    grams = Counter(p[i : i + 5] for w in words for p in ["\n\n\n\n" + w + "\n"] for i in range(len(p) - 4))
    found = pitman_yor.spelling_samples(dict(grams), 1)
    letters, passes = (dict(found[found.passes == p][["name", "value"]].itertuples(index=False)) for p in (False, True))
    log_probability = pitman_yor.speller(letters, passes)
    level, total = [""], 0.0
    for _ in range(9):
        total += sum(10 ** log_probability(w) for w in level)
        level = [w + c for w in level for c in "ab"]
    assert 0.6 < total <= 1.0


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert simhash.drop_near_duplicates(none).count() == 0
    assert lines.drop_boilerplate(none).count() == 0
    assert mixing.mix_documents(none, mixing.cycled_weights(none, (5, 2, 1))).count() == 0
    assert quality.quality_scores(none, labels, F.lit(True)).count() == 0
    assert pitman_yor.text_scores(none, F.lit(True)).count() == 0


def test_pipeline_stages_keep_columns_and_texts(spark):
    import corpus_pipeline

    folder = tempfile.mkdtemp(prefix="corpus-")
    documents = frame(spark, [*made_up_texts(120), None, ""], [("a", "b")[i % 2] for i in range(122)])
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = common.stored(stage(spark, docs, folder), f"test-{name}")
        assert docs.columns == documents.columns
    out = corpus_pipeline.run(spark, folder)
    assert out.where(~F.col("decoded")).count() == 0 and out.count() == docs.count() > 60
