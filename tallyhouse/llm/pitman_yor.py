"""Language-model scores from a hierarchical Pitman-Yor model of word pairs, words and their letters.

Every word has a restaurant for the words that follow it.  Its tables are the
customers of one restaurant of words without a context, whose tables were opened
by draws from the spelling model.  The spelling model is a hierarchy of
restaurants, one per context of up to four letters; the tables of a context are
the customers of the context one letter shorter, its parent.  Seatings are
sampled by Gibbs steps.

Counts, seatings and scores of pairs and words are Spark jobs that grow with the corpus.
The spelling model is kept small at any size: letter contexts below a fixed
share of all customers are seated in their parents instead.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import lgamma, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import stored

ORDER = 4
SPELLING_SHARE = 200_000  # a context's letter needs one in so many customers: at most so many per context length
COMMON_SHARE = 500_000  # a common word or pair is one in so many tokens: at most so many of each
DISCOUNT, STRENGTH = 0.6, 1.0
EDGE = "\n"  # before and after a word; no word holds it
CHAINS, BURN_IN, SAMPLES = 3, 12, 6
PAIR_BURN_IN, PAIR_SAMPLES = 1, 3
PART_TEXTS = 500  # texts split into words at a time


class Seating:
    """Chance that a customer sits alone, given a dish's customers and tables.

    Exact up to 255 customers through generalised Stirling numbers; beyond, the
    limit for many customers, where a share of ``discount`` of the tables has one.
    """

    def __init__(self, discount: float, strength: float = STRENGTH) -> None:
        self.discount, self.strength = discount, strength
        size = 256
        log_ways = np.full((size, size + 1), -np.inf)
        log_ways[1, 1] = 0.0
        tables = np.arange(size + 1)
        for n in range(2, size):
            with np.errstate(divide="ignore"):
                stay = np.log(np.maximum(n - 1 - discount * tables, 0))
            log_ways[n] = np.logaddexp(np.concatenate([[-np.inf], log_ways[n - 1, :-1]]), stay + log_ways[n - 1])
        self.log_ways = log_ways
        self.alone = np.ones((size, size + 1))
        with np.errstate(invalid="ignore"):
            self.alone[2:, 1:] = np.nan_to_num(np.exp(log_ways[1:-1, :-1] - log_ways[2:, 1:]), nan=1.0)

    def __call__(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        exact = self.alone[np.minimum(customers, 255), np.minimum(tables, 255)]
        return np.where(customers < 256, exact, self.discount * (tables - 1) / np.maximum(customers - 1, 1))

    def draw(self, customers: np.ndarray, tables: np.ndarray, opened: np.ndarray, chance: np.ndarray, random: np.random.Generator) -> np.ndarray:
        """New numbers of tables, each drawn as a whole given all customers of its dish.

        ``opened`` counts all tables of the dish's restaurant, ``chance`` is the
        dish's probability in the parent.  Exact up to 255 customers; beyond, the
        limit for many customers.
        """
        drawn, chance = np.minimum(customers, 1), np.maximum(chance, 1e-300)
        for n in np.unique(customers[(customers > 1) & (customers < 256)]):
            at = np.flatnonzero(customers == n)
            opening = (self.strength + self.discount * ((opened - tables)[at, None] + np.arange(n))) * chance[at, None]
            weight = self.log_ways[n, 1 : n + 1] + np.cumsum(np.log(opening), axis=1)
            share = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
            drawn[at] = 1 + (share < share[:, -1:] * random.random((len(at), 1))).sum(axis=1)
        many = np.flatnonzero(customers > 255)
        if len(many):
            n, weight = customers[many], (self.strength + self.discount * opened[many]) * chance[many]
            # Tables of independent sizes, tilted by (1 - y) per customer so that n customers are expected.
            low, high = np.full(len(many), -700.0), np.zeros(len(many))
            for _ in range(60):
                log_y = (low + high) / 2
                more = np.log(weight) + np.log(-np.expm1(log_y)) + (self.discount - 1) * log_y > np.log(n)
                low, high = np.where(more, log_y, low), np.where(more, high, log_y)
            y = np.exp(high)
            mean = weight / self.discount * -np.expm1(self.discount * high)
            spread = np.sqrt(np.maximum(mean - n * y / (1 - self.discount * (1 - y)), 0))
            few = 1 + random.poisson(np.minimum(mean, 50))
            drawn[many] = np.clip(np.where(mean < 50, few, np.rint(random.normal(mean, spread))), 1, n)
        return drawn


class Spelling:
    """Seatings of all letter contexts.  A gram is a context and the letter after it."""

    def __init__(self, grams: dict[str, int], seed: int) -> None:
        self.random, self.alone = np.random.default_rng(seed), Seating(DISCOUNT)
        self.names: list[list[str]] = []
        own = {length: {} for length in range(1, ORDER + 2)}
        for gram, count in grams.items():
            own[len(gram)][gram] = count
        for length in range(ORDER + 1, 1, -1):
            for gram in own[length]:
                own[length - 1].setdefault(gram[1:], 0)
        self.base = 1 / (len(own[1]) + 1)
        self.parents, self.contexts, self.context_names = [], [], []
        for length in range(1, ORDER + 2):
            names = sorted(own[length])
            shorter = {gram: i for i, gram in enumerate(self.names[-1])} if length > 1 else {}
            self.parents.append(np.array([shorter[g[1:]] for g in names] if length > 1 else [0] * len(names), dtype=np.int64))
            contexts, codes = np.unique(np.array([g[:-1] for g in names], dtype=object), return_inverse=True)
            self.context_names.append(contexts.tolist())
            self.contexts.append(codes)
            self.names.append(names)
        self.customers = [np.array([own[n + 1][g] for g in names], dtype=np.int64) for n, names in enumerate(self.names)]
        self.tables: list[np.ndarray] = [np.empty(0)] * (ORDER + 1)
        for level in range(ORDER, -1, -1):
            customers = self.customers[level]
            self.tables[level] = np.clip(np.round(customers**DISCOUNT), 1, customers).astype(np.int64)
            if level:
                np.add.at(self.customers[level - 1], self.parents[level], self.tables[level])

    def totals(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        contexts, width = self.contexts[level], len(self.context_names[level])
        return np.bincount(contexts, self.customers[level], width), np.bincount(contexts, self.tables[level], width)

    def predictive(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Probability of each gram's letter after its context, and what each context passes to its parent."""
        letters, passed = [], []
        for level in range(ORDER + 1):
            customers, tables = self.totals(level)
            passed.append((STRENGTH + DISCOUNT * tables) / (STRENGTH + customers))
            above = letters[-1][self.parents[level]] if level else self.base
            seated = (self.customers[level] - DISCOUNT * self.tables[level]) / (STRENGTH + customers[self.contexts[level]])
            letters.append(seated + passed[-1][self.contexts[level]] * above)
        return letters, passed

    def move(self, level: int, change: np.ndarray, above: list[np.ndarray]) -> None:
        """Seat (or remove, below zero) so many customers per gram; tables opened or closed move the parents' customers."""
        moved = np.zeros(len(self.names[level - 1]) if level else 1, dtype=np.int64)
        while len(at := np.flatnonzero(change)):
            customers, tables, add = self.customers[level][at], self.tables[level][at], change[at] > 0
            weight = (STRENGTH + DISCOUNT * self.totals(level)[1][self.contexts[level][at]]) * (above[level - 1][self.parents[level][at]] if level else self.base)
            chance = np.where(add, weight / (weight + np.maximum(customers - DISCOUNT * tables, 0)), self.alone(customers, tables))
            step = np.where(self.random.random(len(at)) < chance, np.where(add, 1, -1), 0)
            self.customers[level][at] += np.where(add, 1, -1)
            self.tables[level][at] += step
            np.add.at(moved, self.parents[level][at], step)
            change[at] -= np.where(add, 1, -1)
        if level:
            self.move(level - 1, moved, above)

    def sweep(self) -> None:
        """Take one customer per gram out and seat it again, from the longest contexts up."""
        for level in range(ORDER, -1, -1):
            above = self.predictive()[0]
            for change in (-1, 1):
                present = self.customers[level] > (0 if change > 0 else 1)
                if change < 0:
                    chosen = present
                self.move(level, change * chosen.astype(np.int64), above)


def spelling_samples(grams: dict[str, int], seed: int) -> pd.DataFrame:
    """Predictive probabilities averaged over one chain: ``name``, ``passes`` (a context's share for its parent) and ``value``."""
    model = Spelling(grams, seed)
    total = None
    for sweep in range(BURN_IN + SAMPLES):
        model.sweep()
        if sweep >= BURN_IN:
            flat = np.concatenate([*(x for part in model.predictive() for x in part)])
            total = flat if total is None else total + flat
    names = [g for level in model.names for g in level]
    contexts = [c for level in model.context_names for c in level]
    return pd.DataFrame({"name": names + contexts, "passes": [False] * len(names) + [True] * len(contexts), "value": total / SAMPLES})


def speller(letters: dict[str, float], passes: dict[str, float]):
    """Function from a word to the log10 probability of its spelling."""
    base = 1 / (sum(len(g) == 1 for g in letters) + 1)

    class Known(dict):
        def __missing__(self, gram: str) -> float:
            share, rest = 1.0, gram
            while rest not in letters and len(rest) > 1:
                share *= passes.get(rest[:-1], 1.0)
                rest = rest[1:]
            value = letters[rest] if rest in letters else passes.get("", 1.0) * base
            if len(self) < 1 << 20:
                self[gram] = np.log10(share * value)
                return self[gram]
            return np.log10(share * value)

    known = Known()

    def log_probability(word: str) -> float:
        padded = EDGE * ORDER + word + EDGE
        return sum(known[padded[i : i + ORDER + 1]] for i in range(len(word) + 1))

    return log_probability


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of every word: ``word`` (bytes, empty for the end of a text), ``trained``, ``total``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            learnt, held = Counter(), Counter()
            for text, learn in zip(batch["text"], batch["learn"], strict=True):
                counter = learnt if learn else held
                counter.update((text or "").encode().lower().split())
                counter[b""] += 1
            for counter, learn in ((learnt, True), (held, False)):
                counts = np.fromiter(counter.values(), dtype=np.int64, count=len(counter))
                yield pd.DataFrame({"word": list(counter), "trained": counts * learn, "total": counts})

    partial = texts.mapInPandas(count, "word binary, trained long, total long")
    return stored(partial.groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("total").alias("total")), "words")


def learn_spelling(words: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Spelling probabilities from every distinct trained word: of letters after contexts, and passed to parents."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = Counter()
            for word in batch["word"]:
                padded = EDGE * ORDER + word.decode() + EDGE
                grams.update(padded[i : i + ORDER + 1] for i in range(len(padded) - ORDER))
            yield pd.DataFrame({"gram": list(grams), "n": list(grams.values())})

    grams = words.where("trained > 0").select("word").mapInPandas(cut, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    grams = stored(grams, "grams")
    least = (grams.agg(F.sum("n")).first()[0] or 0) / SPELLING_SHARE
    kept = None
    for length in range(ORDER + 1, 0, -1):
        common = grams if length == 1 else grams.where(F.col("n") >= least)
        kept = common if kept is None else kept.union(common)
        shorter = F.expr("substring(gram, 2)").alias("gram")
        grams = grams.where(F.col("n") < least).select(shorter, "n").groupBy("gram").agg(F.sum("n").alias("n"))
    found = dict(kept.toPandas().itertuples(index=False))
    if not found:
        return {}, {}

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for seed in batch["id"]:
                yield spelling_samples(found, int(seed))

    chains = words.sparkSession.range(0, CHAINS, 1, CHAINS).mapInPandas(chain, "name string, passes boolean, value double")
    averaged = chains.groupBy("name", "passes").agg(F.avg("value").alias("value")).toPandas()
    split = lambda passes: dict(averaged.loc[averaged["passes"] == passes, ["name", "value"]].itertuples(index=False))
    return split(False), split(True)


def word_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of some texts, each text closed by its end, and the number of words of each text."""
    words, lengths = [], []
    for text in texts:
        own = (text or "").encode().lower().split()
        words += own
        words.append(b"")
        lengths.append(len(own) + 1)
    return pd.util.hash_array(np.array(words, dtype=object)).view(np.int64), np.array(lengths)


def pair_codes(codes: np.ndarray) -> np.ndarray:
    """Hash of each word with the one before it; before a text's first word stands an end."""
    before = np.roll(codes, 1).view(np.uint64)
    return (before << np.uint64(17) | before >> np.uint64(47)).view(np.int64) ^ codes


PAIR_CODE = "(shiftleft(before, 17) | shiftrightunsigned(before, 47)) ^ after"


def count_pairs(texts: DataFrame) -> DataFrame:
    """Trained occurrences of every two words in a row: ``before``, ``after`` (hashes), ``n``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["text"].tolist()
            if not own:
                continue
            codes = np.concatenate([word_codes(own[i : i + PART_TEXTS])[0] for i in range(0, len(own), PART_TEXTS)])
            _, first, n = np.unique(pair_codes(codes), return_index=True, return_counts=True)
            yield pd.DataFrame({"before": codes[first - 1], "after": codes[first], "n": n})

    partial = texts.where("learn").select("text").mapInPandas(count, "before long, after long, n long")
    return stored(partial.groupBy("before", "after").agg(F.sum("n").alias("n")), "word-pairs")


def _discount(once: int | None, twice: int | None) -> float:
    return min(0.9, max(0.1, (once or 0) / max(1, (once or 0) + 2 * (twice or 0))))


def _log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function above zero, by Stirling's series from ``x`` + 3 on."""
    y = x + 3
    return (y - 0.5) * F.log(y) - y + log(2 * np.pi) / 2 + 1 / (12 * y) - F.log(x * (x + 1) * (x + 2))


def likeliest_strength(restaurants: DataFrame, discount: float) -> float:
    """The power of two under which ``customers`` most likely open so many ``tables``, over all restaurants.

    Where a context says little about the next word, most customers open a
    table, and a large strength leaves the probability to the parent.
    """
    strengths = [2.0**k for k in range(-3, 21)]
    likelihood = [
        F.sum(_log_gamma(F.col("tables") + s / discount) - _log_gamma(F.col("customers") + s) + (lgamma(s) - lgamma(s / discount))) for s in strengths
    ]
    found = restaurants.where("customers > 1").agg(*likelihood).first()
    return STRENGTH if found[0] is None else strengths[int(np.argmax(found))]


def seat(words: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scores (log10 probabilities) of words and of pairs, by their hashes.

    Each is averaged over the seatings of several sweeps.  The first frame adds ``score`` to ``code``, ``trained`` and ``total``: a word's
    probability without a context, times the share that its own restaurant
    passes to that one.  The second has ``code``, ``n`` and ``score``, what a
    trained pair adds to its two words.  The probabilities of all trained words
    and of "any other word" add up to 1 after every word; words not seen in
    training share that last one.
    """
    letters, passes = learn_spelling(words)

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        log_probability = speller(letters, passes)
        for batch in batches:
            known = batch["trained"].to_numpy() > 0
            spelling = np.fromiter((10.0 ** log_probability(w.decode()) if k else 0.0 for w, k in zip(batch["word"], known, strict=True)), dtype=float, count=len(batch))
            codes = pd.util.hash_array(batch["word"].to_numpy(dtype=object)).view(np.int64)
            yield pd.DataFrame({"code": codes, "trained": batch["trained"], "total": batch["total"], "spelling": spelling, "tables": known.astype(np.int64)})

    def sampler(discount: float, strength: float, columns: list[str]):
        def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seating = Seating(discount, strength)
            for batch in batches:
                values = [batch[c].to_numpy() for c in ("customers", "tables", "opened", "chance")]
                random = np.random.default_rng([len(batch), int(values[0].sum())])
                yield batch.assign(tables=seating.draw(*values, random))[columns]

        return draw

    seated = stored(words.mapInPandas(spell, "code long, trained long, total long, spelling double, tables long"), "spelled-words")
    seated = seated.withColumns({"passing": F.lit(0.0), "likely": F.lit(0.0)})  # sums over the sampled sweeps
    taken = seated.agg(F.sum("spelling")).first()[0] or 0.0
    pair_discount = _discount(*pairs.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
    single = pairs.where("n = 1").withColumn("tables", F.lit(1).cast("long"))  # one customer sits at one table
    repeated = pairs.where("n > 1").withColumn("tables", F.round(F.pow("n", F.lit(pair_discount))).cast("long")).withColumn("own", F.lit(0.0))
    nothing = F.lit(0).cast("long")
    sampled: list[float] = []  # strength of each sampled sweep

    def own_share(tables: Column) -> Column:
        """What a pair's customers keep for themselves of the probability after its first word, under the latest seating."""
        return (F.col("n") - pair_discount * tables) / (strength + F.col("held"))

    for sweep in range(PAIR_BURN_IN + PAIR_SAMPLES):
        if sweep:
            drawn = repeated.join(contexts, "before").join(chances, "after").withColumn("customers", F.col("n"))
            if sampled:
                drawn = drawn.withColumn("own", F.col("own") + own_share(F.col("tables")))
            pair_columns = ["before", "after", "n", "tables", "own"]
            repeated = stored(drawn.mapInPandas(sampler(pair_discount, strength, pair_columns), "before long, after long, n long, tables long, own double"), "seated-pairs")
        ends = F.array(
            F.struct(F.col("before").alias("code"), F.col("tables").alias("opened_after"), nothing.alias("customers")),
            F.struct(F.col("after").alias("code"), nothing.alias("opened_after"), F.col("tables").alias("customers")),
        )
        passed = single.union(repeated.drop("own")).select(F.inline(ends)).groupBy("code").agg(F.sum("opened_after").alias("opened_after"), F.sum("customers").alias("customers"))
        filled = [F.coalesce(c, nothing).alias(c) for c in ("opened_after", "customers")]
        carried = ["code", "trained", "total", "spelling", "tables", "passing", "likely"]
        joined = stored(seated.select(*carried).join(passed, "code", "left").select(*carried, *filled), "word-customers")
        once, twice, customers, opened = joined.agg(F.count_if(F.col("customers") == 1), F.count_if(F.col("customers") == 2), F.sum("customers"), F.sum("tables")).first()
        discount = _discount(once, twice)
        word_columns = [*carried, "opened_after", "customers"]
        drawn = joined.withColumn("opened", F.lit(opened or 0)).withColumn("chance", F.col("spelling"))
        seated = stored(drawn.mapInPandas(sampler(discount, STRENGTH, word_columns), "code long, trained long, total long, spelling double, tables long, passing double, likely double, opened_after long, customers long"), "seated-words")
        new = STRENGTH + discount * (seated.agg(F.sum("tables")).first()[0] or 0)
        known = F.col("customers") - discount * F.col("tables") + new * F.col("spelling")
        chance = F.when(F.col("trained") > 0, known).otherwise(new * max(1e-9, 1 - taken)) / (STRENGTH + (customers or 0))
        strength = likeliest_strength(seated.select(F.col("opened_after").alias("tables"), F.col("trained").alias("customers")), pair_discount)
        contexts = seated.where("trained > 0").select(F.col("code").alias("before"), F.col("opened_after").alias("opened"), F.col("trained").alias("held"))
        chances = seated.where("trained > 0").select(F.col("code").alias("after"), chance.alias("chance"))
        if sweep >= PAIR_BURN_IN:
            sampled.append(strength)
            passes = (strength + pair_discount * F.col("opened_after")) / (strength + F.col("trained"))
            seated = seated.withColumns({"passing": F.col("passing") + passes, "likely": F.col("likely") + chance})
    scored = seated.select("code", "trained", "total", F.log10(F.col("likely") * F.col("passing") / len(sampled) ** 2).alias("score"))
    trained = seated.where("trained > 0")
    contexts = trained.select(F.col("code").alias("before"), F.col("trained").alias("held"), "passing")
    chances = trained.select(F.col("code").alias("after"), "likely")
    alone = sum(((1 - pair_discount) / (s + F.col("held")) for s in sampled), F.lit(0.0))
    own = F.when(F.col("n") == 1, alone).otherwise(F.col("own") + own_share(F.col("tables")))
    gain = F.log10(1 + own * len(sampled) / (F.col("passing") * F.col("likely")))
    pairs_seated = single.withColumn("own", F.lit(0.0)).union(repeated)
    gains = pairs_seated.join(contexts, "before").join(chances, "after").select(F.expr(PAIR_CODE).alias("code"), "n", gain.alias("score"))
    return scored, gains


def text_scores(documents: DataFrame, may_learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text by a model learnt from the rows for which ``may_learn`` (over ``id``) holds.

    Words are runs without ASCII white space with A-Z in lower case, then one end
    per text.  Returns ``id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under add-0.1 smoothed word
    frequencies) and ``score`` (log10 probability under the model, each word given
    the one before it), one row per input row.  Both take all words unseen in
    training as one unknown word.  Null and empty texts hold only their end.
    Words and pairs meet their counts by 64-bit hashes.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    learning = texts.select("text", F.coalesce(may_learn, F.lit(False)).alias("learn"))
    words = count_words(learning)
    tokens, types, every = words.agg(F.sum("trained"), F.count_if(F.col("trained") > 0), F.sum("total")).first()
    tokens, every = tokens or 0, every or 0
    base = F.log10((F.col("trained") + 0.1) / F.lit(tokens + 0.1 * (types + 1)))
    scored, gains = seat(words, count_pairs(learning))
    none = F.lit(0.0)
    of_words = scored.select("code", (F.col("trained") > 0).cast("long").alias("word_known"), base.alias("word_base"), F.col("score").alias("word_score"), (F.col("total") * COMMON_SHARE >= every).alias("common"))
    of_pairs = gains.select("code", F.lit(0).cast("long").alias("word_known"), none.alias("word_base"), F.col("score").alias("word_score"), (F.col("n") * COMMON_SHARE >= tokens).alias("common"))
    values = of_words.union(of_pairs)
    common = values.where("common").toPandas()
    shared = spark.sparkContext.broadcast((common["code"].to_numpy(), common[["word_known", "word_base", "word_score"]].to_numpy(dtype=float)))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, found = pd.Index(shared.value[0]), np.vstack([shared.value[1], np.zeros(3)])  # the last for what is not common
        for batch in batches:
            for first in range(0, len(batch), PART_TEXTS):
                part = batch.iloc[first : first + PART_TEXTS]
                codes, lengths = word_codes(part["text"].tolist())
                rows, starts = np.repeat(part["row"].to_numpy(), lengths), np.cumsum(lengths) - lengths
                sums = np.zeros((len(part), 3))
                for keys in (codes, pair_codes(codes)):
                    at = places.get_indexer(keys)
                    sums += np.add.reduceat(found[at], starts)
                    rare = at < 0
                    yield pd.DataFrame({"row": rows[rare], "id": 0, "code": keys[rare], "n": 0, "known": 0, "base": 0.0, "score": 0.0})
                yield pd.DataFrame({"row": part["row"], "id": part["id"], "code": 0, "n": lengths, "known": sums[:, 0].astype(np.int64), "base": sums[:, 1], "score": sums[:, 2]})

    looked = texts.withColumn("row", F.monotonically_increasing_id()).mapInPandas(
        look_up, "row long, id long, code long, n long, known long, base double, score double"
    )
    # A text's own sums have tokens but no code; hashing its row instead spreads them over all tasks.
    own = F.col("n") > 0
    looked = looked.withColumn("key", F.when(own, F.xxhash64(F.lit("text"), "row")).otherwise(F.col("code"))).drop("code")
    joined = looked.join(values.where("not common"), (F.col("key") == F.col("code")) & ~own, "left")
    add = lambda column: F.sum(F.col(column) + F.coalesce(f"word_{column}", F.lit(0))).alias(column)
    summed = joined.groupBy("row").agg(F.max(F.when(own, F.col("id"))).alias("id"), F.sum("n").alias("n_tokens"), add("known"), add("base"), add("score"))
    return summed.select("id", "n_tokens", F.col("known").cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")
