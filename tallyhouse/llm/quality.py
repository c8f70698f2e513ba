"""Quality classifier learnt from trusted good texts and unlabelled web text.

Positive-unlabelled learning: a logistic model over surface features of the
whole text minimises the non-negative unbiased risk

    prior * E_good[loss(+)] + max(0, E_web[loss(-)] - prior * E_good[loss(-)])

so no text has to be labelled bad.  Every Newton step sums gradients over all
training rows in Spark; only sums as large as the feature count reach the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import stored

#: Byte classes: 0 other symbols, 1 space, 2 line end, 3 digit, 4 upper case, 5 lower case, 6 sentence marks, 7 beyond ASCII.
_CLASS = np.zeros(256, dtype=np.intp)
for _places, _kind in (
    ([9, 32], 1), ([10, 13], 2), (range(48, 58), 3), (range(65, 91), 4), (range(97, 123), 5), (b".,;:'\"()-?", 6), (range(128, 256), 7),
):
    _CLASS[list(_places)] = _kind

N_FEATURES = 26


def text_features(text: str | None) -> np.ndarray:
    """Surface features of a whole text, each about 0 to 1; a null text counts as empty."""
    raw = (text or "").encode()
    words = raw.split()
    out = np.zeros(N_FEATURES)
    if not words:
        out[0] = 1.0
        return out
    shares = np.bincount(_CLASS[np.frombuffer(raw, dtype=np.uint8)], minlength=8) / len(raw)
    n, distinct = len(words), len(set(words))
    ends = np.fromiter((w[-1] for w in words), dtype=np.uint8, count=n)
    symbol_ends = float(np.mean(_CLASS[ends] == 0))
    repeats = sum(map(bytes.__eq__, words, words[1:])) / n
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=n)
    lone = float(np.mean((lengths == 1) & (_CLASS[ends] == 0)))
    lines = raw.split(b"\n")
    letters = shares[4] + shares[5] + shares[7]
    out[1:9] = shares
    out[9:17] = [
        symbol_ends, repeats, lone, 1 - distinct / n, 1 - len(set(lines)) / len(lines),
        min(1.0, np.log1p(n) / 10), min(1.0, lengths.mean() / 20), min(1.0, lengths.max() / 100),
    ]
    upper = shares[4] / max(letters, 1e-9)
    # Saturating forms: a text is as bad with a tenth of junk as with all of it.
    out[17:26] = [
        upper, min(1.0, upper * 5), min(1.0, shares[0] * 20), min(1.0, symbol_ends * 10), min(1.0, repeats * 10), min(1.0, lone * 10),
        min(1.0, max(0.0, 10 / n)), min(1.0, shares[3] * 10), (1 - distinct / n) ** 2,
    ]
    return out


def features(text: Column) -> Column:
    """The surface features of a text column as an array of doubles."""

    @F.pandas_udf("array<double>")
    def surface(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_features(t) for t in batch])

    return surface(text)


def _sums(rows: DataFrame, weights: np.ndarray) -> dict[bool, dict[str, np.ndarray]]:
    """Loss, gradient and curvature sums of both classes' losses, for good and for web rows."""
    size = N_FEATURES + 1

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 2 + 2 * size + size * size))
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), np.stack(batch["features"])]) if len(batch) else np.empty((0, size))
            z = x @ weights
            p = 1 / (1 + np.exp(-z))
            for good in (0, 1):
                at = batch["good"].to_numpy() == bool(good)
                a, q = x[at], p[at]
                curve = (a * (q * (1 - q))[:, None]).T @ a
                total[good] += np.concatenate([[at.sum(), np.logaddexp(0, z[at]).sum()], a.sum(0), q @ a, curve.ravel()])
        yield pd.DataFrame({"good": np.repeat([False, True], total.shape[1]), "place": np.tile(np.arange(total.shape[1]), 2), "value": total.ravel()})

    parts = rows.mapInPandas(partial, "good boolean, place int, value double")
    out = {}
    found = parts.groupBy("good", "place").agg(F.sum("value").alias("value")).toPandas()
    for good in (False, True):
        v = found[found["good"] == good].sort_values("place")["value"].to_numpy()
        v = v if len(v) else np.zeros(2 + 2 * size + size * size)
        n = max(v[0], 1.0)
        out[good] = {"n": v[0], "loss": v[1] / n, "mean": v[2 : 2 + size] / n, "pull": v[2 + size : 2 + 2 * size] / n, "curve": v[2 + 2 * size :].reshape(size, size) / n}
    return out


def fit(rows: DataFrame, prior: float, steps: int = 12, ridge: float = 1e-4) -> np.ndarray:
    """Weights (bias first) that minimise the non-negative risk.

    ``rows`` has ``features`` and ``good``: true for trusted good texts, false
    for unlabelled ones.  ``prior`` is the share of good texts among the latter.
    Without trusted or without unlabelled texts the weights are those of the
    prior alone.
    """
    weights = np.zeros(N_FEATURES + 1)
    weights[0] = np.log(prior / (1 - prior))
    best, best_risk = weights, np.inf
    penalty = ridge * np.eye(len(weights))
    for _ in range(steps):
        s = _sums(rows, weights)
        good, web = s[True], s[False]
        if not good["n"] or not web["n"]:
            return weights
        # loss(-) = log(1 + e^z) and loss(+) = loss(-) - z
        as_good = good["loss"] - good["mean"] @ weights
        as_bad = web["loss"] - prior * good["loss"]
        risk = prior * as_good + max(0.0, as_bad) + ridge / 2 * weights @ weights
        if risk > best_risk - 1e-7:
            if np.abs(weights - best).max() < 1e-3:
                break
            weights = (weights + best) / 2  # the step went too far
            continue
        best, best_risk = weights, risk
        if as_bad >= 0:
            slope, curve = web["pull"] - prior * good["mean"], web["curve"]
        else:
            slope, curve = prior * (good["pull"] - good["mean"]), prior * good["curve"]
        weights = weights - np.linalg.solve(curve + penalty, slope + ridge * weights)
    return best


def score(feature_column: Column, weights: np.ndarray) -> Column:
    """Probability of a good text."""
    z = F.aggregate(
        F.zip_with(feature_column, F.array(*[F.lit(float(w)) for w in weights[1:]]), lambda x, w: x * w), F.lit(float(weights[0])), lambda a, b: a + b
    )
    return 1 / (1 + F.exp(-z))


def quality_scores(
    documents: DataFrame, labels: DataFrame, may_learn: Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score every document: ``id``, ``score`` (0 to 1) and ``good`` (score of at least a half).

    ``labels`` has the id column and ``quality``, 1 for good texts.  Only rows for
    which ``may_learn`` (over ``id``) holds are learnt from.  The share of good
    texts on the web is estimated by their share among the labels learnt from.
    Labels with a null quality are unlabelled, repeated labels count once, and an
    id labelled both ways counts as not good.  Scores come from the text alone;
    one row returns per input row.
    """
    rows = stored(documents.select(F.col(id_column).alias("id"), features(F.col(text_column)).alias("features")), "text-features")
    known = labels.where("quality is not null").groupBy(F.col(id_column).alias("id")).agg((F.min("quality") == 1).alias("good"))
    known = known.where(may_learn)
    counts = known.agg(F.count(F.lit(1)), F.count_if("good")).first()
    prior = min(0.99, (counts[1] + 1) / (counts[0] + 2))
    learnt = rows.where(may_learn)
    trusted = learnt.join(known.where("good").select("id"), "id", "left_semi").select("features", F.lit(True).alias("good"))
    training = stored(trusted.union(learnt.select("features", F.lit(False).alias("good"))), "quality-training")
    weights = fit(training, prior)
    scored = rows.select("id", score(F.col("features"), weights).alias("score"))
    return scored.withColumn("good", F.col("score") >= 0.5)
