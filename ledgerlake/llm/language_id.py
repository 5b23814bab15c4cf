"""Language identification by sparse multinomial logistic regression.

Features are hashed character n-grams weighted by TF-IDF.  Document frequencies
cover every text that may be learned from; the classifier itself is fitted on a
bounded, reproducible sample of them, with follow-the-regularised-leader updates
and an elastic-net penalty that leaves most weights at zero.  A part of the
sample is kept aside to calibrate the probabilities by a temperature.

Prediction reads whole texts.  The model is a table of one weight per feature
and language, bounded by ``BUCKETS``, and travels to the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.batches import with_results

#: Hash buckets for n-grams of 1, 2 and 3 characters.
BUCKETS = 2**15
SIZES = (1, 2, 3)

#: At most so many texts per language are used to fit the weights.
SAMPLE_PER_LANGUAGE = 800

UNKNOWN = "und"

_SPACE = 32
_MULTIPLIERS = {1: 0x9E3779B1, 2: 0x85EBCA77, 3: 0xC2B2AE3D}


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def grams(text: str) -> np.ndarray:
    """Hash bucket of every n-gram of the text in lower case, with what isn't a letter as a space."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    ascii_letter = (points >= 97) & (points <= 122)
    points = np.where(ascii_letter | (points >= 0xAA), points, _SPACE).astype(np.uint32)
    gaps = points == _SPACE
    points = np.concatenate([[_SPACE], points[~(gaps & np.concatenate([[True], gaps[:-1]]))], [_SPACE]]).astype(np.uint32)
    out, mixed = [], np.zeros(0, np.uint32)
    for n in SIZES:
        mixed = points if n == 1 else mixed[:-1] * np.uint32(0x01000193) + points[n - 1 :]
        hashed = mixed * np.uint32(_MULTIPLIERS[n])
        out.append((hashed ^ (hashed >> np.uint32(15))) & np.uint32(BUCKETS - 1))
    return np.concatenate(out).astype(np.int32)


def document_frequencies(documents: DataFrame, text: str) -> tuple[int, np.ndarray]:
    """Number of texts, and how many of them hold each n-gram."""

    def count(texts):
        held, n = np.zeros(BUCKETS, np.int64), 0
        for t in texts:
            if t:
                present = np.zeros(BUCKETS, bool)
                present[grams(t)] = True
                held += present
                n += 1
        filled = [{"bucket": -1, "n": n}, *({"bucket": int(b), "n": int(held[b])} for b in np.flatnonzero(held))]
        return ([filled if i == 0 else [] for i in range(len(texts))],)

    counted = with_results(documents, [F.col(text)], count, "held array<struct<bucket:int,n:long>>", [])
    total = dict(counted.select(F.inline("held")).groupBy("bucket").agg(F.sum("n")).collect())
    frequencies = np.zeros(BUCKETS)
    frequencies[[b for b in total if b >= 0]] = [n for b, n in total.items() if b >= 0]
    return total.get(-1, 0), frequencies


@dataclass
class FollowTheLeader:
    """FTRL-proximal updates of one weight per feature and class."""

    classes: int
    rate: float = 0.5
    smoothing: float = 1.0
    l1: float = 0.02
    l2: float = 0.01

    def __post_init__(self):
        self.z = np.zeros((BUCKETS, self.classes))
        self.n = np.zeros((BUCKETS, self.classes))

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        pull = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, pull / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        error = softmax(values @ weights)
        error[label] -= 1.0
        gradient = values[:, None] * error
        squared = gradient**2
        step = (np.sqrt(self.n[at] + squared) - np.sqrt(self.n[at])) / self.rate
        self.z[at] += gradient - step * weights
        self.n[at] += squared


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Languages, and for each n-gram its weights times its inverse document frequency."""

    languages: list[str]
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, text: str) -> np.ndarray:
        found = grams(text)
        return self.weights[found].sum(axis=0, dtype=np.float64) * (TF_SCALE / len(found))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and probability; ``und`` and 0 where there is no letter or nothing was learned."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        chances = softmax(self.scores(text) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


#: Term frequencies are shares of a text's n-grams times this, near 1 for usual n-grams.
TF_SCALE = 50.0


def train(
    labelled: DataFrame, text: str = "text", language: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE, epochs: int = 4
) -> LanguageModel:
    """Fit a model on texts with a language; rows that lack either are left out."""
    labelled = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(text, language)
    total, frequencies = document_frequencies(labelled, text)
    idf = np.log((1.0 + total) / (1.0 + frequencies)) + 0.1
    # of a frequent language, only about twice the texts asked for are put in order
    share = (F.pmod(F.xxhash64(F.lit(1), text), F.lit(2**40)) / 2.0**40) * F.col("number")
    numbers = labelled.groupBy(F.col(language).alias("of")).agg(F.count_distinct(F.xxhash64(text)).alias("number"))
    # one row per language, far less than the model's own weights for it, so it can go to every task
    labelled = labelled.join(F.broadcast(numbers), F.col(language) == F.col("of")).where(share < 2 * per_language)
    labelled = labelled.select(text, language).distinct()
    order = Window.partitionBy(language).orderBy(F.xxhash64(F.lit(1), text), text)
    sample = labelled.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)

    def count(texts):
        found = [np.unique(grams(t), return_counts=True) if has_letter(t) else ([], []) for t in texts]
        return [list(at) for at, _ in found], [list(n) for _, n in found]

    counted = with_results(sample, [F.col(text)], count, "at array<int>, n array<int>", [language, "place"])
    rows = counted.where(F.size("at") > 0).select(F.col(f"row.{language}").alias("l"), "row.place", "at", "n").toPandas()
    languages = sorted(rows["l"].unique())
    examples = []
    for l, place, at, n in rows.sort_values(["place", "l"]).itertuples(index=False):
        at, n = np.asarray(at), np.asarray(n, float)
        examples.append((languages.index(l), place, at, n / n.sum() * TF_SCALE * idf[at]))
    kept_aside = [x for x in examples if x[1] % 5 == 0]
    leader = FollowTheLeader(len(languages))
    for _ in range(epochs if len(languages) > 1 else 0):
        for label, place, at, values in examples:
            if place % 5:
                leader.learn(at, values, label)
    weights = leader.weights()
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), _temperature(weights, kept_aside))


def _temperature(weights: np.ndarray, examples: list) -> float:
    """The temperature at which the examples' own languages are most likely."""
    if not examples:
        return 1.0
    scores = np.stack([values @ weights[at] for _, _, at, values in examples])
    labels = np.array([label for label, *_ in examples])
    tried = np.geomspace(0.25, 8.0, 41)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def identify_language(documents: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Language of every text: ``row`` (the document's columns, or those in ``keep``), ``language``, ``probability``.

    Texts that are missing or have no letter are ``und`` with probability 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts):
        found = [shared.value.predict(t) for t in texts]
        return [l for l, _ in found], [p for _, p in found]

    return with_results(documents, [F.col(text)], predict, "language string, probability double", keep)
