"""Toxicity scores by a chain of linear classifiers, one category after another.

Each category's model sees the wording of a text and the probabilities that the
models before it gave; while training, those come from folds that did not see
the text.  Wording is the set of words and word beginnings that differ most
between toxic and other labelled texts, so the same models serve all languages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

PER_CLASS = 2000  # labelled texts of each class that the models are fitted on
MOST_FEATURES = 400
TOXIC_FROM = 0.2  # probability from which a text counts as toxic
LEAST_EVIDENCE = 30.0  # chi-squared of a feature against the toxic label
FOLDS = 5
_EDGES = ".,;:!?\"'()[]{}<>«»„“”‘’…-–—*_#%&$/\\|"


def features(word: str) -> list[str]:
    """A word without punctuation around it, and its beginnings, marked by a hyphen."""
    word = word.strip(_EDGES)
    return [word, *(word[:n] + "-" for n in range(4, 7) if len(word) > n)] if word else []


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 100) -> np.ndarray:
    """Weights of a logistic regression with a constant in the last place (accelerated gradient steps)."""
    x = np.c_[x, np.ones(len(x))]
    w = ahead = np.zeros(x.shape[1])
    rate = 1 / (0.25 * np.linalg.norm(x, 2) ** 2 + ridge)
    for k in range(steps):
        now = ahead - rate * (x.T @ (sigmoid(x @ ahead) - y) + ridge * np.r_[ahead[:-1], 0])
        ahead = now + k / (k + 3) * (now - w)
        w = now
    return w


@dataclass
class ToxicityChain:
    """Fitted models in the order of their categories."""

    categories: list[str]
    columns: dict[str, int]  # feature to column
    weights: list[np.ndarray]
    words: dict[str, tuple[int, ...]] = field(default_factory=dict)  # columns of words seen so far

    def matrix(self, texts: Iterable[Iterable[str]]) -> np.ndarray:
        """A row per text (given as distinct lower-case words): 1 where a feature occurs."""
        rows = []
        if len(self.words) > 200_000:
            self.words = {}
        for words in texts:
            row = np.zeros(len(self.columns), np.float32)
            for word in words:
                found = self.words.get(word)
                if found is None:
                    found = self.words[word] = tuple(self.columns[f] for f in features(word) if f in self.columns)
                if found:
                    row[list(found)] = 1
            rows.append(row)
        return np.array(rows, np.float32).reshape(len(rows), len(self.columns))

    def predict(self, texts: Iterable[Iterable[str]]) -> np.ndarray:
        """Probability of each category (columns) for each text (rows)."""
        x = self.matrix(texts).astype(float)
        start = x.shape[1]
        for w in self.weights:
            x = np.c_[x, sigmoid(x @ w[:-1] + w[-1])]
        return x[:, start:]


def choose_features(texts: list[list[str]], toxic: np.ndarray) -> dict[str, int]:
    """The features that speak most clearly for the toxic texts, each with its column."""
    with_, without = Counter(), Counter()
    for words, y in zip(texts, toxic, strict=True):
        (with_ if y else without).update({f for w in words for f in features(w)})
    n, positive = len(toxic), toxic.sum()
    chi: dict[str, float] = {}
    for f, a in with_.items():
        total = a + without[f]
        expected = total * positive / n
        if a > expected and total < n:
            chi[f] = n * (a - expected) ** 2 / (expected * (1 - positive / n) * (n - total))
    chosen = sorted((f for f in chi if chi[f] >= LEAST_EVIDENCE), key=lambda f: (-chi[f], f))[:MOST_FEATURES]
    return {f: i for i, f in enumerate(chosen)}


def fit_chain(texts: list[list[str]], labels: dict[str, np.ndarray], columns: dict[str, int]) -> ToxicityChain:
    """Fit one model per category to texts (distinct lower-case words) and 0/1 labels.

    Folds are dealt by position.
    """
    chain = ToxicityChain(list(labels), columns, [])
    x = chain.matrix(texts).astype(float)
    fold = np.arange(len(x)) % FOLDS
    for y in labels.values():
        chain.weights.append(fit_linear(x, y))
        unseen = np.zeros(len(x))
        for k in range(FOLDS):
            w = fit_linear(x[fold != k], y[fold != k])
            unseen[fold == k] = sigmoid(x[fold == k] @ w[:-1] + w[-1])
        x = np.c_[x, unseen]
    return chain


def labelled_words(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> tuple[list[list[str]], np.ndarray]:
    """Distinct words and label of ``per_class`` toxic and as many other documents.

    Which ones is decided by a hash of ``doc_id``; a document labelled or
    stored several times counts once.
    """
    each = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    sample = each.where("toxic = 1").orderBy(order).limit(per_class).union(each.where("toxic = 0").orderBy(order).limit(per_class))
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"))
    # At most 2 * per_class rows, so the sample may be sent to every task.
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = rows.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")).select("doc_id", "toxic", words.alias("words")).collect()
    rows.sort(key=lambda r: r.doc_id)
    return [r.words for r in rows], np.array([r.toxic for r in rows], float)


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityChain:
    """Fit the categories ``pervasive`` and ``toxic`` to documents labelled toxic or not.

    Labels tell one category only.  A toxic document counts as pervasive when
    it has more toxic wording than most of them; these are the clear cases,
    and what the first model learns from them supports the second.  Without
    labels of both kinds, nothing is ever toxic.
    """
    words, toxic = labelled_words(documents, labels)
    if len(set(toxic.tolist())) < 2:
        return ToxicityChain(["pervasive", "toxic"], {}, [np.array([-30.0]), np.array([0.0, -30.0])])
    columns = choose_features(words, toxic)
    amount = ToxicityChain([], columns, []).matrix(words).sum(1)
    pervasive = toxic * (amount > np.median(amount[toxic == 1]))
    return fit_chain(words, {"pervasive": pervasive, "toxic": toxic}, columns)


def score_toxicity(df: DataFrame, chain: ToxicityChain, column: str = "text") -> DataFrame:
    """Add each category's probability as ``p_<category>``; null text counts as empty.

    Existing columns of these names are replaced.
    """
    names = [f"p_{c}" for c in chain.categories]

    # Only texts go to Python, and only scores come back.
    @F.arrow_udf(ArrayType(DoubleType()))
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = (batch[i : i + 1000] for i in range(0, len(batch), 1000))
            made = [chain.predict(set((t.as_py() or "").lower().split()) for t in part) for part in parts]
            yield pa.array([p for part in made for p in part], pa.list_(pa.float64()))

    scored = df.drop(*names).withColumn("_scores", scores.asNondeterministic()(column))
    return scored.select(*scored.columns[:-1], *[F.get("_scores", F.lit(i)).alias(n) for i, n in enumerate(names)])
