"""Language identification in two steps: the language family first, then the language within it.

A text becomes the counts of its letters' runs of one to three characters (character n-grams at word edges and
inside words), hashed into a fixed number of columns. A linear support vector machine for each pair of families
votes for the family; machines for each pair of languages, trained only on that family, decide within it. The
languages that are easily confused are thereby told apart by what separates them, not by what separates them
from the rest.

Training runs on a bounded, seeded sample of about ``sample_size`` labelled texts, since a linear machine over
character n-grams gains nothing from more. Both training and prediction read whole texts: Spark's tasks turn the
sampled ones into n-gram counts, and only those reach the driver.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: Families of languages by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is", "fy", "lb"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk", "bs"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk"),
    "uralic": ("fi", "et", "hu"),
}
UNDETERMINED = "und"
FEATURES = 1 << 13
#: Characters looked at together, which bounds the memory that a long text takes.
PIECE = 1 << 20


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


def features(text: str) -> np.ndarray | None:
    """The n-gram counts of a text, damped and scaled to length 1; None if it has no letter."""
    counts = np.zeros(FEATURES)
    letters = False
    for at in range(0, len(text), PIECE):
        codes = np.frombuffer(text[at : at + PIECE].lower().encode("utf-32-le"), "<u4")
        known = LETTERS[np.minimum(codes, len(LETTERS) - 1)]
        if (codes >= len(LETTERS)).any():
            known = np.array([chr(code).isalpha() for code in codes])
        if not known.any():
            continue
        letters = True
        codes = np.concatenate([[0], np.where(known, codes, 0), [0]]).astype(np.uint64)
        codes = codes[(codes > 0) | (np.roll(codes, 1) > 0)]  # other characters between words count as one edge
        pairs = codes[:-1] * np.uint64(1_000_003) + codes[1:]
        triples = pairs[:-1] * np.uint64(1_000_003) + codes[2:]
        for grams in (codes, pairs, triples):
            mixed = (grams + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            counts += np.bincount((mixed >> np.uint64(51)).astype(np.int64), minlength=FEATURES)
    if not letters:
        return None
    damped = np.sqrt(counts)
    return damped / np.linalg.norm(damped)


#: Which of the first code points are letters, for a quick look-up.
LETTERS = np.array([chr(code).isalpha() for code in range(0x3000)] + [False])


def train_svm(
    rows: np.ndarray, chosen: np.ndarray, positive: np.ndarray, rounds: int = 20, strength: float = 1e-4
) -> np.ndarray:
    """Weights (the last one is the bias) of a linear support vector machine, by stochastic subgradients.

    Learns from the rows at places ``chosen``, of which ``positive`` belong to the first class. Both classes
    weigh the same whatever their share.
    """
    signs = np.where(positive, 1.0, -1.0)
    weigh = np.where(positive, 0.5 / max(positive.mean(), 1e-9), 0.5 / max(1 - positive.mean(), 1e-9))
    weights = np.zeros(rows.shape[1] + 1)
    mean = np.zeros_like(weights)
    order = np.random.default_rng(0)
    step = 0
    for epoch in range(rounds):
        for batch in np.array_split(order.permutation(len(chosen)), max(1, len(chosen) // 32)):
            step += 1
            rate = 1 / (strength * (step + 1000))
            some = rows[chosen[batch]]
            # einsum keeps these small products on one thread, where a matrix library would start many.
            wrong = signs[batch] * (np.einsum("ij,j", some, weights[:-1]) + weights[-1]) < 1
            push = (signs * weigh)[batch][wrong]
            weights *= 1 - rate * strength
            weights[:-1] += rate / len(batch) * np.einsum("i,ij", push, some[wrong])
            weights[-1] += rate / len(batch) * push.sum()
            if epoch >= rounds // 2:
                mean += weights
    return mean / np.linalg.norm(mean[:-1])


@dataclass
class PairwiseClassifier:
    """One support vector machine for each pair of labels; the label with the most wins is predicted."""

    labels: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, within: np.ndarray) -> PairwiseClassifier:
        """Learn the labels of the rows that ``within`` marks."""
        names = sorted(set(labels[within]))
        pairs = list(combinations(range(len(names)), 2))
        weights = []
        for a, b in pairs:
            chosen = np.flatnonzero(within & ((labels == names[a]) | (labels == names[b])))
            weights.append(train_svm(rows, chosen, labels[chosen] == names[a]))
        return cls(names, pairs, np.array(weights).reshape(len(pairs), rows.shape[1] + 1))

    def predict(self, row: np.ndarray) -> tuple[str, float]:
        """The winning label, and a score from 0 to 1 that grows with its narrowest margin."""
        if not self.pairs:
            return self.labels[0], 1.0
        margins = np.einsum("ij,j", self.weights[:, :-1], row) + self.weights[:, -1]
        wins, total = np.zeros(len(self.labels)), np.zeros(len(self.labels))
        for (a, b), margin in zip(self.pairs, margins):
            wins[a if margin > 0 else b] += 1
            total[a] += margin
            total[b] -= margin
        best = int(np.lexsort((total, wins))[-1])
        own = [m if a == best else -m for (a, b), m in zip(self.pairs, margins) if best in (a, b)]
        return self.labels[best], float(1 / (1 + np.exp(-20 * min(own))))


@dataclass
class LanguageModel:
    families: PairwiseClassifier
    languages: dict[str, PairwiseClassifier]

    def predict(self, text: str | None) -> tuple[str, float]:
        row = features(text or "") if self.languages else None
        if row is None:
            return UNDETERMINED, 0.0
        family, sure = self.families.predict(row)
        language, surer = self.languages[family].predict(row)
        return language, sure * surer


@F.arrow_udf(BinaryType())
def _packed_features(texts: pa.Array) -> pa.Array:
    """A text's n-gram counts as compressed half-precision numbers, a few kilobytes for a text of any length."""
    found = (features(text.as_py()) for text in texts)
    return pa.array([None if row is None else zlib.compress(row.astype(np.float16).tobytes(), 1) for row in found], pa.binary())


def fit_languages(labelled: DataFrame, sample_size: int = 4000) -> LanguageModel:
    """Learn from columns ``text`` and ``lang``; rows that lack either, or any letter, are left out.

    Each language gives an equal share of the ``sample_size`` texts where it has that many. Which texts are
    chosen depends on their content alone. If nothing is left to learn from, the model knows no language, and
    every text is undetermined.
    """
    known = labelled.filter("lang is not null and length(text) > 0").select("lang", "text", F.xxhash64("text").alias("draw"))
    counts = {row.lang: row.texts for row in known.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts")).collect()}
    if not counts:
        return LanguageModel(PairwiseClassifier([], [], np.zeros((0, 0))), {})
    # A share of each language by a hash keeps what reaches the driver near the sample size at any scale.
    share = sample_size / len(counts)
    bound = F.create_map(
        *(F.lit(v) for lang, n in counts.items() for v in (lang, int(2**62 * min(1.0, share / n))))
    )
    drawn = known.filter(F.shiftrightunsigned("draw", 2) <= bound[F.col("lang")])
    once = drawn.groupBy("lang", "draw").agg(F.min("text").alias("text"))  # copies count once
    sample = sorted(once.select("lang", "draw", _packed_features("text").alias("row")).filter("row is not null").collect())
    table = np.zeros((len(sample), FEATURES), np.float32)
    for at, row in enumerate(sample):
        table[at] = np.frombuffer(zlib.decompress(row.row), np.float16)
    labels = np.array([row.lang for row in sample], dtype=object)
    families = np.array([family_of(lang) for lang in labels], dtype=object)
    return LanguageModel(
        PairwiseClassifier.fit(table, families, np.ones(len(sample), bool)),
        {name: PairwiseClassifier.fit(table, labels, families == name) for name in sorted(set(families))},
    )


def predict_language(text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score>`` for whole texts; ``und`` with score 0 for null and texts without a letter.

    A model that learned nothing finds every text undetermined.
    """

    def batch(texts: pa.Array) -> pa.Array:
        found = [model.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
            names=["lang", "score"],
        )

    return F.arrow_udf(batch, "lang string, score double")(text)
