"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression.

The features are densities, not word vectors: how often words of a lexicon occur and
how close to a second person, and the rates of capitals, punctuation and obfuscated
words. The lexicon holds a short list of insults and every word or word beginning that
the labelled texts show to be typical of toxic ones, in any language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.llm.storage import read_corpus, stored

SEED_LEXICON = ("bastard", "clown", "disgusting", "dumb", "filth", "fool", "idiot", "imbecile", "jerk",
                "loser", "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless")
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr tu te toi ton ta tes vous "
                          "votre vos tú ti tus usted ustedes vosotros".split())
# Labelled rows used to fit the model at most; every document is scored.
MAX_TRAINING_ROWS = 40_000
# Likelihood-ratio statistic from which a term counts as typical of toxic texts.
MIN_EVIDENCE = 18.0
DECISION = 0.3

_WORD = re.compile(r"[^\W\d_]+")
# In ASCII texts the plain class finds the same words in half the time.
_ASCII_WORD = re.compile(r"[a-z]+")
_OBFUSCATED = re.compile(r"(?<![^\W\d_])[^\W\d_]++[0-9@$*!|]++[^\W\d_]++")
_PLAIN = str.maketrans("013457@$!|", "oieastasil")
_REPEATED = re.compile(r"(\w)\1{3,}")


def _terms_of(word: str) -> tuple[str, ...]:
    """The word itself and its beginnings, which catch inflected forms."""
    return (word, word[:5] + "*", word[:4] + "*") if len(word) > 4 else (word,)


class _Weights(dict):
    """Weight of a word: the largest of its terms; remembered per word, within bounds."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) > 200_000:
            self.clear()
        weight = self[word] = max(self.lexicon.get(t, 0.0) for t in _terms_of(word))
        return weight


def _stretched_words(text: str) -> int:
    """How often a letter or digit stands four times or more in a row."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    same = codes[1:] == codes[:-1]
    if not (same[2:] & same[1:-1] & same[:-2]).any():
        return 0
    return len(_REPEATED.findall(text))


def features(text: str | None, weights: _Weights) -> list[float]:
    """Dense features of one text; a text without words has zeros."""
    text = text or ""
    lowered = text.lower()
    odd = _OBFUSCATED.findall(lowered)
    words = (_ASCII_WORD if lowered.isascii() else _WORD).findall(lowered) + [w.translate(_PLAIN) for w in odd]
    found = np.array([weights[w] for w in words])
    hits = np.flatnonzero(found)
    near = 0
    if len(hits):
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 4):i + 5]) for i in hits.tolist())
    n, chars = max(1, len(words)), max(1, len(text))
    upper = sum(map(str.isupper, text.split())) if not text.islower() else 0
    return [float(len(hits)), 100 * len(hits) / n, float(found[hits].sum()) if len(hits) else 0.0,
            float(len({words[i] for i in hits.tolist()})), 100 * near / n, 100 * upper / n,
            100 * text.count("!") / chars, 100 * text.count("?") / chars,
            100 * sum(map(text.count, ".,;:-")) / chars, 100 * len(odd) / n,
            float(_stretched_words(lowered))]


def typical_terms(labelled: DataFrame) -> dict[str, float]:
    """Terms of ``labelled(text, label)`` that mark toxic texts, with their log odds.

    Every term's document counts are summed in Spark; only terms with strong evidence come
    back. Each needs several toxic texts of the sample, whose rows are limited, so their number is too.
    """

    @F.pandas_udf("array<string>")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list({x for w in set(_WORD.findall((t or "").lower()))
                                         for x in _terms_of(w)}))

    size = labelled.agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = float(size["toxic"] or 0), float(size["all"] - (size["toxic"] or 0))
    if not toxic or not clean:
        return {}
    a, n = F.col("a"), F.col("n")
    share = toxic / (toxic + clean)
    gain = 2 * (F.when(a > 0, a * F.log(a / (n * share))).otherwise(0)
                + F.when(n > a, (n - a) * F.log((n - a) / (n * (1 - share)))).otherwise(0))
    odds = F.log((a + 0.5) / toxic) - F.log((n - a + 0.5) / clean)
    found = (labelled.select("label", F.explode(terms("text")).alias("term"))
             .groupBy("term").agg(F.sum("label").cast("double").alias("a"), F.count("*").alias("n"))
             .select("term", gain.alias("gain"), odds.alias("odds"))
             .where((F.col("gain") >= MIN_EVIDENCE) & (F.col("odds") > 1.5)))
    return {r["term"]: r["odds"] for r in found.collect()}


@dataclass
class ToxicityModel:
    """Lexicon, trees and calibration; ``trees`` is None when the labels hold one class only."""

    lexicon: dict[str, float]
    prior: float
    trees: GBTClassificationModel | None = None
    steps: tuple[list[float], list[float]] = ((), ())

    def with_features(self, docs: DataFrame, text: str = "text") -> DataFrame:
        lexicon = self.lexicon
        cache: list[_Weights] = []

        @F.pandas_udf("array<double>")
        def dense(texts: pd.Series) -> pd.Series:
            if not cache:
                cache.append(_Weights(lexicon))
            return texts.map(lambda t: features(t, cache[0]))

        return docs.withColumn("_tox_features", array_to_vector(dense(F.col(text))))

    def with_score(self, docs: DataFrame, text: str = "text", name: str = "score") -> DataFrame:
        """Add the calibrated probability (0 to 1) that ``text`` is toxic to every row."""
        if self.trees is None:
            return docs.withColumn(name, F.lit(self.prior))
        raw = self.trees.transform(self.with_features(docs, text))
        return raw.withColumn(name, self.calibrated(vector_to_array("_tox_probability")[1])).drop(
            "_tox_features", "_tox_raw", "_tox_probability", "_tox_class")

    def calibrated(self, raw: Column) -> Column:
        """Isotonic calibration, with a trace of the raw score so that its order stays."""
        at, value = self.steps
        if not at:
            return raw
        step = F.lit(value[0])
        for x, y in zip(at, value, strict=True):
            step = F.when(raw >= x, F.lit(y)).otherwise(step) if y > value[0] else step
        return 0.98 * step + 0.02 * raw


def fit_toxicity(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on ``labelled(doc_id, text, label)``: a third of the rows only calibrates.

    Rows with a null label are left out. Beyond ``max_rows`` rows, a sample chosen by a
    hash of doc_id is used. Without both classes, every text scores the share of toxic ones.
    """
    labelled = labelled.where("label is not null")
    total = labelled.count()
    mix = F.pmod(F.xxhash64(F.lit("toxicity"), F.col("doc_id"), F.col("text")), F.lit(1 << 30)) / (1 << 30)
    rows = stored(labelled.withColumn("mix", mix * max(1.0, total / max_rows)).where("mix < 1")
                  .select("text", F.col("label").cast("double").alias("label"), "mix")
                  .repartition(16), "labelled")
    fit, check = rows.where("mix < 0.67"), rows.where("mix >= 0.67")
    prior = rows.agg(F.avg("label")).first()[0] or 0.0
    seeds = {w: 3.0 for w in SEED_LEXICON}
    model = ToxicityModel(seeds | typical_terms(fit), float(prior))
    if fit.select("label").distinct().count() < 2:
        return model
    learner = (GBTClassifier(featuresCol="_tox_features", labelCol="label", predictionCol="_tox_class",
                             maxIter=12, maxDepth=3, stepSize=0.3, seed=7)
               .setProbabilityCol("_tox_probability").setRawPredictionCol("_tox_raw"))
    ready = stored(model.with_features(rows).select("_tox_features", "label", "mix"), "features")
    model.trees = learner.fit(ready.where("mix < 0.67"))
    if check.select("label").distinct().count() == 2:
        scored = model.trees.transform(ready.where("mix >= 0.67")).select(
            vector_to_array("_tox_probability")[1].alias("raw"), "label")
        curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(scored)
        model.steps = _distinct_steps(curve.boundaries.toArray(), curve.predictions.toArray())
    return model


def _distinct_steps(at: np.ndarray, value: np.ndarray) -> tuple[list[float], list[float]]:
    """The points where the calibrated value rises."""
    rises = np.concatenate([[True], np.diff(value) > 0])
    return at[rises].tolist(), value[rises].tolist()


def _held_out(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Texts with their toxic label, without the quarter of ids that is held out for tests.

    Of more than ``max_rows`` labelled ids, a sample of about that size is taken by a hash of the
    id, so the labels can be sent to the texts instead of shuffling every text. An id
    with several labels counts as toxic if one of them says so.
    """
    marks = stored(labels.where(~_held_out() & F.col("toxic").isNotNull())
                   .groupBy("doc_id").agg(F.max("toxic").alias("label")), "labels")
    place = F.pmod(F.xxhash64(F.lit("labels"), F.col("doc_id")), F.lit(1 << 30)) / (1 << 30)
    sample = marks.where(place < max_rows / max(1, marks.count()))
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; labels of held-out ids are never read."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(labelled_texts(docs, read_corpus(spark, data_dir, "labels")))
    return (model.with_score(docs)
            .select("doc_id", _held_out().alias("held_out"), "score",
                    (F.col("score") >= DECISION).cast("int").alias("predicted")))
