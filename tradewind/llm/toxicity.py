"""Toxicity scores: gradient-boosted trees over a few dense text features.

A lexicon of word stems that mark toxic texts is learned from labelled rows and
joined with a short fixed one. Texts become densities: lexicon hits, hits close
to second-person words, capitals, marks and disguised spellings. Trees are
fitted on one part of the labelled rows, and isotonic regression on the other
part turns their output into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.common import WORD, read_table, written

# Common insults; the rest of the lexicon is learned.
INSULTS = (
    "bastard", "clown", "coward", "creep", "disgusting", "dumb", "fool", "freak", "garbage", "idiot",
    "imbecile", "jerk", "loser", "lunatic", "moron", "pathetic", "pig", "retard", "scum", "stupid",
    "trash", "ugly", "vermin", "worthless",
)
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi vous votre vos ton ta du dich dir dein deine ihr euch usted ustedes ti".split()
)
STEM = 5  # letters of a word that count; inflected forms share them
NEAR = 5  # words between an insult and a second-person word
UNSEEN_RATE = 1e-6  # occurrences per word of a stem that clean texts never use
DISGUISED = re.compile(r"[^\W\d_]+(?:[0-9@$!*]+[^\W\d_]+)+")
INSIDE = re.compile(r"(?<=[^\W\d_])[0-9@$!*]+(?=[^\W\d_])")  # a quick test whether any spelling is disguised
DISGUISES = str.maketrans("013457@$!", "oieastasi", "*")

FEATURES = (
    "hits", "hit_density", "excess", "near_density", "capitals", "exclamations", "marks", "disguised", "log_words",
)
THRESHOLD = 0.3


def disguised_words(text: str) -> list[str]:
    """Words with digits or marks between their letters."""
    return [m[0] for m in DISGUISED.finditer(text)] if INSIDE.search(text) else []


def stems_of(text: str) -> list[str]:
    """The first letters of every word, disguised spellings (``id1ot``) read as plain ones."""
    lower = text.lower()
    words = WORD.findall(lower)
    words += [w.translate(DISGUISES) for w in disguised_words(lower)]
    return [w[:STEM] for w in words]


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The values of FEATURES; ``lexicon`` maps a stem to its rate per word in clean texts."""
    text = text or ""
    stems = stems_of(text)
    n = max(1, len(stems))
    places = [i for i, s in enumerate(stems) if s in lexicon]
    excess = near = 0.0
    if places:
        for stem, k in Counter(stems[i] for i in places).items():
            expected = n * lexicon[stem]
            excess = max(excess, k * math.log(k / expected) - k + expected)
        near = sum(any(s in SECOND_PERSON for s in stems[max(0, i - NEAR) : i + NEAR + 1]) for i in places)
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    size = max(1, len(data))
    capitals = np.count_nonzero((data >= 65) & (data <= 90))
    marks = np.count_nonzero((data >= 33) & (data <= 47))
    return [
        float(len(places)),
        len(places) / n,
        excess,
        near / n,
        capitals / size,
        (text.count("!") + text.count("?")) / size,
        marks / size,
        len(disguised_words(text)) / n,
        math.log(n),
    ]


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Stems that clearly more toxic than clean texts hold, with their rate in clean texts.

    ``labelled`` has text and toxic (0 or 1). Counts are summed per task and
    then over tasks; only the stems that stand out reach the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, words, uses = (Counter(), Counter()), [0, 0], Counter()
        totals = [0, 0]
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                stems = stems_of(text or "")
                totals[toxic] += 1
                words[toxic] += len(stems)
                texts[toxic].update(set(stems))
                if not toxic:
                    uses.update(stems)
        rows = [(s, texts[1][s], texts[0][s], uses[s]) for s in texts[0].keys() | texts[1].keys()]
        yield pd.DataFrame([*rows, (None, *totals[::-1], words[0])], columns=["stem", "toxic", "clean", "uses"])

    counts = (
        labelled.select("text", "toxic")
        .mapInPandas(count, "stem string, toxic long, clean long, uses long")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.sum("uses").alias("uses"))
    )
    counts = written(counts, "toxic-stems")
    total = counts.filter(F.col("stem").isNull()).first()
    lexicon = {w[:STEM]: UNSEEN_RATE for w in INSULTS}
    if total is None or not total["toxic"] or not total["clean"]:
        return lexicon
    n_toxic, n_clean = total["toxic"], total["clean"]
    share = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    gap = F.col("toxic") / n_toxic - F.col("clean") / n_clean
    z = gap / F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean) + 1e-12)
    standing_out = (
        counts.filter((F.length("stem") >= 4) & (F.col("toxic") >= 3) & (z >= 5))
        .filter(F.col("toxic") / n_toxic >= 3 * F.col("clean") / n_clean)
        .orderBy(z.desc(), "stem")
        .limit(1000)
    )
    for row in standing_out.collect():
        lexicon[row["stem"]] = max(UNSEEN_RATE, row["uses"] / max(1, total["uses"]))
    return lexicon


def features_column(lexicon: dict[str, float], text: Column | str) -> Column:
    @F.pandas_udf("array<double>")
    def features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_features(t, lexicon) for t in batch], dtype=object)

    return features(text)


class ToxicityModel:
    """A fitted lexicon, trees and calibration."""

    def __init__(self, lexicon: dict[str, float], stages: PipelineModel | None) -> None:
        self.lexicon = lexicon
        self._stages = stages

    def add_score(self, documents: DataFrame, name: str) -> DataFrame:
        """``documents`` with their score, 0 to 1, as column ``name``, which they must not have yet."""
        columns = [documents[f"`{c}`"] for c in documents.columns]
        values = f"{name}_values"
        scored = documents.select(F.struct(*columns).alias("row"), features_column(self.lexicon, "text").alias(values))
        if self._stages is None:  # no labels of both kinds: each hit halves what is left to 1
            score = 1 - F.pow(F.lit(0.5), F.get(values, F.lit(0)))
        else:
            scored = self._stages.stages[0].transform(scored.withColumn("features", array_to_vector(values)))
            scored = scored.withColumn("raw_score", vector_to_array("probability")[1])
            scored = self._stages.stages[1].transform(scored)
            # The calibration is a step function; a little of the raw score orders rows within a step.
            calibrated = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("calibrated")))
            score = 0.99 * calibrated + 0.01 * F.col("raw_score")
        return scored.select("row.*", score.alias(name))


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Fit on ``labels`` (doc_id, toxic), of which about ``max_rows`` are used at most.

    The rows used are chosen by a hash of their doc_id. Labels that are null or
    whose document is missing are ignored.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    total = labels.count()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = labels.filter(place < F.lit(int(1_000_000 * min(1.0, max_rows / max(1, total)))))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by max_rows
    rows = written(rows.withColumn("fit", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(10)) < 7), "toxicity-rows")
    lexicon = learn_lexicon(rows.filter("fit"))
    values = written(
        rows.select("fit", "toxic", features_column(lexicon, "text").alias("values")).coalesce(2), "toxicity-features"
    ).select("fit", F.col("toxic").cast("double").alias("toxic"), array_to_vector("values").alias("features"))
    kinds = {tuple(r) for r in values.select("fit", "toxic").distinct().collect()}
    if len(kinds) < 4:
        return ToxicityModel(lexicon, None)
    trees = GBTClassifier(labelCol="toxic", maxIter=8, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, seed=7)
    fitted = trees.fit(values.filter("fit"))
    held = fitted.transform(values.filter("not fit")).select(
        "toxic", vector_to_array("probability")[1].alias("raw_score")
    )
    curve = IsotonicRegression(labelCol="toxic", featuresCol="raw_score", predictionCol="calibrated").fit(held)
    return ToxicityModel(lexicon, PipelineModel([fitted, curve]))


def is_held_out(doc_id: Column) -> Column:
    """Rows kept out of training, to measure on: a quarter, by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def fit_on_corpus(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit on the corpus's labels, without the held-out rows."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out(F.col("doc_id")))
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    Null and empty texts get the score of a text without words.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = fit_on_corpus(spark, folder).add_score(documents, "score")
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
