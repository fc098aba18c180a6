"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF weights of hashed character n-grams.  Weights are learned
with follow-the-regularised-leader steps under an elastic-net penalty, which
leaves most of them at zero, and a temperature fitted on rows kept aside turns
scores into probabilities that can be trusted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.llm.texts import map_texts, slices

UNDETERMINED = "und"
BUCKETS = 1 << 15
LONGEST_GRAM = 3
# Characters are turned into n-grams in pieces of this many.
PIECE = 1 << 20


def gram_counts(text: bytes | None) -> np.ndarray:
    """How often each hashed n-gram of 1 to ``LONGEST_GRAM`` characters occurs, A-Z as a-z."""
    counts = np.zeros(BUCKETS, np.int64)
    chars = np.frombuffer((text or b"").lower().decode().encode("utf-32-le"), np.uint32)
    for at in range(0, len(chars), PIECE):
        piece = chars[at:at + PIECE + LONGEST_GRAM - 1]
        grams = np.zeros(len(piece), np.uint32)
        for n in range(1, LONGEST_GRAM + 1):
            grams = grams[:len(piece) - n + 1] * np.uint32(0x01000193) + piece[n - 1:]
            mixed = (grams ^ np.uint32(n)) * np.uint32(0x9E3779B1)
            counts += np.bincount(mixed[:PIECE] >> np.uint32(32 - 15), minlength=BUCKETS)
    return counts


def features(text: bytes | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's n-grams and their TF-IDF weights, scaled to length 1."""
    counts = gram_counts(text)
    at = np.flatnonzero(counts)
    values = (1 + np.log(counts[at])) * idf[at]
    return at, values / max(np.linalg.norm(values), 1e-12)


@dataclass
class LanguageModel:
    """Weights per bucket and language; no languages if nothing was labelled."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The likeliest language and its probability; undetermined (0) without any letter."""
        if not self.languages or not any(map(str.isalpha, (text or b"").decode())):
            return UNDETERMINED, 0.0
        at, values = features(text, self.idf)
        share = softmax(values @ self.weights[at] / self.temperature)
        best = int(share.argmax())
        return self.languages[best], float(share[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int, alpha: float = 0.5,
                      beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights after FTRL-proximal steps over ``rows`` of (buckets, values, class)."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(at):
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, pull / ((beta + np.sqrt(n[at])) / alpha + l2))

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            at, values, label = rows[i]
            w = weights(at)
            error = softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            squares = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / alpha * w
            n[at] = squares
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature from 0.02 to 50 under which ``labels`` are likeliest."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.02, 50, 200)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def document_frequencies(docs: DataFrame, text: str) -> tuple[int, np.ndarray]:
    """Number of documents, and of those that hold each bucket's n-grams."""
    def count(batches):
        total, found = 0, np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, texts in slices(batch, text):
                for t in texts:
                    found += gram_counts(t) > 0
                total += len(texts)
        if total:
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"bucket": np.append(at, -1), "n": np.append(found[at], total)})

    rows = docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = {r.bucket: r.n for r in rows}
    return counts.pop(-1, 0), np.array([counts.get(i, 0) for i in range(BUCKETS)])


def fit(labelled: DataFrame, label: str = "lang", text: str = "text", sample_rows: int = 4_000, epochs: int = 3) -> LanguageModel:
    """A model of the languages named in ``label``; rows without a label or text are left out.

    Document frequencies cover all labelled rows.  Weights are learned from a
    sample of about ``sample_rows`` whole texts in all, as many per language
    as there are up to an equal share, chosen by a hash of the text; copies
    of a text count once.  A fifth of the sample only sets the temperature.
    """
    rows = labelled.select(F.col(label).alias("label"), F.col(text).alias("text"), F.xxhash64(text).alias("code")).where(
        F.col("label").isNotNull() & F.col("text").isNotNull())
    sizes = {r.label: r.texts for r in rows.groupBy("label").agg(F.count_distinct("code").alias("texts")).collect()}
    languages = sorted(sizes)
    total, found = document_frequencies(rows, "text")
    idf = np.log((1 + total) / (1 + found)) + 1
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0)))
    share = sample_rows / len(languages)
    chance = F.create_map(*(F.lit(x) for name in languages for x in (name, min(1.0, share / sizes[name]))))
    position = F.pmod("code", F.lit(1_000_000)) / 1_000_000
    number = {name: i for i, name in enumerate(languages)}

    def prepare():
        def derive(texts):
            made = [features(t, idf) for t in texts]
            return {"at": [a.astype(np.int32) for a, _ in made], "values": [v.astype(np.float32) for _, v in made]}
        return derive

    chosen = rows.where(position < chance[F.col("label")]).dropDuplicates(["label", "code"])
    sample = map_texts(chosen, prepare, "at array<int>, values array<float>", "text", ["label", "code"]).toPandas()
    # Steps depend on the order of rows, which a shuffle does not keep.
    ordered = sample.sort_values(["label", "code"])
    made = [(np.asarray(a), np.asarray(v, float), number[name]) for name, _, a, v in ordered.itertuples(index=False)]
    order = np.random.default_rng(0).permutation(len(made))
    aside, training = order[:len(made) // 5], order[len(made) // 5:]
    weights = follow_the_leader([made[i] for i in training], len(languages), epochs)
    scores = np.array([made[i][1] @ weights[made[i][0]] for i in aside]).reshape(-1, len(languages))
    temperature = fit_temperature(scores, np.array([made[i][2] for i in aside], int))
    return LanguageModel(languages, idf, weights, temperature)


def identify(spark: SparkSession, docs: DataFrame, training: Column, label: str = "lang", text: str = "text",
             passing: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``.

    Only rows for which ``training`` holds teach the model, and predictions
    read nothing but the text.  A null text, or one without any letter, is
    ``und`` with score 0; so are all texts if no row has a label.
    """
    model = spark.sparkContext.broadcast(fit(docs.where(training), label, text))

    def prepare():
        return lambda texts: dict(zip(("lang_pred", "score"), zip(*map(model.value.predict, texts))))

    return map_texts(docs, prepare, "lang_pred string, score double", text, passing)
