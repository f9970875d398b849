"""Tell a text's language from its character n-grams.

Sparse multinomial logistic regression on hashed TF-IDF counts of character
1- to 3-grams. Document frequencies are counted over every labelled text.
The weights are fitted on a bounded sample of labelled rows with
follow-the-regularised-leader steps, whose elastic-net penalty leaves most
weights at zero, and a temperature fitted on held-back rows of the sample
makes the scores calibrated probabilities.

Texts that are null or without any letter are ``und`` with score 0, as is
every text when no labelled row exists. Rows are judged one by one, repeated
ones alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letralake.llm.columns import packed, unpacked

BUCKETS = 2 ** 15
# Distinct texts per language that weights and temperature are fitted on, about.
SAMPLE_PER_LANGUAGE = 1500
UNKNOWN = "und"
# Characters looked at together: bounds memory for very long texts.
SLICE = 1_000_000

ALPHA, BETA, L1, L2, EPOCHS = 0.5, 1.0, 0.02, 0.001, 4


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # buckets x languages, times the inverse document frequency
    bias: np.ndarray
    idf: np.ndarray
    temperature: float


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams occur in the text."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), SLICE):
        # Two characters more, for the n-grams that reach into the next slice.
        part = text[at:at + SLICE + 2].lower()
        chars = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        size = min(len(chars), SLICE) if at + SLICE < len(text) else len(chars)
        gram = chars
        for n in (1, 2, 3):
            if n > 1:
                gram = gram[:-1] * np.uint32(0x9E3779B1) + chars[n - 1:]
            own = gram[:size] * np.uint32(0x85EBCA6B) + np.uint32(n)
            own = (own ^ own >> np.uint32(15)) * np.uint32(0xC2B2AE35)
            counts += np.bincount(own >> np.uint32(17), minlength=BUCKETS)
    return counts


def _features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets in use and their TF-IDF values, of length 1 together."""
    counts = ngram_counts(text)
    used = np.flatnonzero(counts)
    values = (1 + np.log(counts[used])) * idf[used]
    return used, values / max(np.sqrt(values @ values), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
                classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Follow-the-regularised-leader over the rows; the last bucket is the bias."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def leader(at: np.ndarray) -> np.ndarray:
        zs = z[at]
        w = -(zs - np.sign(zs) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        return np.where(np.abs(zs) <= L1, 0.0, w)

    order = np.random.default_rng(11)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            used, values = rows[i]
            at, x = np.append(used, BUCKETS), np.append(values, 1.0)
            w = leader(at)
            error = _softmax(x @ w)
            error[labels[i]] -= 1
            g = x[:, None] * error
            sigma = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA
            z[at] += g - sigma * w
            n[at] += g * g
    w = leader(np.arange(BUCKETS + 1))
    return w[:-1], w[-1]


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the held-back labels are likeliest."""
    if not len(labels):
        return 1.0
    rows = np.arange(len(labels))
    grid = np.exp(np.linspace(np.log(0.02), np.log(20), 200))
    loss = [-np.log(np.maximum(_softmax(scores / t)[rows, labels], 1e-300)).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def _document_frequencies(labelled: DataFrame) -> tuple[np.ndarray, int]:
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, docs = np.zeros(BUCKETS, np.int64), 0
        for part in parts:
            for text in part["text"]:
                seen += ngram_counts(text) > 0
                docs += 1
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": np.append(used, -1), "n": np.append(seen[used], docs)})

    rows = (labelled.select("text").mapInPandas(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    n = dict(zip(rows["bucket"], rows["n"]))
    docs = int(n.pop(-1, 0))
    df = np.zeros(BUCKETS)
    df[list(n)] = list(n.values())
    return df, docs


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model on rows with a text and a language; None if there are none."""
    rows = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .where(F.col("lang").isNotNull() & has_letter(F.col("text"))))
    # Distinct texts, as the sample holds copies once.
    sizes = {r["lang"]: r["n"] for r in
             rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    df, docs = _document_frequencies(rows)
    idf = np.log((1 + docs) / (1 + df)) + 1

    # Rows with the lowest hashes of each language, about as many as wanted.
    share = F.create_map(*[F.lit(x) for lang in languages
                           for x in (lang, min(1.0, sample_per_language / sizes[lang]))])
    place = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(2 ** 53))
    sample = rows.where(place < share[F.col("lang")]).distinct()  # copies share a hash

    def fit(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features, labels = [], []
        for part in parts:
            features += [_features(t, idf) for t in part["text"]]
            labels += [languages.index(x) for x in part["lang"]]
        if not labels:
            return
        # The order must not depend on how Spark delivers the rows.
        order = sorted(range(len(labels)), key=lambda i: (labels[i], features[i][1].tobytes()))
        features, labels = [features[i] for i in order], np.array(labels)[order]
        back = np.arange(len(labels)) % 5 == 4
        w, b = fit_weights([f for f, x in zip(features, back) if not x], labels[~back], len(languages))
        scores = [v @ w[u] + b for (u, v), x in zip(features, back) if x]
        t = fit_temperature(np.array(scores), labels[back])
        yield pd.DataFrame({"weights": [w.astype(np.float32).tobytes()], "bias": [b.tobytes()],
                            "temperature": [t]})

    # The sample is bounded, so one task can hold it.
    row = sample.repartition(1).mapInPandas(fit, "weights binary, bias binary, temperature double").first()
    weights = np.frombuffer(row["weights"], np.float32).reshape(BUCKETS, len(languages))
    return LanguageModel(languages, weights, np.frombuffer(row["bias"]), idf, row["temperature"])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are
    replaced. The text alone decides."""
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        m = shared.value
        out = []
        for text in texts:
            if text is None:
                out.append((UNKNOWN, 0.0))
                continue
            used, values = _features(text, m.idf)
            p = _softmax((values @ m.weights[used] + m.bias) / m.temperature)
            best = int(p.argmax())
            out.append((m.languages[best], min(1.0, float(p[best]))))
        return pd.DataFrame(out, columns=["lang", "score"])

    text = F.col("row")[text_col]
    # Marked so that a later filter on the result doesn't run the model again.
    judged = judge.asNondeterministic()(F.when(has_letter(text), text))
    return packed(docs).select("row", judged.alias("judged")).select(
        *unpacked(docs.columns), F.col("judged.lang").alias("lang_pred"), "judged.score")
