"""Language identification by sparse multinomial logistic regression.

Texts are described by TF-IDF weights of their character n-grams, hashed into a
fixed number of features. The model is trained with the follow-the-regularised-
leader method and elastic-net penalties, which leave most weights at zero, and a
temperature fitted on examples of its own makes its scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linger.llm.text_hashes import constants, text_slices
from linger.sources.tables import read_table

FEATURE_BITS = 15
NGRAMS = (1, 2, 3)

# Different labelled texts of each language used for training, drawn by a hash of the row.
EXAMPLES = 1000

# Share of them that the temperature is fitted on.
CALIBRATION = 0.2

UNKNOWN = "und"

_FACTORS = constants(sum(NGRAMS), 5) | np.uint64(1)


def _folded() -> np.ndarray:
    """Code points below 0x250 in lower case; ASCII that is no letter counts as a space."""
    table = np.arange(0x250, dtype=np.uint64)
    for i in range(0x250):
        low = chr(i).lower()
        table[i] = ord(low) if len(low) == 1 else i
        if i < 0x80 and not chr(i).isalpha():
            table[i] = 0x20
    return table


_FOLDED = _folded()


def _features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ascending features of each text and how often each occurs."""
    for _, _, data, bounds in text_slices(column):
        places = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=places[1:])
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), np.uint32)
        points = np.where(points < 0x250, _FOLDED[np.minimum(points, 0x24F)], points).astype(np.uint64)
        grams, used = [], 0
        for n in NGRAMS:
            total = np.full(max(0, len(points) - n + 1), n, np.uint64)
            for k in range(n):
                total += points[k : len(points) - n + 1 + k] * _FACTORS[used + k]
            total ^= total >> np.uint64(29)
            grams.append(((total * _FACTORS[0]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
            used += n
        for a, b in zip(places[bounds[:-1]], places[bounds[1:]]):
            own = np.concatenate([g[a : max(a, b - n + 1)] for n, g in zip(NGRAMS, grams)])
            counts = np.bincount(own, minlength=1 << FEATURE_BITS)
            seen = np.flatnonzero(counts)
            yield seen, counts[seen]


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << FEATURE_BITS, np.int64)
    for batch in batches:
        for seen, _ in _features(batch.column(0)):
            total[seen] += 1
    seen = np.flatnonzero(total)
    yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["feature", "documents"])


def _weighted(seen: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = np.log1p(counts) * idf[seen]
    return values / max(np.sqrt(values @ values), 1e-12)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, seen: np.ndarray, counts: np.ndarray) -> np.ndarray:
        logits = self.weights[:, seen] @ _weighted(seen, counts, self.idf) / self.temperature
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()


def fit_weights(
    examples: list[tuple[int, np.ndarray, np.ndarray]],
    classes: int,
    features: int,
    epochs: int = 3,
    rate: float = 1.0,
    smoothing: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
) -> np.ndarray:
    """Weights (class, feature) learnt from (class, feature numbers, values) examples, one at a time."""
    z, n = np.zeros((classes, features)), np.zeros((classes, features))

    def weights(at):
        pull = np.sign(z[:, at]) * np.maximum(np.abs(z[:, at]) - l1, 0)
        return -pull / ((smoothing + np.sqrt(n[:, at])) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            label, at, values = examples[i]
            w = weights(at)
            logits = w @ values
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[label] -= 1
            gradient = np.outer(p, values)
            squares = gradient**2
            z[:, at] += gradient - (np.sqrt(n[:, at] + squares) - np.sqrt(n[:, at])) / rate * w
            n[:, at] += squares
    return weights(slice(None))


def _fit_temperature(model: LanguageModel, examples: list[tuple[int, np.ndarray, np.ndarray]]) -> float:
    """The temperature under which held-back examples are most likely."""
    if not examples:
        return 1.0
    logits = np.stack([model.weights[:, at] @ values for _, at, values in examples])
    labels = np.array([x[0] for x in examples])

    def loss(temperature):
        scaled = logits / temperature
        top = scaled.max(1, keepdims=True)
        return np.mean(np.log(np.exp(scaled - top).sum(1)) + top[:, 0] - scaled[np.arange(len(labels)), labels])

    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def drawn_examples(labelled: DataFrame, texts: dict[str, int]) -> DataFrame:
    """(lang, text, place) of about ``EXAMPLES`` texts a language, each once; ``texts`` counts the different ones."""
    span = 1 << 30
    share = F.element_at(F.create_map(*(F.lit(x) for k, n in texts.items() for x in (k, int(min(1, EXAMPLES / n) * span)))), F.col("lang"))
    place = F.pmod(F.col("row"), F.lit(span))
    drawn = labelled.withColumn("row", F.xxhash64("text", "lang")).where(place < share)
    return drawn.groupBy("lang", "row").agg(F.first("text").alias("text")).select("lang", "text", place.alias("place"))


def train_language_model(labelled: DataFrame) -> LanguageModel | None:
    """A model of the languages in ``labelled(text, lang)``; None if no row has both.

    Document frequencies cover every row. The classifier itself is fitted on about
    ``EXAMPLES`` different texts of each language.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    counts = F.count("*").alias("rows"), F.count_distinct(F.xxhash64("text", "lang")).alias("texts")
    sizes = {r.lang: r for r in labelled.groupBy("lang").agg(*counts).collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    idf = np.zeros(1 << FEATURE_BITS)
    counted = labelled.select("text").mapInArrow(_document_frequencies, "feature long, documents long")
    for feature, documents in counted.groupBy("feature").agg(F.sum("documents")).collect():
        idf[feature] = np.log((1 + sum(r.rows for r in sizes.values())) / (1 + documents)) + 1

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_features(batch.column(1)))
            lists = [pa.array([f[i] for f in found], pa.list_(pa.int32())) for i in (0, 1)]
            yield pa.record_batch([batch.column(0), *lists, batch.column(2)], names=["lang", "features", "counts", "place"])

    chosen = drawn_examples(labelled, {lang: r.texts for lang, r in sizes.items()})
    sample = chosen.mapInArrow(describe, "lang string, features array<int>, counts array<int>, place long")
    examples: tuple[list, list] = ([], [])
    for lang, features, counts, at in sorted(sample.collect(), key=lambda r: (r.place, r.lang)):
        seen, many = np.array(features, np.int64), np.array(counts, np.int64)
        held_back = at * 2654435761 % 1000 < 1000 * CALIBRATION
        examples[held_back].append((languages.index(lang), seen, _weighted(seen, many, idf)))
    model = LanguageModel(languages, idf, fit_weights(examples[0], len(languages), 1 << FEATURE_BITS))
    model.temperature = _fit_temperature(model, examples[1])
    return model


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs(text, ...)`` with ``lang_pred`` and ``score``, the probability of that language.

    Only ``text`` is looked at. Without any letter in it, or without a model, the
    language is ``und`` and the score 0. Columns named like the new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    columns = docs.columns
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(model is not None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predicted, scores = [], []
            texts = batch.column(len(columns))
            for known, (seen, counts) in zip(pc.is_valid(texts).to_pylist(), _features(texts)):
                p = model.scores(seen, counts) if known else np.zeros(1)
                predicted.append(model.languages[int(p.argmax())] if known else UNKNOWN)
                scores.append(float(p.max()))
            new = [pa.array(predicted, pa.string()), pa.array(scores, pa.float64())]
            yield pa.record_batch([*batch.columns[:-1], *new], names=[*columns, "lang_pred", "score"])

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.select("*", F.when(lettered, F.col("text")).alias("__text")).mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every stored document, by a model that never saw the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs.where(~held_out).select("text", "lang"))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_language(texts, model).select("doc_id", "held_out", "lang_pred", "score")
