"""Language identification: multinomial logistic regression on character n-grams.

Runs of one to three characters are hashed into buckets, weighted by TF-IDF and
scaled to length one. How many documents hold a bucket is counted over all rows
that may be learned from. The weights are fitted on a sample of bounded size with
follow-the-regularised-leader, whose elastic-net penalty leaves most of them zero;
a part of the sample is set aside to find the temperature at which the predicted
probabilities fit best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import materialize

UNDETERMINED = "und"
BUCKETS = 1 << 15
SAMPLE_ROWS = 3000
_BLOCK = 1 << 20

# Of ASCII only letters tell languages apart; the rest counts as a space.
_ASCII = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket's runs of one to three characters occur in the whole text."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for k in range(0, len(codes), _BLOCK):
        block = codes[max(k - 2, 0) : k + _BLOCK]
        block = np.where(block < 128, _ASCII[block & 127], block)
        again = min(k, 2)  # characters of the block before, whose own runs are counted
        two = block[:-1] * np.uint32(0x01000193) + block[1:]
        three = two[:-1] * np.uint32(0x01000193) + block[2:]
        runs = np.concatenate([block[again:], two[max(again - 1, 0) :], three])
        counts += np.bincount((runs * np.uint32(0x9E3779B1)) >> np.uint32(17), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """``weights`` has a row for each language; its last column is the bias."""

    languages: list[str]
    weights: np.ndarray
    rarity: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        counts = gram_counts(text)
        at = np.flatnonzero(counts)
        values = np.log1p(counts[at]) * self.rarity[at]
        return at, values / max(np.sqrt(values @ values), 1e-12)

    def probabilities(self, text: str) -> np.ndarray:
        at, values = self.features(text)
        return _softmax((self.weights[:, at] @ values + self.weights[:, -1]) / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        """A language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        p = self.probabilities(text)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def _follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray, int]],
    languages: int,
    epochs: int = 3,
    rate: float = 2.0,
    l1: float = 0.02,
    l2: float = 0.01,
) -> np.ndarray:
    """Weights after each row in turn moved the leader; ``rows`` are features and the language's number."""
    total = np.zeros((languages, BUCKETS + 1))  # gradients, less what the weights moved by
    squares = np.zeros_like(total)

    def leader(at: np.ndarray) -> np.ndarray:
        z = total[:, at]
        slope = (1 + np.sqrt(squares[:, at])) / rate + l2
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / slope

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            at, values, language = rows[k]
            at, values = np.r_[at, BUCKETS], np.r_[values, 0.1]
            weights = leader(at)
            error = _softmax(weights @ values)
            error[language] -= 1
            gradient = np.outer(error, values)
            before = squares[:, at]
            after = before + gradient**2
            total[:, at] += gradient - (np.sqrt(after) - np.sqrt(before)) / rate * weights
            squares[:, at] = after
    weights = leader(np.arange(BUCKETS + 1))
    weights[:, -1] *= 0.1
    return weights


def _best_temperature(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]]) -> float:
    """The temperature under which ``rows`` are likeliest, had one more row of each language been wrong."""
    scores = [(model.weights[:, at] @ values + model.weights[:, -1], y) for at, values, y in rows]
    doubt = 1 / (len(rows) + 2)

    def loss(temperature: float) -> float:
        logs = [(np.log(np.maximum(_softmax(s / temperature), 1e-300)), y) for s, y in scores]
        return -sum((1 - doubt) * log[y] + doubt * log.mean() for log, y in logs)

    return float(min(np.geomspace(0.05, 5, 60), key=loss))


def _document_counts(docs: DataFrame) -> tuple[np.ndarray, int]:
    """For each bucket the number of texts that hold it, and the number of all texts."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                held[:-1] += gram_counts(text.as_py()) > 0
                held[-1] += 1
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["bucket", "docs"])

    counts = docs.select("text").mapInArrow(of_batches, "bucket long, docs long")
    held = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("docs")).collect():  # BUCKETS rows at most
        held[bucket] = n
    return held[:-1], int(held[-1])


def fit(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model of the languages in ``docs(text, lang)``; rows without either teach nothing.

    Document counts cover all rows. The weights are fitted on about ``sample_rows``
    different texts, as many of each language as there are, chosen by their hash.
    Without a usable row the model knows no language.
    """
    docs = docs.select("text", "lang").dropna()
    per_language = docs.groupBy("lang").count().collect()
    languages = sorted(row["lang"] for row in per_language)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS + 1)), np.ones(BUCKETS))
    held, texts = _document_counts(docs)
    model = LanguageModel(languages, np.zeros((len(languages), BUCKETS + 1)), np.log((1 + texts) / (1 + held)) + 0.1)

    share = {row["lang"]: min(1.0, sample_rows / len(languages) / row["count"]) for row in per_language}
    shares = docs.sparkSession.createDataFrame(list(share.items()), "lang string, share double")
    draw = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1_000_003)) / 1_000_003
    sample = (
        docs.join(F.broadcast(shares), "lang")
        .where(draw < F.col("share"))
        .groupBy("lang", F.xxhash64("text").alias("key"))
        .agg(F.first("text").alias("text"))
    )

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [model.features(text.as_py()) for text in batch.column("text")]
            columns = [batch.column("key"), batch.column("lang")]
            columns.append(pa.array([at.astype(np.uint16).tobytes() for at, _ in rows], pa.binary()))
            columns.append(pa.array([v.astype(np.float32).tobytes() for _, v in rows], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["key", "lang", "at", "value"])

    rows = materialize(sample.mapInArrow(featured, "key long, lang string, at binary, value binary"))
    rows = sorted(rows.collect(), key=lambda r: (r["key"], r["lang"]))
    unpacked = lambda r: (np.frombuffer(r["at"], np.uint16).astype(np.int64), np.frombuffer(r["value"], np.float32))
    rows = [(*unpacked(r), languages.index(r["lang"])) for r in rows]
    aside = rows[::5] if len(rows) >= 50 else rows
    model.weights = _follow_the_leader([r for k, r in enumerate(rows) if k % 5 or len(rows) < 50], len(languages))
    model.temperature = _best_temperature(model, aside)
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability, from the whole text alone.

    Texts that are null or have no letter are ``und`` with score 0. Columns that
    already have these names are replaced.
    """
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            found = [model.predict(text.as_py()) for text in texts]
            columns = [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*others, "lang_pred", "score"])

    rows = docs.select(*others)
    schema = rows.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rows.mapInArrow(of_batches, schema)
