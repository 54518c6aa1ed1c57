"""Language identification by a small convolutional network over bytes.

A text is cut into windows of fixed length. Filters of several widths slide over a
window's bytes, each keeps its highest response, and a softmax over the languages
follows. A document's probabilities are the mean over all its windows. The network
is trained in numpy on a bounded sample of labelled texts.

The network can only choose among the languages it was taught, and is often sure of a choice for a text in
none of them. So the letter sequences of each language are counted as well, and a text whose sequences are
much stranger to its language than those of practically all labelled texts is not in that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.llm.batches import limit_batches

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 8
UNDETERMINED = "und"
#: Windows that pass through the network at a time, so that the responses stay in the processor's cache.
CHUNK = 64
#: Hashed sequences of three bytes that are counted for each language.
SEQUENCES = 1 << 16
#: Blanks every ASCII character that is not a lower-case letter.
LETTERS = bytes(c if c > 127 or chr(c).islower() else 32 for c in range(256))
#: Letters that a text needs before its sequences weigh more than the language's average.
PRIOR = 50
#: Share of the labelled texts that count as strange. Others must be twice as far from the usual to be in no taught language.
STRANGE = 0.001


def sequences_of(text: bytes) -> np.ndarray:
    """The hashed sequence around each letter."""
    codes = np.frombuffer(b" " + text.translate(LETTERS) + b" ", np.uint8).astype(np.uint32)
    whole = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
    return (whole[codes[1:-1] != 32] * np.uint32(2654435761)) >> 16


@dataclass
class LetterHabits:
    """``logs``: by language, the log share of each sequence; ``usual``: its average in that language's own texts."""

    logs: np.ndarray
    usual: np.ndarray
    least: float = 0.0

    def familiarity(self, text: bytes, language: int) -> float:
        """How usual the text's sequences are in the language; from 0, it may be in that language."""
        own = self.logs[language].take(sequences_of(text))
        return float((own - self.usual[language]).sum() / (len(own) + PRIOR)) - self.least


def count_habits(texts: list[bytes], labels: np.ndarray, languages: int) -> LetterHabits:
    counts = np.zeros((languages, SEQUENCES))
    for text, label in zip(texts, labels.tolist(), strict=True):
        counts[label] += np.bincount(sequences_of(text), minlength=SEQUENCES)
    logs = np.log((counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True))
    return LetterHabits(logs.astype(np.float32), (counts * logs).sum(axis=1) / np.maximum(1, counts.sum(axis=1)))


def learn_habits(texts: list[bytes], labels: list[str]) -> LetterHabits:
    """Count all texts. The limit comes from each half of them, judged by the habits of the other half."""
    languages, targets = np.unique(np.array(labels, dtype=str), return_inverse=True)
    found = []
    for half in (0, 1):
        habits = count_habits(texts[half::2], targets[half::2], len(languages))
        found += [habits.familiarity(text, label) for text, label in zip(texts[1 - half::2], targets[1 - half::2].tolist(), strict=True)]
    habits = count_habits(texts, targets, len(languages))
    habits.least = 2 * float(np.quantile(found, STRANGE, method="lower"))
    return habits


@dataclass
class ByteNetwork:
    """``filters``: one table per width, from place and byte to the filters' weights."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    shift: np.ndarray
    habits: LetterHabits | None = None

    def slide(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """By width, every filter's response at every place of each window."""
        for table in self.filters:
            size = windows.shape[1] - len(table) + 1
            total = table[0].take(windows[:, :size], axis=0, mode="clip")
            for i in range(1, len(table)):
                total += table[i].take(windows[:, i:i + size], axis=0, mode="clip")
            yield total

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest response in each window and where it begins."""
        best, places = [], []
        for total in self.slide(windows):
            places.append(total.argmax(axis=1))
            best.append(np.take_along_axis(total, places[-1][:, None], axis=1)[:, 0])
        return np.concatenate(best, axis=1) + self.bias, np.concatenate(places, axis=1)

    def highest(self, windows: np.ndarray) -> np.ndarray:
        """The responses alone, which is quicker."""
        return np.concatenate([total.max(axis=1) for total in self.slide(windows)], axis=1) + self.bias

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        hidden = [self.highest(windows[i:i + CHUNK]) for i in range(0, len(windows), CHUNK)]
        return softmax(np.maximum(np.concatenate(hidden), 0) @ self.weights + self.shift)


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, the last of each filled up with zeros, and how many each text has."""
    counts = np.array([max(1, -(-len(text) // WINDOW)) for text in texts])
    padded = b"".join(text.ljust(count * WINDOW, b"\0") for text, count in zip(texts, counts.tolist(), strict=True))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), counts


def train(texts: list[bytes], labels: list[str], epochs: int = 3, seed: int = 0) -> ByteNetwork:
    """Fit the network by Adam on all windows of the texts."""
    draw = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows, counts = cut_windows(texts)
    targets = np.repeat(np.searchsorted(languages, labels), counts)
    weight = 1 / np.bincount(targets, minlength=len(languages))[targets]
    weight *= len(targets) / weight.sum()
    wide = FILTERS * len(WIDTHS)
    model = ByteNetwork(
        languages, [draw.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS], np.zeros(wide, np.float32),
        draw.normal(0, 0.3, (wide, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    values = [*model.filters, model.bias, model.weights, model.shift]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        shuffled = draw.permutation(len(windows))
        for part in np.array_split(shuffled, max(1, len(shuffled) // 128)):
            raw, places = model.responses(windows[part])
            hidden = np.maximum(raw, 0)
            error = softmax(hidden @ model.weights + model.shift)
            error[np.arange(len(part)), targets[part]] -= 1
            error *= (weight[part] / len(part))[:, None]
            back = (error @ model.weights.T * (raw > 0)).astype(np.float32)
            gradients = []
            for k, table in enumerate(model.filters):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                gradient = np.zeros_like(table)
                for i in range(len(table)):
                    byte = np.take_along_axis(windows[part], places[:, own] + i, axis=1)
                    np.add.at(gradient[i], (byte, np.arange(FILTERS)[None, :]), back[:, own])
                gradients.append(gradient)
            gradients += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for value, gradient, mean, square in zip(values, gradients, means, squares, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient * gradient - square)
                value -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def sample_by_label(rows: DataFrame, label: str, per_label: int, id_col: str) -> DataFrame:
    """At most ``per_label`` rows of each label, chosen by a hash of the id. The labels are
    counted first, so that only about twice that many rows are ever gathered."""
    rows = rows.where(F.col(label).isNotNull())
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    keep = F.lit(False)
    for row in rows.groupBy(label).count().collect():
        keep = keep | ((F.col(label) == F.lit(row[0])) & (draw < 2 * per_label / row[1]))
    number = F.row_number().over(Window.partitionBy(label).orderBy(draw))
    return rows.where(keep).withColumn("__number", number).where(F.col("__number") <= per_label).drop("__number")


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    per_language: int = 600) -> ByteNetwork | None:
    """Train on at most ``per_language`` whole texts of each language. None without labelled texts."""
    texts = labelled.select(id_col, lang_col, F.lower(text_col).alias("__text")).where(
        F.col("__text").rlike(r"\p{L}"))
    rows = sample_by_label(texts, lang_col, per_language, id_col).select(lang_col, "__text").collect()
    rows.sort(key=tuple)
    if not rows:
        return None
    samples, labels = [row[1].encode() for row in rows], [row[0] for row in rows]
    model = train(samples, labels)
    model.habits = learn_habits(samples, labels)
    return model


def _predicted(batches: Iterator[pa.RecordBatch], model: ByteNetwork) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, scores, familiar = [], [], []
        texts = batch["text"].to_pylist()
        known = [text for text in texts if text is not None]
        if known:
            windows, counts = cut_windows(known)
            sums = np.add.reduceat(model.probabilities(windows), np.cumsum(counts) - counts, axis=0)
            means = iter(sums / counts[:, None])
        for text in texts:
            mean = None if text is None else next(means)
            languages.append(UNDETERMINED if mean is None else model.languages[mean.argmax()])
            scores.append(0.0 if mean is None else min(1.0, float(mean.max())))
            familiar.append(mean is not None and (model.habits is None or model.habits.familiarity(text, int(mean.argmax())) >= 0))
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(familiar, pa.bool_())],
            ["row", "lang_pred", "score", "familiar"])


def identify_languages(docs: DataFrame, model: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """``row`` (the whole input row), ``lang_pred``, ``score``, the network's probability for it, and
    ``familiar``: false if the text is written unlike the labelled texts of that language.

    Texts that are null or have no letter, and all texts if there is no model, get ``und`` and 0.
    Case does not matter. Only the text is read to predict.
    """
    text = F.when(F.col(text_col).rlike(r"\p{L}"), F.encode(F.lower(text_col), "UTF-8"))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"))
    if model is None:
        return rows.select("row", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("familiar"))
    limit_batches(docs.sparkSession)
    schema = rows.select("row").schema.add("lang_pred", "string").add("score", "double").add("familiar", "boolean")
    return rows.mapInArrow(lambda batches: _predicted(batches, model), schema)


def keep_identified(docs: DataFrame, model: ByteNetwork | None, text_col: str = "text", least: float = 0.0,
                    taught_only: bool = False) -> DataFrame:
    """``docs`` without texts that have no language or whose score is below ``least``; with ``taught_only``
    also without texts in languages that the model was not taught, and letters in no language."""
    found = identify_languages(docs, model, text_col)
    if taught_only:
        found = found.where("familiar")
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)).select("row.*")
