"""Toxicity by a support vector machine on a gap-weighted subsequence kernel.

The kernel compares two words by the three-letter subsequences they share; letters
may lie apart, at a discount for each letter left out. What is no letter takes up no room: any run of it
between two letters costs one small discount. An insult with characters inserted, or with dots, dashes
or spaces between all its letters, therefore stays close to the insult itself. The machine works in
the space of a few landmark words (Nyström). Labels are given for texts, not for words, so
training goes back and forth: it takes each toxic text's most telling word as the toxic
one, and each clean text's as a clean one. A text scores as its highest word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.llm.langid import sample_by_label

#: Letter codes: 0 white space, 1 to 26 for a-z, then other letters by code point; GAP is any other character.
GAP, OTHER, CODES = 27, 28, 40
#: Weight of a subsequence for each letter that it leaves out, and for each run of other characters in it.
DECAY, SPLIT = 0.85, 0.95
#: Added to the code of a letter that other characters separate from the letter before it in its word.
APART = 64
LANDMARKS = 256
#: Characters scored at a time.
CHUNK = 1 << 20


def _code_table() -> np.ndarray:
    table = np.full(1 << 16, GAP, np.int32)
    for code in range(1 << 16):
        character = chr(code)
        if "a" <= character <= "z":
            table[code] = code - 96
        elif character.isspace():
            table[code] = 0
        elif character.isalpha():
            table[code] = OTHER + code % (CODES - OTHER)
    return table


CODE_OF = _code_table()


def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all texts' words, each word between zeros, and where each text begins.
    White space between single letters does not end a word, so spaced-out words stay whole."""
    joined = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
    codes = CODE_OF[np.minimum(joined, len(CODE_OF) - 1)]
    places = np.flatnonzero((codes != 0) & (codes != GAP))
    bounds = np.cumsum([0] + [len(text) for text in texts])
    firsts = np.searchsorted(places, bounds[:-1])  # number of each text's first letter
    letters, spaces = codes[places], np.cumsum(codes == 0, dtype=np.int32)[places]
    # By letter, what stands before it; one more entry for the end.
    other, ends = np.zeros(len(letters) + 1, bool), np.zeros(len(letters) + 1, bool)
    ends[firsts], ends[-1] = True, True
    spaced = ends.copy()
    spaced[1:-1] |= np.diff(spaces) > 0
    other[1:-1] = np.diff(places) > 1
    single = spaced[:-1] & spaced[1:]
    # No word has the same letter three times in a row, so "a a a a" is no spelled-out word.
    single[1:-1] &= (letters[1:-1] != letters[:-2]) | (letters[1:-1] != letters[2:])
    spaced[1:-1] &= ends[1:-1] | ~(single[:-1] & single[1:])
    spaced = spaced[:-1]
    at = np.arange(len(letters)) + np.cumsum(spaced)
    words = np.zeros((int(at[-1]) if len(at) else 0) + 6, np.int32)
    words[at] = letters + APART * (other[:-1] & ~spaced)
    return words, np.r_[at, len(words)][firsts]


def subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By offsets: places where a subsequence begins and ends within a word, its number and its weight."""
    clear, letters = codes != 0, codes % APART
    runs = np.cumsum(codes >= APART, dtype=np.int32)
    split = np.float32(SPLIT) ** np.arange(5, dtype=np.float32)
    reach = clear[:-1] & clear[1:]
    for b in range(2, 5):
        reach = reach[:len(codes) - b] & clear[b:]
        first = letters[:len(codes) - b] * (CODES * CODES)
        weight = split[runs[b:] - runs[:-b]] * np.float32(DECAY ** (b - 2))
        for a in range(1, b):
            yield reach, first + letters[a:len(codes) - b + a] * CODES + letters[b:], weight


@dataclass
class SubsequenceMachine:
    """``weights``: the support vectors' subsequences summed up, which gives the same
    decision as the kernel with every landmark. ``slope`` and ``shift`` turn it into a probability."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def words(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word begins and its decision value."""
        total = np.zeros(len(codes), np.float32)
        for reach, number, weight in subsequences(codes):
            total[:len(number)] += self.weights.take(number, mode="clip") * (reach * weight)
        begins = np.flatnonzero((codes[1:] != 0) & (codes[:-1] == 0)) + 1
        return begins, np.add.reduceat(total, begins) + self.bias if len(begins) else np.empty(0)

    def highest(self, texts: list[str]) -> tuple[np.ndarray, list[str]]:
        """Each text's highest decision value, and the codes of that word as text; -1 and nothing without words."""
        values, words = np.full(len(texts), -1.0), [""] * len(texts)
        codes, starts = encode(texts)
        begins, scores = self.words(codes)
        owner = np.searchsorted(starts, begins, side="right") - 1
        order = np.lexsort((scores, owner))
        last = order[np.flatnonzero(np.r_[owner[order][1:] != owner[order][:-1], True])] if len(order) else order
        ends = np.flatnonzero((codes[1:] == 0) & (codes[:-1] != 0)) + 1
        letters = codes.astype(np.uint8).tobytes().decode("latin-1")
        for i in last:
            values[owner[i]], words[owner[i]] = scores[i], letters[begins[i]:ends[i]]
        return values, words

    def decisions(self, texts: list[str]) -> np.ndarray:
        codes, starts = encode(texts)
        begins, scores = self.words(codes)
        values = np.full(len(texts), -1.0)
        if len(begins):
            owner = np.searchsorted(starts, begins, side="right") - 1
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            values[owner[first]] = np.maximum.reduceat(scores, first)
        return values

    def probabilities(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.decisions(texts) + self.shift, -50, 50)))


def vectors_of(words: list[str]) -> np.ndarray:
    """Weighted counts of the words' subsequences, a row for each; a word is a string of letter codes."""
    vectors = np.zeros((len(words), CODES ** 3), np.float32)
    for row, word in enumerate(words):
        codes = np.frombuffer((word + "\0" * 4).encode("latin-1"), np.uint8).astype(np.int32)
        for reach, number, weight in subsequences(codes):
            np.add.at(vectors[row], number[reach], weight[reach])
    return vectors


def compare(words: list[str], landmarks: np.ndarray) -> np.ndarray:
    """The kernel between words and landmarks, without the words' own long vectors."""
    codes = np.frombuffer(("\0".join(words) + "\0" * 4).encode("latin-1"), np.uint8).astype(np.int32)
    begins = np.cumsum([0] + [len(word) + 1 for word in words])[:-1]
    total, by_number = np.zeros((len(codes), len(landmarks)), np.float32), np.ascontiguousarray(landmarks.T)
    for reach, number, weight in subsequences(codes):
        at = np.flatnonzero(reach)
        total[at] += by_number[number[at]] * weight[at, None]
    return np.add.reduceat(total, begins, axis=0)


def _fit(toxic: list[str], clean: list[str], weights: np.ndarray, landmarks: np.ndarray) -> SubsequenceMachine:
    """A linear machine with squared hinge loss in the landmarks' space."""
    kernel = landmarks @ landmarks.T
    values, vectors = np.linalg.eigh(kernel + 1e-3 * np.eye(len(kernel)))
    to_space = vectors / np.sqrt(np.maximum(values, 1e-3))
    parts = [compare(part, landmarks) for part in _in_parts(toxic + clean, 1000)]
    points = np.c_[np.concatenate(parts) @ to_space, np.ones(len(toxic) + len(clean))]
    labels = np.r_[np.ones(len(toxic)), -np.ones(len(clean))]
    solution = np.zeros(points.shape[1])
    for _ in range(30):
        near = labels * (points @ solution) < 1
        own, cost = points[near], weights[near][:, None]
        ridge = np.eye(len(solution)) * 0.02
        solution = np.linalg.solve(ridge + own.T @ (cost * own), own.T @ (cost[:, 0] * labels[near]))
    return SubsequenceMachine((landmarks.T @ (to_space @ solution[:-1])).astype(np.float32), float(solution[-1]))


def _in_parts(items: list, size: int) -> Iterator[list]:
    for i in range(0, len(items), size):
        yield items[i:i + size]


def _apart(letters: str) -> str:
    return "".join(chr(ord(letter) % APART + APART) for letter in letters)


def _stretched(word: str) -> list[str]:
    """The word with characters put in its middle and with some between all letters."""
    half = len(word) // 2
    return [word[:half] + _apart(word[half:half + 1]) + word[half + 1:], word[:1] + _apart(word[1:])]


def train(texts: list[str], labels: list[int], rounds: int = 3, seed: int = 0) -> SubsequenceMachine:
    """Fit the machine to lower-case texts labelled 1 (toxic) or 0. Copies count once."""
    draw = np.random.default_rng(seed)
    texts, labels = zip(*sorted(dict(zip(texts, labels, strict=True)).items()), strict=True)
    labels = np.array(labels)
    words = []
    for text in texts:
        codes = encode([text])[0].astype(np.uint8).tobytes().decode("latin-1")
        words.append(sorted({word for word in codes.split("\0") if len(word) > 2}))
    counts = [Counter(word for own, label in zip(words, labels, strict=True) if label == k for word in own) for k in (0, 1)]
    rate = {word: n / (counts[0][word] * 5 + 1) for word, n in counts[1].items()}
    toxic_words = [own for own, label in zip(words, labels, strict=True) if label == 1 and own]
    often = max(3, len(toxic_words) // 50)
    witness = [word for own in toxic_words for word in own if counts[1][word] >= often and counts[0][word] == 0]
    witness = witness or [max(own, key=lambda w: (rate[w], w)) for own in toxic_words]
    common = sorted(counts[0], key=lambda w: (-counts[0][w], w))
    rare = common[2000:]
    clean = common[:2000] + [rare[i] for i in draw.permutation(len(rare))[:4000]]
    for turn in range(rounds):
        toxic = Counter(witness)
        chosen = sorted(toxic, key=lambda w: (-toxic[w], w))
        landmarks = chosen[:LANDMARKS // 2]
        landmarks += [clean[i] for i in draw.permutation(len(clean))[:LANDMARKS - len(landmarks)]]
        stretched = [other for word in chosen for other in _stretched(word)]
        weights = np.array([toxic[w] ** 0.5 for w in chosen] + [2.0] * len(stretched) + [1.0] * len(clean))
        machine = _fit(chosen + stretched, clean, weights, vectors_of(landmarks))
        values, best = machine.highest(texts)
        known = set(clean)
        clean += sorted({word for word, label in zip(best, labels, strict=True) if label == 0 and word} - known)
        if turn + 1 < rounds:
            found = [word for word, label, value in zip(best, labels, values, strict=True) if label == 1 and value > 0]
            witness += [word for word in found if counts[0][word] == 0]
    machine.slope, machine.shift = _calibrate(values, labels)
    return machine


def _calibrate(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the values, by Newton's method."""
    points, solution = np.c_[np.clip(values, -3, 3), np.ones(len(values))], np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-points @ solution))
        spread = points.T @ (points * (chance * (1 - chance))[:, None]) + 0.05 * np.eye(2)
        solution += np.linalg.solve(spread, points.T @ (labels - chance) - 0.05 * solution)
    return float(solution[0]), float(solution[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", per_label: int = 2000) -> SubsequenceMachine | None:
    """Train on at most ``per_label`` whole texts of each label (1 or 0). The labels are sampled before they
    meet the texts. None unless both occur."""
    chosen = sample_by_label(labels.select(id_col, label_col), label_col, per_label, id_col)
    texts = docs.select(id_col, F.lower(text_col).alias("__text"))
    rows = texts.join(F.broadcast(chosen), id_col).where(F.col("__text").isNotNull()).select(label_col, "__text")
    rows = sorted(map(tuple, rows.collect()))
    return train([row[1] for row in rows], [row[0] for row in rows]) if len({row[0] for row in rows}) == 2 else None


def _scored(batches: Iterator[pa.RecordBatch], model: SubsequenceMachine) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, scores, part, size = batch["text"].to_pylist(), [], [], 0
        for text in texts:
            part.append(text or "")
            size += len(part[-1])
            if size > CHUNK:
                scores.append(model.probabilities(part))
                part, size = [], 0
        scores.append(model.probabilities(part) if part else np.empty(0))
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(np.concatenate(scores), pa.float64())], ["row", "score"])


def score_toxicity(docs: DataFrame, model: SubsequenceMachine | None, text_col: str = "text") -> DataFrame:
    """``row`` (the whole input row) and ``score``, the probability that the text is toxic.

    Null and empty texts score as a text without telling words; without a model all
    texts score 0. Only the text is read to score it.
    """
    rows = docs.select(F.struct("*").alias("row"), F.lower(text_col).alias("text"))
    if model is None:
        return rows.select("row", F.lit(0.0).alias("score"))
    return rows.mapInArrow(lambda batches: _scored(batches, model), rows.select("row").schema.add("score", "double"))
