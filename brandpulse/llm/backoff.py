"""Scoring documents by a language model with stupid backoff.

The model is counted over all documents. A word is predicted from the longest run before it: a run
seen often enough scores as its share of the count of the same run without its last word. Any other
backs off, at a discount, to the run without its first word, and in the end to the last word alone.

No task holds the model. The texts are kept in chunks, as numbers of words, and each chunk asks how
often its distinct words and runs occur. These questions are dealt to parts by their hash; a part adds
up what all chunks say of a run and answers in the order in which each of them asked. So a run
takes one place in a shuffle for each chunk, however frequent it is. A run cannot repeat unless both
runs one word shorter do, so longer runs wait for those answers, and most are never asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.llm.batches import limit_batches
from brandpulse.llm.storage import stored
from brandpulse.llm.words import hash_ngrams, hash_words

#: A run with this share of all words is so frequent that smaller parts than it would be of no use: there are no more parts than that.
FREQUENT = 2 ** -20
#: Words of text for each part, which bounds what a task counts at a time; and the least number of parts.
PART_WORDS, LEAST_PARTS = 1 << 22, 64
#: ``codes`` are the hashes of distinct runs, in order, and ``n`` how often each occurs.
QUESTIONS = "part int, chunk long, length int, codes binary, n binary"
ANSWERS = "chunk long, length int, part int, n binary"


def _pack(values: np.ndarray) -> bytes:
    """Numbers with all their first bytes first, then all second ones, and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers in all values of a column, one after the other."""
    size = np.dtype(kind).itemsize
    return np.concatenate([np.empty(0, kind), *(
        np.ascontiguousarray(np.frombuffer(value.as_buffer(), np.uint8).reshape(size, -1).T).view(kind).ravel() for value in column)])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each batch: ids and numbers of words of its texts, hashes of its distinct words, and all words as places among these."""
    for batch in batches:
        split = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"].cast(pa.string())))
        words = split.flatten().dictionary_encode()
        places = words.indices.to_numpy()
        # Splitting leaves an empty word at either end of a text that has white space there.
        full = places != words.dictionary.index("").as_py()
        texts = np.repeat(np.arange(len(batch)), pc.list_value_length(split).to_numpy())[full]
        lengths = np.bincount(texts, minlength=len(batch))
        hashes = hash_words(words.dictionary.cast(pa.binary()).to_pylist())
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch["id"]), pa.array([len(texts)], pa.int64()),
             *(pa.array([_pack(values)], pa.binary()) for values in (lengths, hashes, places[full].astype(np.int32)))],
            ["ids", "n_words", "lengths", "hashes", "places"])


class Chunk:
    """``lengths`` of the texts in words, hashes of all ``words``, and the place ``at`` which each stands in its text."""

    def __init__(self, row: pa.Table) -> None:
        self.lengths = _unpack(row["lengths"], np.int64)
        self.words = _unpack(row["hashes"], np.uint64)[_unpack(row["places"], np.int32)]
        self.at = np.arange(len(self.words)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)

    def runs(self, length: int, shorter: np.ndarray | None, least_count: int) -> tuple[np.ndarray, np.ndarray]:
        """The last words of runs that may occur often enough, and the runs' hashes. ``shorter``: counts
        of the runs one word shorter by their last word, needed from three words on."""
        ends = np.flatnonzero(self.at >= length - 1)
        if length > 2:
            ends = ends[(shorter[ends] >= least_count) & (shorter[ends - 1] >= least_count)]
        return ends, hash_ngrams(self.words, length)[ends - length + 1]

    def counts(self, answers: pa.Table, least_count: int) -> list[np.ndarray]:
        """For each length that was answered, how often the run that ends with each word occurs; 0 if it was not asked for."""
        found: list[np.ndarray] = []
        answers = answers.sort_by([("length", "ascending"), ("part", "ascending")])
        for length in range(1, max(answers["length"].to_pylist(), default=0) + 1):
            ends, codes = self.runs(length, found[-1] if found else None, least_count)
            n = np.zeros(len(self.words), np.int64)
            if len(ends):
                own = _unpack(answers.filter(pc.equal(answers["length"], length))["n"], np.int64)
                n[ends] = own[np.unique(codes, return_inverse=True)[1]]
            found.append(n)
        return found


def _asking(lengths: list[int], parts: int, least_count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Lists a chunk's distinct runs of these lengths, by part, given the answers for shorter ones."""
    limits = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts if parts > 1 else 0)
    schema = pa.schema({"part": pa.int32(), "chunk": pa.int64(), "length": pa.int32(), "codes": pa.binary(), "n": pa.binary()})

    def ask(row: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, asked = Chunk(row), []
        shorter = [None, *chunk.counts(answers, least_count)][-1]
        for length in lengths:
            codes, n = np.unique(chunk.runs(length, shorter, least_count)[1], return_counts=True)
            cuts = np.searchsorted(codes, limits)
            asked += [{"part": part, "chunk": row["chunk"][0].as_py(), "length": length, "codes": _pack(own), "n": _pack(times)}
                      for part, (own, times) in enumerate(zip(np.split(codes, cuts), np.split(n, cuts), strict=True)) if len(own)]
        return pa.Table.from_pylist(asked, schema)

    return ask


def _ask_first(batches: Iterator[pa.RecordBatch], ask: Callable[[pa.Table, pa.Table], pa.Table]) -> Iterator[pa.RecordBatch]:
    """What chunks ask before they have any answers."""
    none = pa.table({"length": pa.array([], pa.int32()), "part": pa.array([], pa.int32())})
    for batch in batches:
        for i in range(len(batch)):
            yield from ask(pa.Table.from_batches([batch.slice(i, 1)]), none).to_batches()


def _answer(questions: pa.Table) -> pa.Table:
    """How often the runs of one part occur in all chunks."""
    _, places = np.unique(_unpack(questions["codes"], np.uint64), return_inverse=True)
    n = np.bincount(places, weights=_unpack(questions["n"], np.int64)).astype(np.int64)[places]
    sizes = pc.binary_length(questions["n"]).to_numpy() // n.itemsize
    answers = pa.array([_pack(own) for own in np.split(n, np.cumsum(sizes)[:-1])], pa.binary())
    return questions.select(["chunk", "length", "part"]).append_column("n", answers)


def _score(row: pa.Table, answers: pa.Table, total: int, discount: float, least_count: int) -> pa.Table:
    """The score of each text of a chunk."""
    chunk = Chunk(row)
    score = np.zeros(len(chunk.words))
    shorter = None
    for length, n in enumerate(chunk.counts(answers, least_count), 1):
        if length == 1:
            score = np.log(n / total)
        else:
            score[chunk.at >= length - 1] += np.log(discount)
            often = np.flatnonzero((chunk.at >= length - 1) & (n >= least_count))
            score[often] = np.log(n[often] / shorter[often - 1])
        shorter = n
    texts = np.repeat(np.arange(len(chunk.lengths)), chunk.lengths)
    return pa.table([row["ids"].combine_chunks().flatten(), pa.array(chunk.lengths),
                     pa.array(np.bincount(texts, weights=score, minlength=len(chunk.lengths)).astype(np.float64))], ["id", "n_words", "score"])


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", discount: float = 0.4,
                    least_count: int = 2, order: int = 3) -> DataFrame:
    """Score every text under a model of all texts, where up to ``order - 1`` words predict the next.

    One row per input row: id, ``n_words``, ``log_score`` (the sum of the natural logarithms of its words'
    scores) and ``mean_log_score``, null without words. Runs of words count as seen from ``least_count``
    occurrences, so that a text does not support itself. Repeated rows count and score each time.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    chunks = stored(texts.mapInArrow(_chunks, f"ids array<{kind}>, n_words long, lengths binary, hashes binary, places binary")
                    .withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    total = chunks.agg(F.sum("n_words")).first()[0] or 0
    parts = int(min(1 / FREQUENT, max(LEAST_PARTS, total // PART_WORDS)))
    ask = _asking([1, 2][:order], parts, least_count)
    questions = chunks.mapInArrow(lambda batches: _ask_first(batches, ask), QUESTIONS)
    answers = stored(questions.groupBy("part").applyInArrow(_answer, ANSWERS), "answers")
    for length in range(3, order + 1):
        questions = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_asking([length], parts, least_count), QUESTIONS)
        answers = answers.unionByName(stored(questions.groupBy("part").applyInArrow(_answer, ANSWERS), "answers"))
    scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda row, known: _score(row, known, total, discount, least_count), f"id {kind}, n_words long, score double")
    return scored.select(F.col("id").alias(id_col), "n_words", F.col("score").alias("log_score"),
                         F.when(F.col("n_words") > 0, F.col("score") / F.col("n_words")).alias("mean_log_score"))
