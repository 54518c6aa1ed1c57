"""Packing tokenised documents into sequences of fixed length with little waste.

Only the histogram of piece lengths matters for the plan, and it has no more entries than a
sequence has tokens. Patterns of up to three lengths that fill a sequence exactly get repeat
counts by non-negative least squares, so that together they use up the histogram. The counts are
rounded, and the pieces left over are packed longest first where they fit best.

Each task numbers its pieces of a length as it cuts them. With the number of such pieces in the tasks
before it, that gives a piece its place, so tokens are written once and never shuffled.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.llm.storage import stored

#: Bytes of words and their tokens from which on a worker forgets them.
REMEMBERED = 64 << 20
#: New words that are tokenised as one text.
SIDE_BY_SIDE = 30
#: Bytes of texts whose words are looked up together; a longer text is on its own.
TOGETHER = 16 << 20
#: Pieces that are handed back at a time.
HANDED_BACK = 1024
#: White space to any tokeniser, as Arrow's patterns write it.
SPACE = r"[\t-\r\x1c-\x1f\x{85}\pZ]"
#: A word's first letters, and what follows from a punctuation mark or line break on. An apostrophe may belong to the word.
LETTERS = r"(?s)^(?P<letters>[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+)(?P<rest>[\t-\r!-&(-/:-@\[-`{-~].*)$"


class Memory:
    """Tokens of the texts seen so far. They stay in Arrow columns, as an object for each would cost more than its tokens."""

    def __init__(self, tokenise: Callable[[pa.StringArray], pa.BinaryArray]):
        self.tokenise = tokenise
        self._forget()

    def _forget(self) -> None:
        self.texts, self.tokens = pa.array([], pa.string()), pa.array([], pa.binary())

    def look_up(self, texts: pa.StringArray) -> pa.BinaryArray:
        if self.texts.nbytes + self.tokens.nbytes > REMEMBERED:
            self._forget()
        texts = texts.dictionary_encode()
        found = pc.index_in(texts.dictionary, self.texts)
        places, missing = found.fill_null(0).to_numpy().copy(), _flags(found.is_null())
        new = texts.dictionary.filter(found.is_null())
        places[missing] = len(self.texts) + np.arange(len(new))
        self.texts, self.tokens = pa.concat_arrays([self.texts, new]), pa.concat_arrays([self.tokens, self.tokenise(new)])
        return self.tokens.take(pa.array(places[texts.indices.to_numpy()]))


class PieceTokenizer:
    """Byte-level BPE that tokenises each distinct word once, whatever punctuation follows it.

    Such a tokeniser never joins what stands before a space to the word after it, nor a word to the space
    or the punctuation after it. So a text can be cut there, and the parts' tokens put together. For the same
    reason new words are tokenised side by side: each begins at a token that begins with a space.
    """

    def __init__(self, definition: str, special_tokens: bool, end: int):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = not special_tokens
        self.names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[number for token, number in vocabulary.items() if token.startswith("\u0120")]] = True  # stands for a space
        self.end = pa.array([np.array([end], "<u4").tobytes()], pa.binary())
        self.after_space, self.after_letters = Memory(self._after_space), Memory(self._ids)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, pa.Buffer]:
        """How many ids each text has, and the ids of all texts as little-endian unsigned 32-bit numbers. The end
        token closes each text."""
        parts = self._cut(texts)
        bounds = parts.offsets.to_numpy()
        words, openings = parts.values.dictionary_encode(), parts.values.take(parts.offsets[:-1]).dictionary_encode()
        known, opening = self._words(words.dictionary), self._ids(openings.dictionary)
        places = words.indices.to_numpy().copy()
        places[bounds[:-1]] = len(known) + openings.indices.to_numpy()
        places = np.insert(places, bounds[1:], len(known) + len(opening))
        ids = pa.concat_arrays([known, opening, self.end]).take(pa.array(places))
        stops = np.frombuffer(ids.buffers()[1], np.int32)[bounds + np.arange(len(bounds))]
        return np.diff(stops) // 4, ids.buffers()[2]

    def _cut(self, texts: pa.StringArray) -> pa.ListArray:
        """Each text's words. All but the first had a space before them."""
        whole = functools.reduce(pc.or_, [pc.match_substring(texts, name) for name in self.names], pa.array(np.zeros(len(texts), bool)))
        apart = pc.or_(whole, pc.match_substring_regex(texts, f"{SPACE} (?:{SPACE}|$)"))
        rows = zip(texts.filter(apart).to_pylist(), whole.filter(apart).to_pylist(), strict=True)
        others = pa.array([[text] if one else re.split(r" (?=\S)", text) for text, one in rows], pa.list_(pa.string()))
        return _woven(apart, pc.split_pattern(texts.filter(pc.invert(apart)), " "), others)

    def _words(self, words: pa.StringArray) -> pa.BinaryArray:
        """The tokens of words with a space before them."""
        cut = pc.extract_regex(words, LETTERS)
        letters, rest = pc.coalesce(pc.struct_field(cut, "letters"), words), pc.struct_field(cut, "rest").fill_null("")
        return pc.binary_join_element_wise(self.after_space.look_up(letters), self.after_letters.look_up(rest), b"")

    def _after_space(self, words: pa.StringArray) -> pa.BinaryArray:
        odd = pc.match_substring_regex(words, f"^$|^{SPACE}| ")
        plain = words.filter(pc.invert(odd))
        bounds = pa.array([*range(0, len(plain), SIDE_BY_SIDE), len(plain)], pa.int32())
        ids = self._ids(_spaced(pc.binary_join(pa.ListArray.from_arrays(bounds, plain), " "))).buffers()[2]
        starts = np.flatnonzero(self.begins[np.frombuffer(ids, np.uint32)])
        if len(starts) != len(plain):
            raise ValueError("This tokeniser does not begin each word with a token of its own")
        return _woven(odd, _binary(np.append(starts, ids.size // 4), ids), self._ids(_spaced(words.filter(odd))))

    def _ids(self, texts: pa.StringArray) -> pa.BinaryArray:
        ids, stops = array("I"), [0]
        for first in range(0, len(texts), 1000):
            for encoding in self.tokenizer.encode_batch_fast(texts[first:first + 1000].to_pylist(), add_special_tokens=False):
                ids.extend(encoding.ids)
                stops.append(len(ids))
        return _binary(np.array(stops), pa.py_buffer(ids.tobytes()))


def _flags(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _spaced(texts: pa.StringArray) -> pa.StringArray:
    return pc.binary_join_element_wise("", texts, " ")


def _woven(choice: pa.BooleanArray, no: pa.Array, yes: pa.Array) -> pa.Array:
    """One column of two: the next of ``yes`` where the choice is true, else the next of ``no``."""
    if not len(yes):
        return no
    return pa.concat_arrays([no, yes]).take(pa.array(np.argsort(np.argsort(_flags(choice), kind="stable"))))


def _binary(bounds: np.ndarray, ids: pa.Buffer) -> pa.BinaryArray:
    """The ids between each two bounds as one value."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((4 * bounds).astype(np.int32)), ids])


_tokenizers: dict[tuple[int, bool, int], PieceTokenizer] = {}


def _tokenizer(definition, special_tokens: bool, end: int) -> PieceTokenizer:
    """One tokeniser per worker process, so that later tasks find its words remembered."""
    key = zlib.crc32(definition.value.encode()), special_tokens, end
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = PieceTokenizer(definition.value, special_tokens, end)
    return _tokenizers[key]


#: Columns of a piece besides the document's id.
PIECE = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
#: Which task cut a piece, and how many pieces of the same length that task had cut before.
ORIGIN = {"task": pa.int32(), "nth": pa.int64()}


def _pieces(batches: Iterator[pa.RecordBatch], definition, special_tokens: bool, capacity: int,
            end: int) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = _tokenizer(definition, special_tokens, end)
    task, cut = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
    for batch in batches:
        for part in _parts(batch):
            counts, ids = tokenizer.encode(part["text"])
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            shorter = (counts - (pieces - 1) * capacity)[row]
            start = np.where(piece == 0, 0, shorter + (piece - 1) * capacity)
            length = np.where(piece == 0, shorter, capacity)
            nth = cut[length] + pd.Series(length).groupby(length).cumcount().to_numpy()
            cut += np.bincount(length, minlength=capacity + 1)
            columns = {"piece": piece, "start": start, "length": length, "ids": _binary(np.append(0, np.cumsum(length)), ids),
                       "task": np.full(len(row), task), "nth": nth}
            types = PIECE | ORIGIN
            typed = [pa.array(columns[name], kind) for name, kind in types.items()]
            whole = pa.RecordBatch.from_arrays([part["id"].take(pa.array(row)), *typed], ["id", *types])
            for first in range(0, len(row), HANDED_BACK):
                yield whole.slice(first, HANDED_BACK)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts are looked up together."""
    sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy().astype(np.int64))
    bounds = [0, *(np.flatnonzero(np.diff(sizes // TOGETHER)) + 1).tolist(), len(sizes)]
    for first, stop in itertools.pairwise(bounds):
        if stop > first:
            yield batch.slice(first, stop - first)


def exact_patterns(lengths: list[int], capacity: int) -> np.ndarray:
    """All sets of one to three of the lengths that add up to the capacity, longest first, filled up with zeros."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    a, b = np.meshgrid(np.flatnonzero(present), np.r_[0, np.flatnonzero(present)], indexing="ij")
    a, b = a.ravel(), b.ravel()
    c = capacity - a - b
    fits = (a >= b) & (b >= c) & (c >= 0) & (present[np.maximum(c, 0)] | (c == 0))
    return np.stack([a, b, c], axis=1)[fits]


def repeat_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Repeat counts x >= 0 that bring the patterns' lengths closest to the histogram, by
    multiplicative least squares. Long pieces weigh more, as they are the hardest to place later."""
    weight = np.arange(len(histogram)) / len(histogram)
    weight[0] = 0

    def usage(x: np.ndarray) -> np.ndarray:
        return sum(np.bincount(patterns[:, i], x, len(histogram)) for i in range(3))

    def gather(values: np.ndarray) -> np.ndarray:
        return (weight * values)[patterns].sum(axis=1)

    x = np.full(len(patterns), histogram.sum() / max(1, len(patterns)) / 2)
    wanted = gather(histogram)
    for _ in range(steps):
        x *= wanted / np.maximum(gather(usage(x)), 1e-12)
    return x


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths go into a sequence together, and into how many sequences.

    ``histogram[n]`` pieces have length n; its last index is the capacity. Every piece is used once.
    """
    capacity, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    plan = []
    patterns = exact_patterns(np.flatnonzero(left).tolist(), capacity)
    if len(patterns):
        counts = np.rint(repeat_counts(patterns, histogram.astype(float))).astype(np.int64)
        for i in np.argsort(-counts, kind="stable"):
            if counts[i] == 0:
                break
            lengths = [n for n in patterns[i].tolist() if n]
            times = min(int(counts[i]), *[int(left[n]) // lengths.count(n) for n in lengths])
            if times:
                plan.append((tuple(lengths), times))
                for n in lengths:
                    left[n] -= times
    return plan + _best_fit(left)


def _best_fit(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack a histogram longest first, each length into the fullest sequences that take it."""
    capacity = len(left) - 1
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        count = int(left[length])
        for space in range(length, capacity):
            while count and room[space]:
                lengths, times = room[space].pop()
                fill = min(space // length, max(1, count // times))
                used = min(times, count // fill)
                room[space - fill * length].append((lengths + (length,) * fill, used))
                if times > used:
                    room[space].append((lengths, times - used))
                count -= used * fill
            if not count:
                break
        each = capacity // length
        for fill, times in ((each, count // each), (count % each, 1)):
            if fill and times:
                room[capacity - fill * length].append(((length,) * fill, times))
    return [entry for entries in room.values() for entry in entries]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By length, for runs of pieces: number of the first piece, its sequence, and the offset there."""
    runs, taken, sequence = defaultdict(list), defaultdict(int), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            runs[length].append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return {length: tuple(np.array(column) for column in zip(*own, strict=True)) for length, own in runs.items()}


def _placement(places) -> Callable[..., Column]:
    """A function of a piece's length and its number among those of that length: its sequence and offset."""

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        lengths, numbers = lengths.to_numpy(), numbers.to_numpy()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        order = np.argsort(lengths, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
            first, sequences, offsets = places.value[int(lengths[own[0]])]
            run = np.searchsorted(first, numbers[own], side="right") - 1
            sequence[own], offset[own] = sequences[run] + numbers[own] - first[run], offsets[run]
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return place


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_token: int = 2, id_col: str = "doc_id",
                   text_col: str = "text", special_tokens: bool = True) -> DataFrame:
    """Cut documents into pieces and place them in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the definition (JSON) of a byte-level BPE tokeniser; ``end_token`` closes each document.
    Only longer documents are cut, and only their first piece may be shorter than a sequence. One row
    per piece: id, ``piece`` (from 0), ``start`` and ``length`` in tokens, ``ids``, its tokens as
    little-endian unsigned 32-bit numbers, ``sequence_id`` and ``offset`` there. Null texts are empty; repeated rows are packed each time.

    The name of a special token in a text becomes that token, or ordinary text without ``special_tokens``.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    pieces = stored(texts.mapInArrow(lambda batches: _pieces(batches, definition, special_tokens, capacity, end_token),
                                     schema + ", task int, nth long"), "pieces")
    # As large as tasks times lengths, so it is written and its size known: Spark sends it to every task only while it is small.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored(pieces.groupBy("task", "length").count().select(
        "task", "length", "count", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")), "sizes")
    histogram = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("count")).collect():
        histogram[row[0]] = row[1]
    place = _placement(spark.sparkContext.broadcast(_places(plan_sequences(histogram))))
    return (pieces.join(sizes, ["task", "length"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select(F.col("id").alias(id_col), *PIECE, "place.*"))
