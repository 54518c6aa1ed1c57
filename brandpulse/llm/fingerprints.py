"""Fingerprints of document versions that tell which passages differ.

A text is cut into passages at line breaks and after sentences. Each passage has a digest, and the
fingerprint is an invertible Bloom lookup table of them: every digest is combined by exclusive or into one cell
of each of three tables. Combining the cells of two versions cancels what they share. Where a single
digest is left in a cell it can be read, and taking it out of its other cells frees further ones, until
all differing digests are known.

A table too small for the difference does not come out empty. The digests are then dealt into parts of a
few digests, each with tables of its own, and those of a part that fails again grow until it succeeds. All of it
is built-in functions within one row: comparing versions shuffles nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The last cell of each table of a fingerprint, and of a part's tables at each attempt: tables have 8 to 512 cells.
LAST_CELL, ATTEMPTS = 7, (7, 31, 127, 511)
#: Rounds of reading single digests before a larger table is tried.
ROUNDS = 5
#: Digests that a part holds on average.
PART_SIZE = 8
#: Where a passage ends.
PASSAGE_END = r"[\r\n]+|(?<=[.!?])\s+"
#: A digest's lowest bits check the others, so that a cell with one digest can be told from a mixture. The next
#: bits give its cell in each table, and the highest its part.
CHECK_BITS, TABLE_BITS, PART_BITS = 24, (24, 33, 42), 51


def _bits(value: Column, above: int, last: Column) -> Column:
    """The bits of ``value`` from bit ``above`` on, as a number up to ``last`` (a power of two less 1)."""
    return F.call_function("shiftrightunsigned", value, F.lit(above)).bitwiseAND(last)


def _check(value: Column) -> Column:
    return F.xxhash64(F.call_function("shiftrightunsigned", value, F.lit(CHECK_BITS))).bitwiseAND(F.lit((1 << CHECK_BITS) - 1))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def passage_digests(text: Column) -> Column:
    """The distinct digests of a text's passages, and one of the text as a whole: only equal texts have equal sets."""
    passages = F.filter(F.split(text, PASSAGE_END), lambda passage: passage != "")
    digests = F.transform(F.concat(passages, F.array(F.concat(F.lit("\n"), text))), lambda passage: F.xxhash64(passage))
    high = F.lit(-(1 << CHECK_BITS))
    return F.array_distinct(F.transform(digests, lambda d: d.bitwiseAND(high).bitwiseOR(_check(d))))


def sketch(digests: Column, last: Column | None = None) -> Column:
    """The cells of all tables, one table after the other, each with cells 0 to ``last``."""
    last = F.lit(LAST_CELL).cast("long") if last is None else last

    def table(above: int) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), last), lambda place: F.aggregate(
            digests, F.lit(0).cast("long"), lambda total, digest: F.when(
                _bits(digest, above, last) == place, total.bitwiseXOR(digest)).otherwise(total)))

    return F.concat(*map(table, TABLE_BITS))


def fingerprint_text(version: Column) -> Column:
    """A fingerprint as text: its cells in hexadecimal."""
    return F.array_join(F.transform(version["cells"], lambda cell: F.lpad(F.hex(cell), 16, "0")), "")


def combine(cells: Column, others: Column) -> Column:
    """What is left of two fingerprints once the digests they share have cancelled out."""
    return F.zip_with(cells, others, lambda a, b: a.bitwiseXOR(b))


def peel(cells: Column, last: Column | None = None) -> Column:
    """The digests in ``cells``, or null if they cannot all be read in ``ROUNDS`` rounds."""
    def take_singles(state: Column, _: Column) -> Column:
        singles = F.array_distinct(F.filter(state.cells, lambda cell: (cell != 0) & (
            _check(cell) == cell.bitwiseAND(F.lit((1 << CHECK_BITS) - 1)))))
        return _let(singles, lambda digests: F.when(F.size(digests) == 0, state).otherwise(F.struct(
            combine(state.cells, sketch(digests, last)).alias("cells"), F.concat(state.found, digests).alias("found"))))

    start = F.struct(cells.alias("cells"), F.slice(cells, 1, 0).alias("found"))
    end = F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, take_singles)
    return _let(end, lambda state: F.when(~F.exists(state.cells, lambda cell: cell != 0), state.found))


def fingerprint(text: Column) -> Column:
    """A text's fingerprint: its passages' ``digests`` and their ``cells``. A null text counts as empty."""
    return _let(passage_digests(F.coalesce(text, F.lit(""))),
                lambda digests: F.struct(digests.alias("digests"), sketch(digests).alias("cells")))


def differing_digests(version: Column, other: Column) -> Column:
    """The digests that only one of two fingerprints has, read from their combined cells.

    A part that fails with the largest tables, which takes digests with equal bits, has its lists compared."""
    digests, others = version["digests"], other["digests"]

    def attempt(lists: Column, found: Column, last: Column) -> Column:
        return F.when(found.isNotNull(), found).otherwise(
            peel(combine(sketch(lists.a, last), sketch(lists.b, last)), last))

    def read(lists: Column) -> Column:
        attempts = F.array(*[F.lit(last).cast("long") for last in ATTEMPTS])
        unread = F.when(F.size(lists.a) < 0, lists.a)
        return F.coalesce(F.aggregate(attempts, unread, lambda found, last: attempt(lists, found, last)),
                          F.concat(F.array_except(lists.a, lists.b), F.array_except(lists.b, lists.a)))

    def read_parts(last: Column) -> Column:
        def part(number: Column) -> Column:
            own = [F.filter(side, lambda digest: _bits(digest, PART_BITS, last) == number) for side in (digests, others)]
            return _let(F.struct(own[0].alias("a"), own[1].alias("b")), read)
        return F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), last), part))

    wanted = F.ceil(F.log2((F.size(digests) + F.size(others)) / PART_SIZE + 1))
    parts = F.pow(F.lit(2), F.least(wanted, F.lit(64 - PART_BITS))).cast("long")
    return F.coalesce(peel(combine(version["cells"], other["cells"])), _let(parts - 1, read_parts))


def likeness(version: Column, other: Column) -> Column:
    """The share of two fingerprints' digests that both have, from 0 to 1, which only equal texts reach."""
    total = F.size(version["digests"]) + F.size(other["digests"])
    return _let(F.size(differing_digests(version, other)), lambda differing: (total - differing) / (total + differing))
