"""Turn texts into fill-in-the-middle examples: prefix, middle and suffix, reordered behind markers.

A text is cut at two random places, each after a whole number of units: lines
(an end without a line break counts as one) or characters. To find the cuts, a
batch's UTF-8 bytes are viewed as 64-bit words. Word arithmetic marks every byte
that ends a unit, population counts tell how many units end before each word, and
the cut is first searched among these counts, then within its word. No text is
decoded or split into a list of units.

Random numbers come from a hash of ``doc_id``, so a rerun gives the same examples.

Defined results: a null text counts as empty; an empty text, and one that
contains a marker, stay as they are (form ``plain``); very long texts are treated
like others; rows with the same ``doc_id`` get the same random numbers and rows
without one share theirs; an empty table gives an empty one. Columns other than
``doc_id`` and ``text`` are neither read nor returned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.llm import texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
_EACH = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_LOW = ~_HIGH
_LINE_BREAKS = _EACH * np.uint64(ord("\n"))


def line_ends(words: np.ndarray) -> np.ndarray:
    """Set the high bit of every byte that is a line break."""
    differing = words ^ _LINE_BREAKS
    return ~(((differing & _LOW) + _LOW) | differing | _LOW)


def character_starts(words: np.ndarray) -> np.ndarray:
    """Set the high bit of every byte that starts a UTF-8 character."""
    return ~words & _HIGH | (words << np.uint64(1)) & _HIGH


def character_ends(words: np.ndarray) -> np.ndarray:
    """Set the high bit of every byte before the start of a character."""
    starts = character_starts(words)
    return starts >> np.uint64(8) | np.append(starts[1:], _HIGH) << np.uint64(56)


UNIT_ENDS = {"lines": line_ends, "characters": character_ends}


class Marks:
    """Marked bytes, counted by word: how many stand before a position, and where the k-th one is."""

    def __init__(self, marked: np.ndarray):
        self.marked = marked
        self.before = np.append(0, np.cumsum(np.bitwise_count(marked), dtype=np.int64))

    def rank(self, position: np.ndarray) -> np.ndarray:
        """The number of marked bytes before each byte position."""
        word = position >> 3
        below = (np.uint64(1) << (position & 7).astype(np.uint64) * np.uint64(8)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marked[word] & below)

    def select(self, number: np.ndarray) -> np.ndarray:
        """The byte position of each mark, counted from 0."""
        word = np.searchsorted(self.before, number, side="right") - 1
        upto = (self.marked[word] >> np.uint64(7)) * _EACH
        # Bytes up to which no more marks than the wanted number stand lie before the mark.
        wanted = (number - self.before[word]).astype(np.uint64) * _EACH | _HIGH
        return 8 * word + np.bitwise_count((wanted - upto) & _HIGH)


def cut_texts(column: pa.Array, first: np.ndarray, second: np.ndarray, units: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of units, and the characters of its prefix and middle.

    The random numbers ``first`` and ``second`` choose how many units stand before each cut.
    """
    data, bounds = texts.utf8(column)
    padded = np.zeros(len(data) // 8 * 8 + 8, np.uint8)
    padded[:len(data)] = data
    words = padded.view(np.uint64)
    ends, characters = Marks(UNIT_ENDS[units](words)), Marks(character_starts(words))
    start, end = bounds[:-1], bounds[1:]
    ended = ends.rank(end) - ends.rank(start)
    closed = (end == start) | (ends.rank(end) > ends.rank(np.maximum(end - 1, start)))
    count = ended + ~closed
    cuts = []
    for chosen in (np.minimum(first % (count + 1), second % (count + 1)), np.maximum(first % (count + 1), second % (count + 1))):
        cut = np.where(chosen > ended, end, start)
        inside = np.flatnonzero((chosen > 0) & (chosen <= ended))
        cut[inside] = ends.select(ends.rank(start[inside]) + chosen[inside] - 1) + 1
        cuts.append(characters.rank(cut))
    return count, cuts[0] - characters.rank(start), cuts[1] - cuts[0]


def _cutter(units: str):
    @F.arrow_udf("struct<n: bigint, prefix: bigint, middle: bigint>")
    def cut(column: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        parts = [cut_texts(piece.column("text"), piece.column("first").to_numpy(), piece.column("second").to_numpy(), units)
                 for piece in texts.pieces(pa.record_batch([column, first, second], ["text", "first", "second"]), "text")]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *(part[k] for part in parts)])) for k in range(3)],
                                          ["n", "prefix", "middle"])
    return cut


def fill_in_middle(documents: DataFrame, units: str = "lines", percent: int = 100, suffix_first_percent: int = 50, seed: int = SEED) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every document.

    ``percent`` of the texts are reordered, and of these ``suffix_first_percent`` start with the suffix
    (form ``spm``), the others with the prefix (``psm``).
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    number = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    plain = (F.col("text") == "") | (number[2] % 100 >= percent)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains("text", F.lit(marker))
    cut = rows.select("doc_id", "text", _cutter(units)("text", number[0], number[1]).alias("cut"),
                      F.when(plain, "plain").when(number[3] % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    prefix_chars, middle_chars = (F.col(f"cut.{name}").cast("int") for name in ("prefix", "middle"))
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), prefix_chars))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", prefix_chars + 1, middle_chars))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", prefix_chars + middle_chars + 1, F.length("text")))
    reordered = F.col("form") != "plain"
    return cut.select("doc_id", F.col("cut.n").alias("n"), "form", F.when(reordered, F.col("cut.prefix")).alias("prefix_chars"),
                      F.when(reordered, F.col("cut.middle")).alias("middle_chars"),
                      F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
                      .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text behind an example, from its output and form alone."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
