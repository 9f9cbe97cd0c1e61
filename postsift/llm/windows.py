"""Find every fixed-length window that an earlier document has too, without moving all windows.

A window's minimiser is the smallest hash among its short grams. Equal windows
have equal minimisers, and consecutive windows mostly share theirs, so a run of
windows with one minimiser (a super-k-mer) travels as one packed string:

1. Each document reports its minimisers; their owners answer which ones other
   documents have too.
2. Only runs with a shared minimiser are packed and sent to the minimiser's
   owner, which compares their windows exactly.
3. The owner answers which windows start in a document with a smaller id.

A passage that a third of all documents repeat is merged within every batch
before it is sent: equal strings travel once per batch, with the smallest id.
Data travel as packed arrays, one row per batch and owner, and an owner handles
one share of the minimisers at a time. Answers travel the same way: each document
has a home, which gathers what all owners found on it into one row. A row per
document and owner would be many more, as a larger corpus has more owners too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.llm import texts
from postsift.llm.owners import by_owner, packed

STEP = 1 << 17
# Strings of one batch are merged and packed together up to about this size.
STRING_BYTES = 1 << 24
# Answers of one task are packed together up to about this number.
ANSWERS = 1 << 20
LAST_ID = 2**63 - 1


def window_runs(size: int, bounds: np.ndarray, length: int, gram: int,
                hash_grams: Callable[[int, int], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First windows, numbers of windows and minimisers of all runs.

    ``bounds`` are the offsets of the texts among ``size`` items; no window crosses them.
    ``hash_grams(low, high)`` gives the hash of the gram at each of those positions.
    """
    width = length - gram + 1
    starts, counts, minimisers = [], [], []
    for low in range(0, size, STEP):
        high = min(low + STEP, size)
        first, last = np.searchsorted(bounds, low, side="right") - 1, np.searchsorted(bounds, high, side="left")
        ends = np.repeat(bounds[first + 1:last + 1], np.diff(np.clip(bounds[first:last + 1], low, high)))
        fits = np.arange(low, high) + length <= ends
        if not fits.any():
            continue
        smallest, span = hash_grams(low, min(high + width - 1, size - gram + 1)), 1
        while span < width:
            more = min(span, width - span)
            smallest = np.minimum(smallest[:-more], smallest[more:])
            span += more
        smallest = np.append(smallest, np.zeros(max(0, high - low - len(smallest)), np.uint64))[:high - low]
        changes = np.empty(high - low + 1, bool)
        changes[0] = changes[-1] = True
        changes[1:-1] = (smallest[1:] != smallest[:-1]) | (ends[1:] != ends[:-1]) | (fits[1:] != fits[:-1])
        edges = np.flatnonzero(changes)
        used = fits[edges[:-1]]
        starts.append(edges[:-1][used] + low)
        counts.append(np.diff(edges)[used])
        minimisers.append(smallest[edges[:-1]][used])
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(counts), np.concatenate(minimisers)


def refine_buckets(buckets: np.ndarray, have: int, length: int) -> np.ndarray:
    """Turn bucket numbers of equal ``have``-grams into those of equal ``length``-grams, by position.

    Each round sorts the positions by their own bucket and the bucket of a later offset, which the
    earlier rounds have refined already. Positions alone in their bucket are final and not sorted again.
    """
    while have < length:
        step = min(have, length - have)
        shared = np.flatnonzero(np.bincount(buckets)[buckets[:len(buckets) - step]] > 1)
        _, places = np.unique(buckets[shared] * (int(buckets.max()) + 1) + buckets[shared + step], return_inverse=True)
        refined = buckets.copy()
        refined[shared] = int(buckets.max()) + 1 + places
        buckets = np.unique(refined, return_inverse=True)[1]
        have += step
    return buckets


class Reader:
    """How an operator sees texts: as items (bytes or words) with windows over them."""

    length: int
    gram: int

    def read(self, column: pa.Array) -> tuple[np.ndarray, Callable, Callable]:
        """Offsets of the texts in items; a gram hash function; a function packing item ranges to strings."""
        raise NotImplementedError

    def equal_windows(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For packed strings: a number per item position, equal for equal windows, and each string's offset."""
        raise NotImplementedError


def _by_document(ids: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row per document id, with its share of every column as bytes."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, np.int64)
    offsets = np.append(starts, len(ids))
    lists = [pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer((offsets * values.itemsize).astype(np.int64)), pa.py_buffer(values[order])])
              .cast(pa.binary()) for values in columns.values()]
    yield pa.record_batch([pa.array(ids[starts]), *lists], ["_id", *columns])


def _sent_home(answers: Iterator[dict[str, np.ndarray]], homes: int) -> Iterator[pa.RecordBatch]:
    """Answers on ``documents``, packed into one row per home."""
    held, size = [], 0

    def sent() -> pa.RecordBatch:
        columns = {name: np.concatenate([part[name] for part in held]) for name in held[0]}
        order = np.argsort(columns["documents"], kind="stable")
        columns = {name: values[order] for name, values in columns.items()}
        # Mixed, as ids may be numbered in steps.
        mixed = columns["documents"].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        return packed((mixed % np.uint64(homes)).astype(np.int64), homes, columns)

    for found in answers:
        held.append(found)
        size += len(found["documents"])
        if size >= ANSWERS:
            yield sent()
            held, size = [], 0
    if held:
        yield sent()


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with all answers on it."""
    for share in by_owner(batches):
        yield from _by_document(share.pop("documents"), {name: values.astype(np.uint32) if name in ("starts", "counts") else values
                                                         for name, values in share.items()})


def earlier_windows(documents: DataFrame, reader: Reader) -> DataFrame:
    """``documents`` (``_id, _check, text``) with ``checks, starts, counts``, packed numbers or null.

    They list the windows that also start in a document with a smaller ``_id``. Where several texts
    have one ``_id``, a text's own windows are those whose check equals its ``_check``.
    """
    homes = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owners = 4 * homes

    def runs(piece: pa.RecordBatch):
        bounds, hash_grams, pack = reader.read(piece.column("text"))
        starts, counts, minimisers = window_runs(int(bounds[-1]), bounds, reader.length, reader.gram, hash_grams)
        return bounds, pack, starts, counts, minimisers >> np.uint64(20), np.searchsorted(bounds, starts, side="right") - 1

    def owner_of(minimisers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The owner of each minimiser, and what tells it from the owner's others."""
        return (minimisers % np.uint64(owners)).astype(np.int64), minimisers // np.uint64(owners)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
            for piece in texts.pieces(batch, "text"):
                *_, minimisers, document = runs(piece)
                found.append((minimisers, piece.column("_id").to_numpy()[document]))
            minimisers, ids = (np.concatenate([f[k] for f in found]) for k in (0, 1))
            order = np.lexsort((ids, minimisers))
            minimisers, ids = minimisers[order], ids[order]
            new = np.ones(len(ids), bool)
            new[1:] = (minimisers[1:] != minimisers[:-1]) | (ids[1:] != ids[:-1])
            minimisers, ids = minimisers[new], ids[new]
            first = np.ones(len(ids), bool)
            first[1:] = minimisers[1:] != minimisers[:-1]
            alone = first & np.append(first[1:], True)
            # Where documents of this batch share a minimiser, one entry tells the others of it and needs no answer.
            asks, answered = np.flatnonzero(first), np.flatnonzero(~alone)
            owner, rest = owner_of(minimisers)
            yield packed(owner[asks], owners, {"minimisers": rest[asks], "ids": np.where(alone[asks], ids[asks], 0), "known": alone[asks]})
            yield packed(ids[answered] % owners, owners, {"minimisers": rest[answered], "ids": ids[answered], "known": np.full(len(answered), 2)})

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for share in by_owner(batches):
            minimisers, ids, known = share["minimisers"], share["ids"], share["known"]
            settled = known == 2
            order = np.argsort(minimisers[~settled], kind="stable")
            asked, asking, single = minimisers[~settled][order], ids[~settled][order], known[~settled][order] == 1
            same = asked[1:] == asked[:-1]
            shared = single & (np.append(False, same) | np.append(same, False)) if len(asked) else single
            # The low half tells a batch's shared minimisers from nearly all others; a mistaken one is only compared in vain.
            yield {"documents": np.append(ids[settled], asking[shared]), "shared": np.append(minimisers[settled], asked[shared]).astype(np.uint32)}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = np.unique(np.frombuffer(b"".join(batch.column("shared").to_pylist()), np.uint32))
            held, size = [], 0
            for piece in texts.pieces(batch, "text"):
                bounds, pack, starts, counts, minimisers, document = runs(piece)
                owner, rest = owner_of(minimisers)
                low = rest.astype(np.uint32)
                kept = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, low), len(wanted) - 1)] == low)
                document = document[kept]
                strings = pack(starts[kept], counts[kept] + reader.length - 1)
                held.append((strings, {"owner": owner[kept], "minimisers": rest[kept], "ids": piece.column("_id").to_numpy()[document], "checks": piece.column("_check").to_numpy()[document],
                                       "starts": starts[kept] - bounds[document], "counts": counts[kept]}))
                size += strings.nbytes
                if size >= STRING_BYTES:
                    yield from sent_strings(held)
                    held, size = [], 0
            if held:
                yield from sent_strings(held)

    def sent_strings(held: list[tuple[pa.Array, dict[str, np.ndarray]]]) -> Iterator[pa.RecordBatch]:
        strings = pa.concat_arrays([part for part, _ in held])
        entries = {name: np.concatenate([part[name] for _, part in held]) for name in held[0][1]}
        owner, ids = entries.pop("owner"), entries["ids"]
        front = _earliest(strings, ids)
        earliest, settled = np.flatnonzero(front), np.flatnonzero(~front)
        earliest = earliest[np.argsort(entries["minimisers"][earliest], kind="stable")]
        yield packed(owner[earliest], owners, {name: values[earliest] for name, values in entries.items()}, strings.take(pa.array(earliest)))
        # An equal string of an earlier document is in this very batch: nothing is left to compare.
        entries |= {"counts": -entries["counts"], "minimisers": np.zeros(len(ids), np.uint64)}
        yield packed(ids[settled] % owners, owners, {name: values[settled] for name, values in entries.items()},
                      pa.array([b""] * len(settled), pa.large_binary()))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for share in by_owner(batches):
            ids, checks, starts, counts = (share[name] for name in ("ids", "checks", "starts", "counts"))
            offsets = np.append(0, np.cumsum(share["sizes"]))
            strings = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(share["strings"])])
            settled = counts < 0
            open_rows = np.flatnonzero(~settled)
            front = _earliest(strings.take(pa.array(open_rows)), ids[open_rows])
            whole = np.append(np.flatnonzero(settled), open_rows[~front])
            # Only strings whose minimiser another string has too can share a part of their windows.
            rest = open_rows[front]
            rest = rest[np.argsort(share["minimisers"][rest], kind="stable")]
            same = share["minimisers"][rest][1:] == share["minimisers"][rest][:-1]
            row, start, count = _earlier_parts(reader, strings, ids, counts, rest[np.append(False, same) | np.append(same, False)] if len(rest) else rest)
            rows = np.append(whole, row)
            yield {"documents": ids[rows], "checks": checks[rows], "starts": np.append(starts[whole], starts[row] + start),
                   "counts": np.append(np.abs(counts[whole]), count)}

    def owned(sent: DataFrame) -> DataFrame:
        return sent.repartition("owner").sortWithinPartitions("owner")

    def gathered(sent: DataFrame, find: Callable, columns: str) -> DataFrame:
        """What the owners find among the entries sent to them, as one row per document."""
        found = owned(sent).mapInArrow(lambda batches: _sent_home(find(batches), homes), f"owner int, entries long, documents binary, {columns}")
        return owned(found).mapInArrow(_gathered, f"_id long, {columns}")

    reported = documents.select("_id", "text").mapInArrow(report, "owner int, entries long, minimisers binary, ids binary, known binary")
    shared = gathered(reported, answers, "shared binary")
    sent = documents.join(shared, "_id").mapInArrow(
        send, "owner int, entries long, minimisers binary, ids binary, checks binary, starts binary, counts binary, sizes binary, strings binary")
    return documents.join(gathered(sent, compared, "checks binary, starts binary, counts binary"), "_id", "left")


def _earliest(strings: pa.Array, ids: np.ndarray) -> np.ndarray:
    """For every row, whether it has the smallest id among the rows with an equal string; one document can have several."""
    if not len(ids):
        return np.zeros(0, bool)
    codes = strings.dictionary_encode().indices.to_numpy()
    smallest = np.full(int(codes.max()) + 1, LAST_ID)
    np.minimum.at(smallest, codes, ids)
    return ids == smallest[codes]


def _earlier_parts(reader: Reader, strings: pa.Array, ids: np.ndarray, counts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Within different strings: runs of windows that a string with a smaller id has too, as (row, first window, windows)."""
    nothing = np.zeros(0, np.int64)
    if len(rows) < 2:
        return nothing, nothing, nothing
    windows, bounds = reader.equal_windows(strings.take(pa.array(rows)))
    positions = texts.ranges(bounds[:-1], counts[rows])
    owner = np.repeat(np.arange(len(rows)), counts[rows])
    codes, own = windows[positions], ids[rows][owner]
    smallest = np.full(int(windows.max()) + 1, LAST_ID)
    np.minimum.at(smallest, codes, own)
    earlier = np.flatnonzero(smallest[codes] < own)
    if not len(earlier):
        return nothing, nothing, nothing
    breaks = np.append(True, (np.diff(earlier) != 1) | (owner[earlier[1:]] != owner[earlier[:-1]]))
    first = np.flatnonzero(breaks)
    begin = earlier[first]
    return rows[owner[begin]], positions[begin] - bounds[:-1][owner[begin]], np.diff(np.append(first, len(earlier)))


def covered_items(piece: pa.RecordBatch, bounds: np.ndarray, length: int) -> np.ndarray:
    """Mark every item under the windows that ``earlier_windows`` lists; ``bounds`` are the texts' offsets in items."""
    changes = np.zeros(int(bounds[-1]) + 1, np.int32)
    lists = [piece.column(name).to_pylist() for name in ("_check", "checks", "starts", "counts")]
    for offset, check, checks, starts, counts in zip(bounds[:-1].tolist(), *lists, strict=True):
        if checks:
            own = np.frombuffer(checks, np.int32) == check
            begin = np.frombuffer(starts, np.uint32)[own].astype(np.int64) + offset
            np.add.at(changes, begin, 1)
            np.add.at(changes, begin + np.frombuffer(counts, np.uint32)[own] + length - 1, -1)
    return np.cumsum(changes[:-1]) > 0


def keyed(documents: DataFrame) -> DataFrame:
    """``_id, _check, doc_id, text``: a null text is empty, and a null id comes after all others.

    ``_check`` numbers the different texts of an id from 0, so it is 0 nearly everywhere and takes no space when packed.
    """
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("_id"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumn("_check", F.dense_rank().over(Window.partitionBy("_id").orderBy(F.xxhash64("text"))) - 1)
