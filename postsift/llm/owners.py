"""Packed arrays for the owners of keys: one row per batch and owner in place of one per entry."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from postsift.llm import texts

KINDS = {"minimisers": np.uint64, "shared": np.uint32, "documents": np.int64, "ids": np.int64,
         "known": np.int8, "checks": np.int32, "starts": np.int64, "counts": np.int64, "sizes": np.int64}
# Columns by which entries mostly come sorted; they are stored as differences, which are small then.
SORTED = ("minimisers", "documents")
_CODEC = pa.Codec("zstd", 3)


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes first, which brings the high bytes of small numbers together."""
    return _CODEC.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).data, asbytes=True)


def _differences(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Each value less the one before it; those at ``firsts`` stay."""
    found = values.copy()
    found[1:] -= values[:-1]
    found[firsts] = values[firsts]
    return found


def packed(owner: np.ndarray, owners: int, columns: dict[str, np.ndarray], strings: pa.Array | None = None) -> pa.RecordBatch:
    """One row per owner: its number of entries, and its share of every column as compressed bytes."""
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(owners + 1))
    filled = np.flatnonzero(np.diff(cuts))
    fields, names = [pa.array(filled.astype(np.int32)), pa.array(np.diff(cuts)[filled])], ["owner", "entries", *columns]
    for name, values in columns.items():
        ordered = values.astype(KINDS[name])[order]
        if name in SORTED:
            ordered = _differences(ordered, cuts[filled])
        fields.append(pa.array([_squeezed(ordered[cuts[k]:cuts[k + 1]]) for k in filled], pa.binary()))
    if strings is not None:
        body, ends = texts.utf8(strings.take(pa.array(order)))
        sizes = np.diff(ends)
        fields += [pa.array([_squeezed(sizes[cuts[k]:cuts[k + 1]]) for k in filled], pa.binary()),
                   pa.array([_CODEC.compress(body[ends[cuts[k]]:ends[cuts[k + 1]]].data, asbytes=True) for k in filled], pa.binary())]
        names += ["sizes", "strings"]
    return pa.record_batch(fields, names)


def by_owner(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The unpacked columns of each owner, whose rows arrive sorted by owner."""
    held, current = {}, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["owner"] != current and current is not None:
                yield {name: np.concatenate(parts) for name, parts in held.items()}
                held = {}
            current, entries = row.pop("owner"), row.pop("entries")
            for name, kind in KINDS.items():
                if name in row:
                    size = np.dtype(kind).itemsize
                    planes = np.frombuffer(_CODEC.decompress(row[name], entries * size), np.uint8).reshape(size, entries)
                    values = np.ascontiguousarray(planes.T).view(kind).ravel()
                    held.setdefault(name, []).append(np.cumsum(values, dtype=kind) if name in SORTED else values)
            if "strings" in row:
                held.setdefault("strings", []).append(np.frombuffer(_CODEC.decompress(row["strings"], int(held["sizes"][-1].sum())), np.uint8))
    if current is not None:
        yield {name: np.concatenate(parts) for name, parts in held.items()}
