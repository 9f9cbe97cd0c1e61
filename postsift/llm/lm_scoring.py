"""Score documents by how much better a target language model predicts them than a background model.

Both are word-pair models over one vocabulary, the corpus's most frequent words;
all other words count as one unknown word. The background model counts every document, the target model
every document labelled as good. A document's score is its mean loss per
word under the background model minus that under the target model, in nats:
above 0, it reads more like the target texts than like the corpus at large.

All pairs of the whole corpus count: each task counts its batch and sends the
counts, packed, to the owners of the pairs. Their table stays on shared storage
and grows with the corpus. Only the vocabulary and the ``pairs`` most frequent
pairs reach the driver and the scoring tasks, which look those up in place. They
ask the owners for all other pairs; none of these is frequent enough to burden one owner.

Defined results: a text without words, or a null text, has losses and score 0;
without target texts every score is 0; equal texts get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.llm import texts
from postsift.llm.tables import stored

WORDS = 50_000
PAIRS = 500_000
PAIR_WEIGHT = 0.6
LOSS_UNITS = 1_000_000
COUNTED_KEYS = 1 << 21


@dataclass(frozen=True)
class PairModels:
    """Shared vocabulary with counts and probabilities, column 0 for the background and 1 for the target model.

    ``pairs`` are the frequent word pairs. ``table`` has the counts of all pairs, packed by their ``owners``.
    """

    words: np.ndarray
    word_counts: np.ndarray
    chances: np.ndarray
    pairs: np.ndarray
    pair_losses: np.ndarray
    table: DataFrame | None = None
    owners: int = 0

    def losses(self, pair: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
        """Loss of each pair's second word in units of ``1 / LOSS_UNITS`` nats; whole numbers add up alike in any order."""
        before, word = pair // (len(self.words) + 1), pair % (len(self.words) + 1)
        chance = (1 - PAIR_WEIGHT) * self.chances[word]
        if counts is not None:
            chance = chance + PAIR_WEIGHT * np.minimum(counts / np.maximum(self.word_counts[before], 1), 1)
        return np.rint(-LOSS_UNITS * np.log(chance)).astype(np.int64)


def _summed(counted: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add up the counts of equal keys."""
    if not counted:
        return np.zeros(0, np.uint64), [np.zeros(0, np.int64)] * 2
    keys = np.concatenate([c[0] for c in counted])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    sums = [np.concatenate([c[k] for c in counted])[order].astype(np.int64) for k in (1, 2)]
    return keys[starts], [np.add.reduceat(s, starts) if len(starts) else s for s in sums]


def _pair_ids(found: texts.Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's vocabulary number (its length for unknown words), and the number of its pair with the word before."""
    at = np.minimum(np.searchsorted(vocabulary, found.hashes), len(vocabulary) - 1)
    word = np.where(vocabulary[at] == found.hashes, at, len(vocabulary))
    before = np.append(len(vocabulary), word[:-1])
    before[found.bounds[:-1][np.diff(found.bounds) > 0]] = len(vocabulary)
    return word, before * (len(vocabulary) + 1) + word


def _counts(owners: int, vocabulary: np.ndarray | None = None):
    """Counts of words, or of word pairs if a vocabulary is given, packed by owner; a task hands on ``COUNTED_KEYS`` or a few more at once."""
    def packed(counted: list) -> pa.RecordBatch:
        key, (n, n_target) = _summed(counted)
        owner = (key % key.dtype.type(owners)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(owners + 1))
        parts = [order[low:high] for low, high in zip(cuts[:-1], cuts[1:], strict=True)]
        return pa.record_batch([pa.array(np.arange(owners, dtype=np.int32))]
                               + [pa.array([values[part].tobytes() for part in parts], pa.binary())
                                  for values in (key, n.astype(np.uint32), n_target.astype(np.uint32))], ["owner", "keys", "n", "n_target"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, waiting = [], 0
        for batch in batches:
            for piece in texts.pieces(batch, "text"):
                found = texts.words(piece.column("text"), lower=True)
                target = np.repeat(piece.column("is_target").to_numpy(zero_copy_only=False), np.diff(found.bounds))
                keys = found.hashes if vocabulary is None else _pair_ids(found, vocabulary)[1].astype(np.uint32)
                key, place = np.unique(keys, return_inverse=True)
                counted.append((key, *(np.bincount(of, minlength=len(key)).astype(np.uint32) for of in (place, place[target]))))
                waiting += len(key)
                if waiting > COUNTED_KEYS:
                    yield packed(counted)
                    counted, waiting = [], 0
        if counted:
            yield packed(counted)
    return count


def _totals(kind: type):
    """Total counts of each owner's keys, which arrive sorted by owner.

    Counts are folded together whenever they have doubled, so memory follows one owner's distinct keys.
    """
    def packed(owner: int, counted: list) -> pa.RecordBatch:
        key, sums = _summed(counted)
        return pa.record_batch([pa.array([owner], pa.int32()), *(pa.array([values.tobytes()], pa.binary()) for values in (key, *sums))],
                               ["owner", "keys", "n", "n_target"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, waiting, limit, current = [], 0, 1 << 22, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["owner"] != current:
                    if counted:
                        yield packed(current, counted)
                    counted, waiting, limit, current = [], 0, 1 << 22, row["owner"]
                counted.append((np.frombuffer(row["keys"], kind), np.frombuffer(row["n"], np.uint32), np.frombuffer(row["n_target"], np.uint32)))
                waiting += len(counted[-1][0])
                if waiting > limit:
                    key, sums = _summed(counted)
                    counted, waiting, limit = [(key, *sums)], len(key), max(limit, 2 * len(key))
        if counted:
            yield packed(current, counted)
    return total


def _most_frequent(table: DataFrame, kind: type, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` most frequent keys of packed totals, ascending, and their two counts."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                key, n, n_target = (np.frombuffer(row[name], kind if name == "keys" else np.int64) for name in ("keys", "n", "n_target"))
                top = np.lexsort((key, -n))[:size]
                yield pa.record_batch([pa.array(key[top].astype(np.uint64).view(np.int64)), pa.array(n[top]), pa.array(n_target[top])], ["key", "n", "n_target"])

    found = table.mapInArrow(choose, "key long, n long, n_target long").orderBy(F.desc("n"), "key").limit(size).toArrow()
    key = found["key"].to_numpy().view(np.uint64)
    order = np.argsort(key)
    return key[order], np.stack([found[name].to_numpy()[order] for name in ("n", "n_target")], axis=1)


def _unknown_counts(table: DataFrame, unknown: int) -> np.ndarray:
    """How often any word outside the vocabulary occurs, from the packed pair counts."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.frombuffer(row["pairs"], np.uint32) % (unknown + 1) == unknown
                yield pa.record_batch([pa.array([int(np.frombuffer(row[name], np.int64)[ends].sum())]) for name in ("n", "n_target")], ["n", "n_target"])

    return np.array([table.mapInArrow(add, "n long, n_target long").agg(F.sum("n"), F.sum("n_target")).first()], float)


def fit(documents: DataFrame, words: int = WORDS, pairs: int = PAIRS) -> PairModels:
    """Fit both models on ``text, is_target``: the background on all rows, the target on the marked ones.

    ``words`` is the vocabulary's size (65,000 at most). ``pairs`` sets how many pairs tasks look up in place, not which ones count.
    """
    owners = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def totals(kind: type, vocabulary: np.ndarray | None = None) -> DataFrame:
        packed = "owner int, keys binary, n binary, n_target binary"
        return (documents.mapInArrow(_counts(owners, vocabulary), packed)
                .repartition("owner").sortWithinPartitions("owner").mapInArrow(_totals(kind), packed))

    vocabulary, known = _most_frequent(totals(np.uint64), np.uint64, words)
    if not len(vocabulary) or not known[:, 1].sum():
        return PairModels(np.zeros(1, np.uint64), np.ones((2, 2)), np.full((2, 2), 1 / (1 - PAIR_WEIGHT)), np.zeros(1, np.int64) - 1, np.zeros((1, 2), np.int64))
    table = stored(totals(np.uint32, vocabulary).withColumnRenamed("keys", "pairs"), "pair-counts")
    frequent, n_pair = _most_frequent(table.withColumnRenamed("pairs", "keys"), np.uint32, pairs)
    # Unknown words share one entry with all their counts. Pairs that begin with one say nothing.
    smoothed = np.concatenate([known, _unknown_counts(table, len(vocabulary))]) + 1
    models = PairModels(vocabulary, np.concatenate([known, np.full((1, 2), np.inf)]), smoothed / smoothed.sum(axis=0),
                        frequent.astype(np.int64), np.zeros((0, 2), np.int64), table, owners)
    return replace(models, pair_losses=models.losses(models.pairs, n_pair))


def _in_place(models: PairModels, found: texts.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word's pair, its losses as far as the task knows them, and whether the pair's owner must be asked."""
    pair = _pair_ids(found, models.words)[1]
    at = np.minimum(np.searchsorted(models.pairs, pair), len(models.pairs) - 1)
    known = models.pairs[at] == pair
    asked = ~known & (pair // (len(models.words) + 1) < len(models.words)) & (models.owners > 0)
    losses = models.pair_losses[at]
    losses[~known] = models.losses(pair[~known])
    losses[asked] = 0
    return pair, losses, asked


def _questions(models: PairModels):
    """The pairs that tasks can't look up, packed by owner, with their documents' keys; a document's first one is marked."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in texts.pieces(batch, "text"):
                found = texts.words(piece.column("text"), lower=True)
                pair, _, asked = _in_place(models, found)
                document = np.repeat(np.arange(piece.num_rows), np.diff(found.bounds))[asked]
                pair, keys = pair[asked], piece.column("_key").to_numpy()[document]
                first = np.append(True, document[1:] != document[:-1])[:len(document)]
                owner = pair % models.owners
                order = np.argsort(owner, kind="stable")
                cuts = np.searchsorted(owner[order], np.arange(models.owners + 1))
                filled = np.flatnonzero(np.diff(cuts))
                yield pa.record_batch([pa.array(filled.astype(np.int32))]
                                      + [pa.array([values[order[cuts[k]:cuts[k + 1]]].tobytes() for k in filled], pa.binary())
                                         for values in (pair.astype(np.uint32), keys, first)], ["owner", "asked", "keys", "first"])
    return ask


def _answers(models: PairModels):
    """Summed losses by document key. An owner's counts arrive before the questions to it."""
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = counts = owner = None
        for batch in batches:
            answered = [np.zeros((0, 4), np.int64)]
            for row in batch.to_pylist():
                if row["pairs"] is not None:
                    pairs = np.frombuffer(row["pairs"], np.uint32)
                    counts = np.stack([np.frombuffer(row[name], np.int64) for name in ("n", "n_target")], axis=1)
                    owner = row["owner"]
                    continue
                asked = np.frombuffer(row["asked"], np.uint32)
                n = np.zeros((len(asked), 2))
                if owner == row["owner"]:
                    at = np.minimum(np.searchsorted(pairs, asked), len(pairs) - 1)
                    n = np.where((pairs[at] == asked)[:, None], counts[at], 0)
                keys, place = np.unique(np.frombuffer(row["keys"], np.int64), return_inverse=True)
                sums = np.zeros((len(keys), 3), np.int64)
                np.add.at(sums, place, np.column_stack([models.losses(asked.astype(np.int64), n), np.frombuffer(row["first"], bool)]))
                answered.append(np.column_stack([keys, sums]))
            yield pa.record_batch([pa.array(column) for column in np.concatenate(answered).T.copy()], ["_asker", "background", "target", "askers"])
    return answer


def score(documents: DataFrame, models: PairModels) -> DataFrame:
    """Per document ``doc_id, n_words, background_loss, target_loss, score``; every word of every text counts."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in texts.pieces(batch, "text"):
                found = texts.words(piece.column("text"), lower=True)
                sums, lengths = np.zeros((piece.num_rows, 2), np.int64), np.diff(found.bounds)
                filled = np.flatnonzero(lengths)
                if len(filled):
                    sums[filled] = np.add.reduceat(_in_place(models, found)[1], found.bounds[:-1][filled], axis=0)
                yield pa.record_batch([piece.column("doc_id"), piece.column("_key"), pa.array(lengths), pa.array(sums[:, 0]), pa.array(sums[:, 1])],
                                      ["doc_id", "_key", "n_words", "known_background", "known_target"])

    table, models = models.table, replace(models, table=None)
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_key"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    measured = rows.mapInArrow(measure, f"doc_id {kind}, _key long, n_words long, known_background long, known_target long")
    if table is None:
        measured = measured.withColumns({"background": F.lit(0), "target": F.lit(0), "askers": F.lit(1)})
    else:
        questions = rows.select("_key", "text").mapInArrow(_questions(models), "owner int, asked binary, keys binary, first binary")
        answers = (table.unionByName(questions, allowMissingColumns=True)
                   .repartition("owner").sortWithinPartitions("owner", F.col("pairs").isNull())
                   .mapInArrow(_answers(models), "_asker long, background long, target long, askers long")
                   .groupBy("_asker").agg(*[F.sum(name).alias(name) for name in ("background", "target", "askers")]))
        measured = measured.join(answers, F.col("_key") == F.col("_asker"), "left")

    def loss(name: str) -> Column:
        # Rows equal in id and text ask under one key, so each gets its share.
        asked = F.coalesce(F.col(name) / F.col("askers"), F.lit(0.0))
        return F.when(F.col("n_words") > 0, (F.col(f"known_{name}") + asked) / F.col("n_words") / LOSS_UNITS).otherwise(0.0)

    return (measured.select("doc_id", "n_words", loss("background").alias("background_loss"), loss("target").alias("target_loss"))
            .withColumn("score", F.col("background_loss") - F.col("target_loss")))
