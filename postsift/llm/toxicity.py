"""Score texts for toxicity with class-conditional Kneser-Ney models.

Two models, of toxic and of ordinary texts, give each word a probability after
the word before it, from the number of texts with that pair. Behind it stands
the word's continuation count: the number of different words it follows. A pair
that one pasted text repeats a hundred times therefore counts once. Both models
discount their counts and fill in from the counts of the two classes together,
so a rare expression looks alike to both and says nothing. Of the pair and the
continuation count, the one that speaks more for a toxic text judges the word:
an insult is known by its usual phrase as well as in new company.

A text is judged by two length-normalised differences between the toxic and the
ordinary log-likelihood: that of its most toxic expression, which finds one
insult in a long article, and that of the whole text. A logistic curve fitted on
labelled texts that the counts didn't see turns the two into a probability.

The models learn from at most ``sample_size`` labelled texts; scoring reads
every text whole. Defined results: a null or wordless text counts as having one
unknown word; without both classes among the labels every score is the share of
toxic labels (0 without labels); equal texts get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from postsift.llm import texts
from postsift.llm.tables import labelled_sample, stored

DISCOUNT = 0.75
PAIR_DISCOUNT = 3
PAIR_FILL = 0.1
SAMPLE_SIZE = 20_000
CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood differences by word hash and by pair key, and the logistic curve over (strongest, mean) difference."""

    hashes: np.ndarray
    differences: np.ndarray
    pairs: np.ndarray
    pair_differences: np.ndarray
    unknown: float
    curve: tuple[float, float, float] = (0.0, 1.0, 0.0)


def _read_words(column: pa.Array) -> texts.Words:
    return texts.words(column, lower=True, between=texts.NO_LETTERS)


def _words_before(found: texts.Words) -> np.ndarray:
    """The word before each word; a text's first word follows 0."""
    before = np.append(np.uint64(0), found.hashes[:-1])
    before[found.bounds[:-1][np.diff(found.bounds) > 0]] = 0
    return before[:len(found.hashes)]


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return texts.mix(before * np.uint64(3) + word)


def _word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct (previous word, word) pairs of each text, with its label."""
    for batch in batches:
        for piece in texts.pieces(batch, "text"):
            found = _read_words(piece.column("text"))
            before = _words_before(found)
            text, key = np.repeat(np.arange(piece.num_rows), np.diff(found.bounds)), _pair_keys(before, found.hashes)
            order = np.lexsort((key, text))
            again = (np.diff(key[order]) == 0) & (np.diff(text[order]) == 0)
            kept = order[np.append(True, ~again)[:len(order)]]
            yield pa.record_batch([piece.column("label").take(pa.array(text[kept])), pa.array(before[kept].view(np.int64)),
                                   pa.array(found.hashes[kept].view(np.int64))], ["label", "before", "word"])


def _pair_differences(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys, ascending, and log-likelihood differences of the pairs that speak for a toxic text.

    No other pair's discounted count exceeds 0 in the toxic model, so none could outdo its word's continuation count.
    """
    totals = pairs.groupBy("before").agg(F.sum("ordinary").alias("all_ordinary"), F.sum("toxic").alias("all_toxic"))
    found = pairs.where(F.col("toxic") > PAIR_DISCOUNT).join(totals, "before").toArrow()
    counts, totals = ([found[start + name].to_numpy().astype(float) for name in ("ordinary", "toxic")] for start in ("", "all_"))
    shared = (counts[0] + counts[1]) / np.maximum(totals[0] + totals[1], 1)
    chances = [np.maximum(n - PAIR_DISCOUNT, 0) / np.maximum(total, 1) + PAIR_FILL * shared for n, total in zip(counts, totals, strict=True)]
    keys = _pair_keys(*(found[name].to_numpy().view(np.uint64) for name in ("before", "word")))
    order = np.argsort(keys)
    return keys[order], np.log(chances[1] / chances[0])[order].astype(np.float32)


def fit(labelled: DataFrame) -> ToxicityModel | float:
    """Fit on ``text, label``; with one class only, the result is that constant score."""
    rows = labelled.select("text", "label", (F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0).alias("calibrates")).checkpoint()
    sizes = {(row.label, row.calibrates): row["count"] for row in rows.groupBy("label", "calibrates").count().collect()}
    if min(sizes.get((label, part), 0) for label in (0, 1) for part in (True, False)) == 0:
        toxic = sum(n for (label, _), n in sizes.items() if label == 1)
        return toxic / max(sum(sizes.values()), 1)
    pairs = stored(rows.where("NOT calibrates").select("text", "label").mapInArrow(_word_pairs, "label int, before long, word long")
                   .groupBy("before", "word").agg(F.sum(1 - F.col("label")).alias("ordinary"), F.sum("label").alias("toxic")), "word-pairs")
    counts = pairs.groupBy("word").agg(*[F.count_if(F.col(name) > 0).alias(name) for name in ("ordinary", "toxic")]).toArrow()
    hashes = counts["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    by_class = [counts[name].to_numpy()[order].astype(float) for name in ("ordinary", "toxic")]
    shared = by_class[0] + by_class[1] + 0.5
    shared /= shared.sum()
    likelihoods = [np.maximum(n - DISCOUNT, 0) / n.sum() + DISCOUNT * (n > 0).sum() / n.sum() * shared for n in by_class]
    backoff = [(n > 0).sum() / n.sum() for n in by_class]
    model = ToxicityModel(hashes[order], np.log(likelihoods[1] / likelihoods[0]).astype(np.float32), *_pair_differences(pairs),
                          float(np.log(backoff[1] / backoff[0])))
    return _calibrated(model, rows.where("calibrates"))


def _calibrated(model: ToxicityModel, rows: DataFrame) -> ToxicityModel:
    """Fit the logistic curve; there are at most a fifth of the sampled texts, with two numbers each."""
    seen = rows.select("text", "label").mapInArrow(_measure(model, ["label"]), "label int, strongest double, mean double").toArrow()
    raw = np.stack([seen["strongest"].to_numpy(), seen["mean"].to_numpy()], axis=1)
    center, scale = raw.mean(axis=0), raw.std(axis=0) + 1e-9
    weights = _logistic(np.column_stack([np.ones(len(raw)), (raw - center) / scale]), seen["label"].to_numpy())
    slopes = weights[1:] / scale
    return replace(model, curve=(float(weights[0] - slopes @ center), *slopes.tolist()))


def _logistic(inputs: np.ndarray, label: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps, each halved until it lowers the loss."""
    def loss(weights: np.ndarray) -> float:
        margin = inputs @ weights
        return float(np.logaddexp(0, margin).sum() - label @ margin + ridge / 2 * weights @ weights)

    weights = np.zeros(inputs.shape[1])
    for _ in range(100):
        chance = np.exp(-np.logaddexp(0, -inputs @ weights))
        slope = inputs.T @ (chance - label) + ridge * weights
        step = np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + ridge * np.eye(len(weights)), slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _measure(model: ToxicityModel, keep: list[str]):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in texts.pieces(batch, "text"):
                found = _read_words(piece.column("text"))
                at = np.minimum(np.searchsorted(model.hashes, found.hashes), len(model.hashes) - 1)
                differences = np.where(model.hashes[at] == found.hashes, model.differences[at], model.unknown)
                judged = differences
                if len(model.pairs):
                    keys = _pair_keys(_words_before(found), found.hashes)
                    at = np.minimum(np.searchsorted(model.pairs, keys), len(model.pairs) - 1)
                    judged = np.where(model.pairs[at] == keys, np.maximum(model.pair_differences[at], differences), differences)
                lengths = np.diff(found.bounds)
                filled = np.flatnonzero(lengths)
                strongest, mean = np.full(len(lengths), model.unknown), np.full(len(lengths), model.unknown)
                if len(filled):
                    strongest[filled] = np.maximum.reduceat(judged, found.bounds[:-1][filled])
                    mean[filled] = np.add.reduceat(differences, found.bounds[:-1][filled]) / lengths[filled]
                yield pa.record_batch([*(piece.column(name) for name in keep), pa.array(strongest), pa.array(mean)],
                                      [*keep, "strongest", "mean"])
    return measure


def score(documents: DataFrame, model: ToxicityModel | float) -> DataFrame:
    """Add ``toxicity``, 0 to 1, to all columns of the documents."""
    if isinstance(model, float):
        return documents.withColumn("toxicity", F.lit(model))
    rows = documents.select("text", F.struct(F.lit(0).alias("_0"), *[F.col(name) for name in documents.columns if name != "text"]).alias("_row"))
    schema = StructType([*rows.schema.fields, StructField("strongest", DoubleType()), StructField("mean", DoubleType())])
    measured = rows.mapInArrow(_measure(model, ["text", "_row"]), schema)
    base, strongest, mean = model.curve
    chance = 1 / (1 + F.exp(-(base + strongest * F.col("strongest") + mean * F.col("mean"))))
    return measured.select(*[F.col(name) if name == "text" else F.col(f"_row.`{name}`").alias(name) for name in documents.columns],
                           chance.alias("toxicity"))


def train(documents: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE) -> ToxicityModel | float:
    """Fit on the documents that ``labels`` (``doc_id, toxic``) covers."""
    return fit(labelled_sample(documents.select("doc_id", "text"), labels, "toxic", sample_size))
