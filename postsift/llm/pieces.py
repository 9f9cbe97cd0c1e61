"""Encode texts into SentencePiece ids and back.

The best segmentation is the one with the highest summed piece scores. It is
found in one pass over the text (streaming Viterbi): only the best scores of
the last ``longest piece`` positions are kept, and whenever the backpointers of
all of them lead through one boundary, the ids up to it are final and leave
memory. A text of any length therefore needs a short window only.

No piece of the vocabularies in use reaches over a word's first ``▁``, so all
paths meet there. Each task remembers the ids of the words it has seen between
two such boundaries and segments a repeated word once; it forgets them at its end,
as Spark goes on using its Python process.

A model trained by merging pairs stores merge ranks, not log-likelihoods; its
scores are then taken from the ranks by Zipf's law. Characters without a piece
become byte pieces, and so does a literal ``▁``, which makes decoding exact:
``decode(encode(text)) == text`` for every text.

Defined results: a null text has null ids and decodes to null; an empty text
has no ids.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from postsift.llm.texts import ranges

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 200_000


class Pieces:
    """A SentencePiece vocabulary with streaming Viterbi segmentation."""

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: list[int]):
        """``pieces`` are ordinary pieces by id (an empty string where an id is special), with their scores."""
        self.texts = [piece for piece, _ in pieces]
        self.ids = {piece: number for number, (piece, _) in enumerate(pieces) if piece}
        self.scores = [score for _, score in pieces]
        # The last entry is for -1, a character without a piece.
        self.lengths = [*map(len, self.texts), 1]
        self.byte_ids = byte_ids
        self.longest = max(map(len, self.ids), default=1)
        self.unknown = min((score for piece, score in pieces if piece), default=0.0) - UNKNOWN_PENALTY
        self.finder = Automaton()
        for piece, number in self.ids.items():
            self.finder.add_word(piece, (-1 - len(piece), self.scores[number], number))
        if self.ids:
            self.finder.make_automaton()
        self.crosses = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.words = _Words(self._ids)

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        ordinary = [not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)) for i in range(len(model))]
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        scores = [model.get_score(i) for i in range(len(model))]
        used = [scores[i] for i in range(len(model)) if ordinary[i]]
        if all(score == int(score) for score in used):
            scores = [-math.log(2.0 - min(score, 0.0)) - math.log(math.log(len(used) + 2)) for score in scores]
        return cls([(model.id_to_piece(i) if ordinary[i] else "", scores[i]) for i in range(len(model))], byte_ids)

    def segment(self, text: str) -> list[tuple[int, int, int]]:
        """(start, end, piece id) of the best segmentation; the id is -1 for a character without a piece."""
        return [part for committed in self._committed(text) for part in committed]

    def _committed(self, text: str) -> Iterator[list[tuple[int, int, int]]]:
        """The best segmentation in runs, each given out as soon as it is final."""
        # Best score and id of the piece that ends at each open position; the first one is position ``done``.
        scores, numbers = [0.0], [-1]
        done, reached, unknown, check = 0, 0, self.unknown, 4 * self.longest
        for last, (before, gain, number) in self.finder.iter(text) if self.ids else ():
            while reached <= last:
                if reached - done > check:
                    meeting = self._meeting(numbers, done, reached)
                    yield self._path(numbers, done, meeting)
                    del scores[:meeting - done], numbers[:meeting - done]
                    done, check = meeting, max(4 * self.longest, 2 * len(scores))
                scores.append(scores[-1] + unknown)
                numbers.append(-1)
                reached += 1
            score = scores[before] + gain
            if score > scores[-1]:
                scores[-1], numbers[-1] = score, number
        yield self._path(numbers, done, reached)
        yield [(at, at + 1, -1) for at in range(reached, len(text))]

    def _path(self, numbers: list[int], done: int, end: int) -> list[tuple[int, int, int]]:
        """The pieces from ``done`` to ``end``."""
        path = []
        while end > done:
            number = numbers[end - done]
            start = end - self.lengths[number]
            path.append((start, end, number))
            end = start
        path.reverse()
        return path

    def _meeting(self, numbers: list[int], done: int, reached: int) -> int:
        """The last boundary that the paths of all positions lead through from which a piece can still go on."""
        open_ends = set(range(max(done, reached + 1 - self.longest), reached + 1))
        while len(open_ends) > 1:
            latest = max(open_ends)
            open_ends.remove(latest)
            open_ends.add(latest - self.lengths[numbers[latest - done]])
        return open_ends.pop()

    def _ids(self, marked: str) -> Iterator[int]:
        for committed in self._committed(marked):
            for start, end, number in committed:
                if number >= 0:
                    yield number
                else:
                    yield from (self.byte_ids[value] for value in marked[start:end].replace(SPACE, " ").encode("utf-8", "surrogatepass"))

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text; a space is added before it, as the vocabulary's first words have one."""
        if not text:
            return np.zeros(0, np.int32)
        literal = np.array([self.byte_ids[value] for value in SPACE.encode()], np.int32)
        parts = []
        for k, plain in enumerate(text.split(SPACE)):
            marked = (SPACE if not k else "") + plain.replace(" ", SPACE)
            if k:
                parts.append(literal)
            if self.crosses:
                parts.append(np.fromiter(self._ids(marked), np.int32))
            else:
                parts.append(self.words.ids(_WORD.findall(marked)))
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` turned into these ids."""
        return self.decode_all(ids, np.array([0, len(ids)]))[0]

    def decode_all(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts behind several runs of ids; ``bounds`` are the runs' offsets."""
        data, offsets = self.piece_bytes
        lengths = np.diff(offsets)[ids]
        ends = np.append(0, np.cumsum(lengths))[bounds]
        joined = data[ranges(offsets[ids], lengths)].tobytes()
        # The first byte of a text is the space that encode() put before it.
        return [joined[a + 1:b].decode("utf-8", "surrogatepass") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    @cached_property
    def piece_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """All ids' bytes in one array, and their offsets."""
        decoded = [piece.replace(SPACE, " ").encode("utf-8", "surrogatepass") for piece in self.texts]
        for value, number in enumerate(self.byte_ids):
            decoded[number] = bytes([value])
        return np.frombuffer(b"".join(decoded), np.uint8), np.append(0, np.cumsum([len(piece) for piece in decoded]))


class _Words(dict):
    """Remembers the ids of words; a missing word is segmented when it is first asked for."""

    def __init__(self, segment: Callable[[str], Iterable[int]]):
        super().__init__()
        self.segment, self.flat, self.ends = segment, array("i"), array("q", [0])

    def __missing__(self, word: str) -> int:
        self.flat.extend(self.segment(word))
        self.ends.append(len(self.flat))
        self[word] = number = len(self.ends) - 2
        return number

    def forget(self) -> None:
        self.clear()
        self.flat, self.ends = array("i"), array("q", [0])

    def ids(self, words: list[str]) -> np.ndarray:
        """The ids of several words, joined."""
        if len(self) > REMEMBERED_WORDS or len(self.flat) > 8 * REMEMBERED_WORDS:
            self.forget()
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        ends = np.frombuffer(self.ends, np.int64)
        found = np.frombuffer(self.flat, np.int32)[ranges(ends[numbers], ends[numbers + 1] - ends[numbers])] if self.flat else np.zeros(0, np.int32)
        return found


_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_LOADED: dict[str, Pieces] = {}


def _vocabulary(name: str) -> Pieces:
    """The vocabulary from a file that Spark sent to the task, loaded once per Python process."""
    if name not in _LOADED:
        _LOADED[name] = Pieces.load(SparkFiles.get(name))
    return _LOADED[name]


def _ship(documents: DataFrame, model_file: str) -> str:
    documents.sparkSession.sparkContext.addFile(model_file)
    return model_file.rsplit("/", 1)[-1]


def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids`` for every document; ``model_file`` is a SentencePiece model that the driver can read."""
    name = _ship(documents, model_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                lists = [None if text is None else vocabulary.encode(text) for text in part.column("text").to_pylist()]
                yield pa.record_batch([part.column("doc_id"), pa.array(lists, pa.list_(pa.int32()))], ["doc_id", "ids"])
        vocabulary.words.forget()
        pa.default_memory_pool().release_unused()

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(encode_batches, StructType([rows.schema["doc_id"], StructField("ids", ArrayType(IntegerType()))]))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text`` to rows with a column ``ids``; the other columns stay."""
    name = _ship(encoded, model_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                lists = part.column("ids")
                sizes = lists.value_lengths().fill_null(0).to_numpy()
                decoded = vocabulary.decode_all(lists.flatten().to_numpy(), np.append(0, np.cumsum(sizes)))
                texts = pa.array(decoded, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))
                yield pa.record_batch([*part.columns, texts], [*part.schema.names, "text"])

    return encoded.mapInArrow(decode_batches, StructType([*encoded.schema.fields, StructField("text", StringType())]))
