"""SentencePiece encoding and decoding with forward scores shared by common word beginnings.

A text becomes words marked with where spaces were, cut where two characters
meet that no piece has together, such as a letter and a full stop; pieces never
cross these borders.  The distinct words of many texts are sorted, which makes
them a trie in depth-first order: each word takes over the forward scores of
the beginning that it shares with the word before it, and only the rest is
searched.

Two kinds of vocabulary are read.  In a unigram vocabulary the best path has
the highest sum of piece scores.  In a merge (BPE) vocabulary the only path
that counts is the one whose neighbouring pieces would not merge any
further; a step between two pieces that would is given no score.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from belay.llm.common import read_rows
from belay.llm.shingles import slices

MARK = "▁"  # stands for a space
PART_BYTES = 1 << 20  # text that is encoded at once
# What a Python worker remembers before it begins to forget:
MEMORY = 200_000  # words that came again, with their pieces
NEW = 100_000  # words that came once
STEPS = 500_000  # endings of words, and pairs of neighbouring pieces


@dataclass
class Vocabulary:
    """Pieces with ids and scores; characters without a piece are spelled in bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    bytes_: list[int]
    merges: bool
    prefix: bool = True
    apart: dict[str, dict[str, bool]] = field(default_factory=dict)
    moves: dict[str, tuple[str, list[tuple[int, str, dict[str, bool]]]]] = field(default_factory=dict)
    known: dict[str, bytes] = field(default_factory=dict)
    new: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.beginnings = {p[:n] for p in self.ids for n in range(1, len(p) + 1)}
        groups = [f"[{re.escape(''.join(sorted(g)))}]+" for g in self._groups()]
        alone = "".join(re.escape(p) for p in self.ids if len(p) == 1 and p != MARK)
        after = "|".join(groups + [f"[{alone}]"] * bool(alone))
        # Characters that may share a piece, with the marks before them, or a single character.
        self.word = re.compile("|".join([f"{MARK}+(?:{after})?", *groups, "."]), re.DOTALL)

    def _groups(self) -> list[set[str]]:
        """Characters that meet in pieces, directly or through others; no piece has characters of two groups."""
        groups: list[set[str]] = []
        for piece in self.ids:
            met = {c for c in piece if c != MARK and c in self.ids}
            if len(piece.replace(MARK, "")) > 1 and met and not any(met <= g for g in groups):
                touched = [g for g in groups if g & met]
                groups = [g for g in groups if not g & met] + [met.union(*touched)]
        return groups

    @classmethod
    def read(cls, path: str, merges: bool = True) -> Vocabulary:
        """Read a SentencePiece model file with byte pieces; ``merges`` tells a BPE from a unigram model."""
        with open(path, "rb") as file:
            model = SentencePieceProcessor(model_proto=file.read())
        plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i)
                                                              or model.is_byte(i) or model.is_unused(i))]
        names = {i: model.id_to_piece(i) for i in plain}
        return cls({names[i]: i for i in plain}, {names[i]: model.get_score(i) for i in plain},
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], merges)

    def merged(self, text: str) -> list[str]:
        """Merge characters pairwise, the best-scored piece first, the leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: (self.scores.get(parts[i] + parts[i + 1], -np.inf), -i))
            if parts[best] + parts[best + 1] not in self.scores:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces are what merging leaves of their text."""
        lefts = self.apart.setdefault(right, {})
        if left not in lefts:
            lefts[left] = self.merged(left + right) == ([left, right] if left else [right])
        return lefts[left]

    def advance(self, ending: str) -> tuple[str, list[tuple[int, str, dict[str, bool]]]]:
        """How a text that ends in ``ending`` can go on, and the pieces that end there, longest first.

        The first is its longest end with which some piece begins.  Pieces
        come with their length and what is known of pieces on their left.
        """
        known = self.moves.get(ending)
        if known is None:
            open_end = ending
            while open_end and open_end not in self.beginnings:
                open_end = open_end[1:]
            pieces = [(len(p), p, self.apart.setdefault(p, {}))
                      for p in (open_end[i:] for i in range(len(open_end))) if p in self.ids]
            known = self.moves[ending] = (open_end, pieces)
        return known

    def segment(self, words: list[str]) -> dict[str, bytes]:
        """The piece ids of each of the (distinct) words, as 32-bit integers."""
        out = {}
        # By prefix length: the best score, the last piece of the best path, and the end that pieces may continue.
        score, last, ends = [0.0], [""], [""]
        before = ""
        moves, merges = self.moves, self.merges
        for word in sorted(words):
            if len(word) == 1 and word not in self.ids:
                out[word] = array("i", [self.bytes_[b] for b in word.encode("utf-8", "replace")]).tobytes()
                continue
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del score[shared + 1:], last[shared + 1:], ends[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                ending = ends[-1] + word[end - 1]
                open_end, candidates = moves.get(ending) or self.advance(ending)
                best, piece = -math.inf, ""
                for length, part, lefts in candidates:
                    start = end - length
                    if merges:
                        left = last[start]
                        fits = lefts.get(left)
                        if fits or fits is None and self.stay_apart(left, part):
                            best, piece = 0.0, part
                            break
                    elif score[start] + self.scores[part] > best:
                        best, piece = score[start] + self.scores[part], part
                score.append(best)
                last.append(piece)
                ends.append(open_end)
            pieces, end = [], len(word)
            while end:
                pieces.append(self.ids[last[end]])
                end -= len(last[end])
            out[word] = array("i", reversed(pieces)).tobytes()
            before = word
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [self.word.findall((MARK + t if self.prefix and t else t).replace(" ", MARK)) for t in texts]
        distinct = set().union(*split)
        self.known.update((w, self.new.pop(w)) for w in distinct.intersection(self.new))
        ids = self.segment(list(distinct.difference(self.known)))
        self.new.update(ids)
        ids.update((w, self.known[w]) for w in distinct.intersection(self.known))
        self.forget(distinct)
        return [np.frombuffer(b"".join(map(ids.__getitem__, words)), dtype=np.int32) for words in split]

    def forget(self, recent: set[str]) -> None:
        """Keep what is remembered within its limits; of words that came again, the ``recent`` ones stay."""
        if len(self.new) > NEW:
            self.new = {}
        if len(self.known) > MEMORY:
            self.known = {w: self.known[w] for w in recent.intersection(self.known)}
        if len(self.moves) + sum(map(len, self.apart.values())) > STEPS:
            self.moves, self.apart = {}, {}

    def decoder(self) -> list[bytes]:
        """The bytes that each id stands for."""
        table = [b""] * (max([*self.ids.values(), *self.bytes_]) + 1)
        for piece, i in self.ids.items():
            table[i] = piece.replace(MARK, " ").encode()
        for b, i in enumerate(self.bytes_):
            table[i] = bytes([b])
        return table

    def decode(self, ids: np.ndarray, table: list[bytes]) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        text = b"".join(map(table.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.prefix else text


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per row of ``docs``: doc_id and ids, the pieces of the whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    null text has null ids, an empty text none.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"], PART_BYTES):
                part = batch.slice(start, end - start)
                ids = shipped.value.encode([t or "" for t in part["text"].to_pylist()])
                bounds = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                missing = part["text"].is_null()
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)), mask=missing)
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), lists], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``text``, decoded from ``ids``, to the rows of ``encoded`` (doc_id and ids)."""
    shipped = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shipped.value.decoder()
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                texts = [shipped.value.decode(x.values.to_numpy(), table) if x.is_valid else None for x in part["ids"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())],
                                                 names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, text string")


def piece_model() -> str:
    """The default vocabulary: the piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """All documents as piece ids, with their number and a checksum of the text decoded from them."""
    vocabulary = Vocabulary.read(model or piece_model())
    encoded = encode_texts(read_rows(spark, base, "documents"), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id", "ids", F.coalesce(F.size("ids"), F.lit(0)).alias("n_pieces"),
        F.crc32(F.col("text").cast("binary")).alias("decoded_crc32"))
