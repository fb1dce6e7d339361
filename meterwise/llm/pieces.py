"""Sentence pieces: split texts into the vocabulary's pieces of best total score, and join them again.

An Aho-Corasick automaton over all pieces reads a text once.  At each position
its output links name every piece that ends there, longest first, and each may
improve the best score of a split up to that position.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.columns import text_function

BLANK = "▁"  # stands for a space in pieces
CACHED_CHUNKS = 300_000
UNKNOWN_PENALTY = 10.0


@dataclass
class Vocabulary:
    """Pieces with their scores, and the pieces that stand for single bytes."""

    pieces: list[str]
    scores: list[float]
    matched: list[int]
    byte_ids: list[int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
        return cls(
            [model.id_to_piece(i) for i in ids],
            [model.get_score(i) for i in ids],
            [i for i in ids if not special(i)],
            [i for i in ids if model.is_byte(i)],
        )


class PieceCodec:
    """Encodes and decodes whole texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.pieces, self.byte_ids = vocabulary.pieces, vocabulary.byte_ids
        self.byte_of = {piece: value for value, piece in enumerate(vocabulary.byte_ids)}
        self.automaton = ahocorasick.Automaton()
        for i in vocabulary.matched:
            self.automaton.add_word(self.pieces[i], (len(self.pieces[i]), vocabulary.scores[i], i))
        self.automaton.make_automaton()
        self.unknown = min(vocabulary.scores) - UNKNOWN_PENALTY
        # No piece may cross a cut; where some piece has a blank after other characters, texts stay whole.
        inner = any(re.search(f"[^{BLANK}]{BLANK}", self.pieces[i]) for i in vocabulary.matched)
        self.chunks = re.compile("(?s).+" if inner else f"{BLANK}*[^{BLANK}]+|{BLANK}+")
        self.seen: dict[str, list[int]] = {}

    def split(self, chunk: str) -> list[int]:
        """Ids of the split with the best total score; characters in no piece become their bytes."""
        size = len(chunk)
        best, last = [0.0] + [float("-inf")] * size, [(0, -1)] * (size + 1)
        reached = 0  # ends up to here have their final score

        def settle(end: int) -> None:
            """Offer a single unknown character wherever no piece covers exactly it."""
            nonlocal reached
            while reached < end:
                reached += 1
                if not single[reached] and best[reached - 1] + self.unknown > best[reached]:
                    best[reached], last[reached] = best[reached - 1] + self.unknown, (reached - 1, -1)

        single = [False] * (size + 1)
        for at, (length, score, piece) in self.automaton.iter(chunk):
            end = at + 1
            settle(end - 1)
            single[end] |= length == 1
            if (total := best[end - length] + score) > best[end]:
                best[end], last[end] = total, (end - length, piece)
        settle(size)
        ids: list[int] = []
        while size:
            start, piece = last[size]
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(chunk[start:size].encode())] or [0]
            size = start
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Piece ids of a whole text, with a blank before its start; none for an empty text."""
        ids: list[int] = []
        for chunk in self.chunks.findall(BLANK + text.replace(" ", BLANK)) if text else ():
            found = self.seen.get(chunk)
            if found is None:
                found = self.split(chunk)
                if len(self.seen) >= CACHED_CHUNKS:
                    self.seen.clear()
                if len(chunk) <= 64:
                    self.seen[chunk] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; bytes that form no character become replacement characters."""
        parts, pieces, byte_of = [], self.pieces, self.byte_of
        for i in ids:
            parts.append(bytes([byte_of[i]]) if i in byte_of else pieces[i].replace(BLANK, " ").encode())
        return b"".join(parts).decode("utf-8", "replace")[1:]


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pieces of each row of ``docs`` (doc_id, text).

    Returns doc_id, ids, n_pieces and restored (decoding gives the text back;
    false only where a text itself holds the blank mark).  NULL and empty texts
    have no pieces.  One row per input row.
    """

    def start():
        codec = PieceCodec(vocabulary)

        def code(text: str) -> tuple[list[int], int, bool]:
            ids = codec.encode(text)
            return ids, len(ids), codec.decode(ids) == text

        return code

    coded = text_function("struct<ids: array<int>, n_pieces: bigint, restored: boolean>", start)
    return docs.select("doc_id", coded(F.col("text")).alias("coded")).select("doc_id", "coded.*")


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Pieces of every document; ``model`` is a SentencePiece file, by default the one in $TOKENIZER_DIR."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), Vocabulary.load(model))
