"""SentencePiece BPE encoding through a table of last tokens, and decoding.

For every prefix of a word, BPE's result has exactly one last token. An automaton
finds all vocabulary pieces that end at a position; the right one is the piece that
is compatible with the last token of the prefix before it, meaning that BPE
leaves the two side by side when it encodes just them. With this table filled from
left to right, the ids are read off backwards from the end of the word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.llm.memory import SLICE, Recent
from covisit.llm.storage import read_corpus

SPACE = "▁"


class PieceEncoder:
    """Encodes like the SentencePiece BPE model in ``model`` (its serialized bytes)."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        self.piece = [self.library.id_to_piece(i) for i in range(size)]
        self.score = [self.library.get_score(i) for i in range(size)]
        special = {i for i in range(size) if self.library.is_control(i) or self.library.is_unknown(i)
                   or self.library.is_unused(i) or self.library.is_byte(i)}
        self.id_of = {p: i for i, p in enumerate(self.piece) if i not in special}
        self.byte_id = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.together = Recent(self._compatible, 400_000)
        self.words = Recent(self.word)
        self.split = self._word_pattern().findall
        self.letters = {p for p in self.id_of if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.id_of.items():
            if self._merge(piece) == [i]:  # other pieces never appear in a result
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()

    def _word_pattern(self) -> re.Pattern:
        """Cuts a text where no piece can span: before spaces, around line ends that are
        no pieces, and between a letter and a sign that no piece has after a letter."""
        inner = {b for p in self.id_of for a, b in zip(p, p[1:], strict=False) if a.isalpha()}
        if SPACE in inner:
            return re.compile(".+", re.DOTALL)
        signs = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c not in inner)
        line = "" if any("\n" in p for p in self.id_of) else "\n"
        return re.compile(f"{SPACE}?[^\\W\\d_]++(?=[{re.escape(signs)}{SPACE}{line}]|\\Z)"
                          f"|{SPACE}*[^{SPACE}{line}]+|{SPACE}+" + ("|\n+" if line else ""))

    def _merge(self, text: str) -> list[int]:
        """Ids of a short text by merging the best-scored neighbours, leftmost first."""
        parts = list(text)
        while True:
            best = max(((self.score[i], -at) for at in range(len(parts) - 1)
                        if (i := self.id_of.get(parts[at] + parts[at + 1])) is not None), default=None)
            if best is None:
                return [self.id_of.get(p, -1) for p in parts]
            at = -best[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _compatible(self, pair: int) -> bool:
        """Whether BPE leaves two pieces side by side; ``pair`` is left << 32 | right."""
        left, right = pair >> 32, pair & 0xFFFFFFFF
        return self._merge(self.piece[left] + self.piece[right]) == [left, right]

    def _known(self, text: str) -> list[int]:
        """Ids of a text whose characters are all in the vocabulary."""
        last = [-1] * (len(text) + 1)
        together = self.together
        for end, (length, i) in self.automaton.iter(text):
            end += 1
            if last[end] < 0:
                if end > length:
                    left = last[end - length]
                    if left < 0 or not together[left << 32 | i]:
                        continue
                last[end] = i
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at -= len(self.piece[last[at]])
        return ids[::-1]

    def word(self, word: str) -> tuple[int, ...]:
        """Ids of one word with its leading spaces; unknown characters become their bytes."""
        if word.startswith(SPACE * 2):
            # Runs of spaces are pieces of equal score, which only their order of merging decides.
            spaces = len(word) - len(word.lstrip(SPACE))
            return tuple(self.library.encode(word.replace(SPACE, " ")[1:])) if spaces else ()
        if self.letters.issuperset(word):
            return tuple(self._known(word))
        ids, start = [], 0
        for at, char in enumerate(word):
            if char not in self.letters:
                ids += self._known(word[start:at]) + [self.byte_id[b] for b in char.encode()]
                start = at + 1
        return tuple(ids + self._known(word[start:]))

    def encode(self, text: str) -> list[int]:
        """All ids of ``text``, without begin or end ids."""
        words = self.split(self.library.normalize(text))
        return list(chain.from_iterable(map(self.words.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def with_pieces(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``piece_ids`` (array of INT) and ``decoded``, the text that those ids decode to.

    A null or empty text has no ids and decodes to the empty string. All rows and other columns stay.
    """
    @F.pandas_udf("piece_ids array<int>, decoded string")
    def pieces(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = _encoder(model)
        for texts in parts:
            for start in range(0, len(texts), SLICE):
                ids = [coder.encode(value or "") for value in texts.iloc[start:start + SLICE]]
                yield pd.DataFrame({"piece_ids": pd.Series([np.array(i, np.int32) for i in ids], dtype=object),
                                    "decoded": pd.Series([coder.decode(i) for i in ids], dtype=object)})

    kept = [F.col(c) for c in docs.columns if c not in ("piece_ids", "decoded")]
    return docs.withColumn("_pieces", pieces(F.col(text))).select(*kept, "_pieces.*")


def read_model(path: str | None = None) -> bytes:
    """Bytes of a SentencePiece model; by default the 32k BPE model in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document and the text they decode to, as digests."""
    coded = with_pieces(read_corpus(spark, data_dir, "documents").select("doc_id", "text"), read_model())
    listed = F.array_join(F.col("piece_ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("piece_ids").cast("bigint").alias("n_tokens"),
                        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
