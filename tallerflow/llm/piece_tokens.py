"""SentencePiece BPE encoding and decoding by prefix tables.

The encoding of a text's prefix ends in one certain token.  Going through the text, an automaton gives all
tokens that end at a character; the one that fits is compatible with the last token of the prefix before it,
which means that the two tokens' joint text is encoded as just these two.  The table of last tokens then
gives the ids from the end backwards.  Results equal those of the ``sentencepiece`` library.

No token goes from a word on to the next, so words are encoded one by one and a task remembers them.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallerflow.llm.memory import Memory
from tallerflow.sources.tables import read_table

#: Words and token pairs that a Python worker remembers at least.
REMEMBERED = 120_000
#: Rows that a task handles at a time.
STEP_ROWS = 1000
SPACE = "▁"


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceTokens:
    """Encodes texts to ids, as little-endian 32-bit integers, and decodes them."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        self.end_id = model.eos_id()
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {i for i in range(len(model)) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.pieces = [model.id_to_piece(i) for i in range(len(model))]
        self.scores = {p: model.get_score(i) for i, p in enumerate(self.pieces) if i not in special}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("tokens of this model reach over spaces")
        self.joined = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.plain = [b"" if i in special else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        for value, i in enumerate(self.bytes):
            self.plain[i] = bytes([value])
        self.names = np.array([str(i) for i in range(len(model))], object)
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            # Some pieces are never made by merging, as their parts go elsewhere first.
            if not (len(piece) > 1 and piece.strip(SPACE) == "") and self._merge(piece) == [piece]:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.fits = Memory(self._fits, REMEMBERED)
        self.words = Memory(self._encode, REMEMBERED)

    def _merge(self, text: str) -> list[str]:
        """Encode a short text by the definition: join the neighbours with the best score, the first of equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, tokens: tuple[int, int]) -> bool:
        """Whether the joint text of two tokens is encoded as these two."""
        a, b = self.pieces[tokens[0]], self.pieces[tokens[1]]
        return self._merge(a + b) == [a, b]

    def _word(self, word: str) -> list[int]:
        last = [-1] * (len(word) + 1)
        length = [1] * (len(word) + 1)
        found, fits = 0, self.fits
        for end, (token, size) in self.automaton.iter(word):
            end += 1
            if end != found:
                before = last[end - size]
                # Unknown characters (-1) join nothing, and neither does the start.
                if before < 0 or fits[before, token]:
                    last[end], length[end], found = token, size, end
        ids: list[int] = []
        at = len(word)
        while at:
            ids += [last[at]] if last[at] >= 0 else [self.bytes[b] for b in reversed(word[at - 1].encode())]
            at -= length[at]
        return ids[::-1]

    def _encode(self, text: str) -> bytes:
        """Ids of a word and the run of spaces before it, if any."""
        cuts = [at for at in range(1, len(text)) if text[at - 1 : at + 1] not in self.joined]
        if cuts:
            # No token goes over a cut (mostly before a full stop or comma), so words share what lies between them.
            return b"".join([self.words[text[a:b]] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)])
        word = text.lstrip(SPACE)
        spaces = len(text) - len(word)
        if spaces < 2:
            return _packed(self._word(text))
        # Spaces join each other last of all, so the last one is the word's if the word takes it.
        ids = self._word(SPACE + word) if word else []
        if word and ids[0] == self.ids[SPACE]:
            ids = ids[1:]
        elif word:
            spaces -= 1
        return _packed([self.ids[p] for p in self._merge(SPACE * spaces)] + ids)

    def encode(self, text: str | None) -> bytes:
        """All ids of a text, without an end id; null or empty: none."""
        if not text:
            return b""
        text = SPACE + text.replace(" ", SPACE)
        return b"".join(map(self.words.__getitem__, re.findall(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+", text)))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; control ids are left out, and so is the space that encoding puts first."""
        return b"".join(map(self.plain.__getitem__, ids.tolist())).removeprefix(b" ").decode(errors="replace")


@functools.cache
def piece_tokens(path: str) -> PieceTokens:
    """The worker's own tokenizer for a model file, kept between tasks."""
    return PieceTokens(path)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, STEP_ROWS) for batch in batches for at in range(0, batch.num_rows, STEP_ROWS))


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit integers, the end id last) of each row's whole ``text``.

    A null or empty text has the end id alone.  Repeated rows and rows without a ``doc_id`` are kept; other
    columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = piece_tokens(model_path)
        end = np.array([tokens.end_id], "<u4").tobytes()
        for batch in _steps(batches):
            ids = [tokens.encode(text) + end for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(encode, "doc_id long, ids binary")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``text`` and ``id_text`` (decimal ids joined by spaces)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = piece_tokens(model_path)
        for batch in _steps(batches):
            ids = [np.frombuffer(i.as_buffer(), "<u4") for i in batch["ids"]]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["ids"], pa.array([tokens.decode(i) for i in ids], pa.string()),
                pa.array([" ".join(tokens.names[i]) for i in ids], pa.string())], names=["doc_id", "ids", "text", "id_text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string, id_text string")


def piece_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode the whole ``documents`` table and decode it again, with digests of ids and text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(read_table(spark, data_dir, "documents"), path), path)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("id_text", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
