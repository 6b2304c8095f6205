"""Token ids of whole texts by a word-level BPE tokenizer, with each word encoded once.

The tokenizer's rules never join characters across white space, so a text's ids are those of its words
in a row.  Words repeat, so a task looks most of them up.  Results equal those of ``Tokenizer.encode``.
"""

from __future__ import annotations

import functools
import re
import struct
from collections.abc import Iterable, Iterator
from operator import attrgetter

from tokenizers import Tokenizer, pre_tokenizers

from tallerflow.llm.memory import Memory

#: Words that a Python worker remembers at least.
REMEMBERED_WORDS = 300_000

#: Letters that the tokenizer lower-cases one by one.
_PLAIN = re.compile("[a-zÀ-ÖØ-Þß-öø-ÿ]+")
#: Punctuation between a letter and white space, which the tokenizer never joins with the letter.
_MARKS = re.compile(rb"([!-/:-@[-`{-~](?:(?<=[a-z].)|(?<=\xc3[\x98-\xb6\xb8-\xbf].))[!-/:-@[-`{-~]*)(?=[ \t-\r]|\Z)")
#: Texts are encoded in runs of about so many bytes, and each distinct word of a run is looked up once.
RUN_BYTES = 1 << 20

_ID = attrgetter("id")


class WordTokens:
    """Encodes texts to ids, as little-endian 32-bit integers."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.words = Memory(self._word, REMEMBERED_WORDS)
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_level = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if _PLAIN.fullmatch(text):
            text = text if text.isascii() else text.lower().translate(self.byte_level)
            ids = list(map(_ID, self.model.tokenize(text)))
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _run(self, texts: list[list[bytes]]) -> Iterator[bytes]:
        ids = {word: self.words[word] for word in set().union(*texts)}
        for words in texts:
            yield b"".join(map(ids.__getitem__, words))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """All ids of each text; null: none."""
        run: list[list[bytes]] = []
        size = 0
        for text in texts:
            data = (text or "").encode()
            # In small letters and without punctuation, most words are the same.  Special tokens count only as they are written.
            if b"<|" not in data:
                data = _MARKS.sub(rb" \1", data.lower())
            run.append(data.split())
            size += len(data)
            if size >= RUN_BYTES:
                yield from self._run(run)
                run, size = [], 0
        yield from self._run(run)


@functools.cache
def word_tokens(path: str) -> WordTokens:
    """The worker's own tokenizer for a file, kept between tasks."""
    return WordTokens(path)
