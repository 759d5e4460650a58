"""Byte-pair encoding of texts word by word, for steps that use the ids where they are made.

Spark splits each text at places that no token of the supported vocabularies
reaches across, so a text's ids are its words' ids in order. In each task Arrow
turns the words of a batch into a table of distinct words and positions into
it; the tokenizer sees a word only when the task's table lacks it, and the ids
are joined back by position. Nothing is shuffled, and a task holds one batch and
a table of bounded size. :mod:`tickwise.llm.distinct_words` encodes each word once
for the whole corpus instead, and decodes.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The zero-width place between a letter and a mark that ends its word.
WORD_END = r"(?=[.,;:!?*$%&#])(?<=\p{L})"
#: For vocabularies that drop white space: words without it.
BARE_WORDS = rf"[ \n]+|{WORD_END}"
#: For vocabularies that keep white space: words with the white space before them.
SPACED_WORDS = rf"(?=[ \n])(?<=\P{{IsWhite_Space}})|{WORD_END}"

#: Words of Latin letters, perhaps after one space. They are one unit to every supported
#: vocabulary, and normal forms and case rules treat their letters one by one.
LATIN_WORD = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+")

#: Half the number of words that a worker remembers, and the longest word it remembers.
TABLE_WORDS = 300_000
TABLE_CHARS = 48


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_words(text: str | Column, keep_space: bool) -> Column:
    """The text's words, in order; a null text is an empty one."""
    text = F.col(text) if isinstance(text, str) else text
    return F.split(F.coalesce(text, F.lit("")), SPACED_WORDS if keep_space else BARE_WORDS, -1).alias("words")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable ones as they are, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordTable:
    """Ids of distinct words, as little-endian unsigned 32-bit integers.

    The words used last are kept: when ``recent`` is full it becomes ``older``, and what was older is dropped.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keeps_space = self.tokenizer.normalizer is None
        self.letters = _byte_letters()
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode_word(self, word: str) -> bytes:
        """A word of Latin letters goes straight to the merges; any other through the whole tokenizer."""
        if LATIN_WORD.fullmatch(word):
            letters = word.encode().decode("latin-1").translate(self.letters)
            return array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def lookup(self, words: list[str]) -> list[bytes]:
        """Ids of each of the distinct ``words``."""
        out = []
        for word in words:
            if not self.keeps_space and LATIN_WORD.fullmatch(word):
                word = word.lower()
            ids = self.recent.get(word)
            if ids is None:
                ids = self.older.get(word)
                if ids is None:
                    ids = self.encode_word(word)
                if len(word) <= TABLE_CHARS:
                    if len(self.recent) >= TABLE_WORDS:
                        self.recent, self.older = {}, self.recent
                    self.recent[word] = ids
            out.append(ids)
        return out

    def encode(self, words: pa.ListArray) -> Iterator[bytes]:
        """The ids of each text, given its words."""
        flat = words.flatten().dictionary_encode()
        table = self.lookup(flat.dictionary.to_pylist())
        positions = flat.indices.to_numpy()
        ends = words.value_lengths().to_numpy(zero_copy_only=False).cumsum().tolist()
        start = 0
        for end in ends:
            yield b"".join([table[i] for i in positions[start:end].tolist()])
            start = end


@functools.lru_cache(maxsize=2)
def word_table(path: str) -> WordTable:
    """The worker's table for a vocabulary; it stays from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
    return WordTable(path)
