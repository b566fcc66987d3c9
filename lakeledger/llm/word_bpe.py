"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library.

For tokenizers whose normalizer turns white space into single blanks and whose words never hold a blank, a
text's ids are those of its chunks between white space, in order. A worker encodes a recurring chunk once,
which takes a fraction of the time of encoding every text anew.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lakeledger.llm.text_cache import MAX_BYTES, WordCache

#: ``str.split`` takes these for white space, the tokenizers' patterns do not.
SEPARATORS = re.compile("[\x1c-\x1f]")
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MARKS = r"!-&(-/:-@\[-`{-~"
#: Chunks of western letters and ASCII punctuation, but for the apostrophe, and their runs of either.
SIMPLE_CHUNK = re.compile(f"[{LETTERS}{MARKS}]+")
RUNS = re.compile(f"[{LETTERS}]+|[{MARKS}]+")


def read_tokenizer_file(spark: SparkSession, path: str) -> str:
    """The content of a tokenizer's JSON file."""
    return spark.read.text(path, wholetext=True).first().value


class WordTokenizer:
    """Encodes texts to packed little-endian 32-bit ids, without special tokens."""

    def __init__(self, tokenizer_file: str, cache_bytes: int = MAX_BYTES):
        tokenizer = Tokenizer.from_str(tokenizer_file)
        if tokenizer.normalizer is None or tokenizer.normalizer.normalize_str("a \t \nb") != "a b":
            raise ValueError("the tokenizer keeps white space apart; its texts can't be encoded in chunks")
        self._normalize = tokenizer.normalizer.normalize_str
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._tokenize = tokenizer.model.tokenize
        # Most new chunks are words with a comma or a capital. If the tokenizer splits those between letters and
        # punctuation, it need not be asked each time.
        self._splits_runs = self._pieces("Éa,b.-(ß") == self._pieces("éa") + [",", "b", ".-("] + self._pieces("ß")
        letters = RUNS.findall("".join(map(chr, range(0xC0, 0x100))))
        self._written = {ord(letter): "".join(self._pieces(letter)) for letter in "".join(letters).lower()}
        self._words = WordCache(self._word_ids, cache_bytes)
        self._chunks = WordCache(self._chunk_ids, cache_bytes)

    def _pieces(self, chunk: str) -> list[str]:
        return [word for word, _ in self._pre_tokenize(self._normalize(chunk))]

    def _word_ids(self, word: str) -> bytes:
        return array("I", [token.id for token in self._tokenize(word)]).tobytes()

    def _chunk_ids(self, chunk: str) -> bytes:
        if not (self._splits_runs and SIMPLE_CHUNK.fullmatch(chunk)):
            return b"".join(map(self._words.__getitem__, self._pieces(chunk)))
        lower = chunk.lower()
        if not chunk.isascii():
            return b"".join([self._words[run.translate(self._written)] for run in RUNS.findall(lower)])
        runs = [lower] if chunk.isalpha() else RUNS.findall(lower)
        # ASCII runs are written as they are, so they serve as chunks, too.
        return self._word_ids(chunk) if runs[0] == chunk else b"".join(map(self._chunks.__getitem__, runs))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for null."""
        if not text:
            return b""
        chunks = self._normalize(text).split(" ") if SEPARATORS.search(text) else text.split()
        return b"".join(map(self._chunks.__getitem__, chunks))


@lru_cache(maxsize=2)
def word_tokenizer(tokenizer_file: str, cache_bytes: int = MAX_BYTES) -> WordTokenizer:
    """The worker's tokenizer for this file content, with what it has cached."""
    return WordTokenizer(tokenizer_file, cache_bytes)
