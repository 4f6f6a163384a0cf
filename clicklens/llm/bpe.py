"""Byte-pair encoding and decoding with a published word-level vocabulary.

A word is a doubly linked list of symbols. A priority queue holds the rank of
every adjacent pair that has a merge; the lowest rank is merged first, the
leftmost of equals, and entries whose symbols have changed since are skipped.
Ids are kept packed (little-endian unsigned 32-bit) so that a text's tokens are
one compact binary value.
"""

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Words and pieces of text that a worker remembers with their ids, each; it starts afresh when full.
REMEMBERED_WORDS = 1 << 19
#: Characters encoded before the results are handed back to Spark.
BATCH_CHARS = 1 << 20

# White space as Unicode defines it; Python's own \s also takes four control characters.
_SPACE = r"\t-\r \x85\xa0  -     　"
_CONTROL = regex.compile("[\x1c-\x1f]")
_WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself if printable in Latin-1, else the next free one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(other)) for b in range(256)]


class BytePairCodec(dict):
    """Maps a lower-cased piece of text without white space to its packed ids,
    encoding it when first asked.

    ``path`` names a ``tokenizers`` JSON file with a BPE model of word ends."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (self.ids | self.special).items()}
        self.symbols = byte_symbols()
        self.words = {}

    def __reduce__(self):
        return _restore, (vars(self) | {"words": {}},)

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply all merges to one word's symbols."""
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks, queue = self.ranks, []
        for i in range(n - 1):
            rank = ranks.get((symbols[i], symbols[i + 1]))
            if rank is not None:
                queue.append((rank, i, symbols[i], symbols[i + 1]))
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j] = left + right, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < n:
                    rank = ranks.get((symbols[a], symbols[b]))
                    if rank is not None:
                        heapq.heappush(queue, (rank, a, symbols[a], symbols[b]))
        return [s for s in symbols if s]

    def word(self, word: str) -> bytes:
        """Packed ids of one word."""
        packed = self.words.get(word)
        if packed is None:
            symbols = [self.symbols[b] for b in word.encode("utf-8")]
            symbols[-1] += self.end
            packed = np.array([self.ids[s] for s in self.merge(symbols)], "<u4").tobytes()
            if len(self.words) >= REMEMBERED_WORDS:
                self.words.clear()
            self.words[word] = packed
        return packed

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        packed = self[piece] = b"".join(map(self.word, _WORD.findall(piece)))
        return packed

    def encode(self, text: str) -> bytes:
        """Packed ids of ``text``. Strings of special tokens become those tokens."""
        if any(s in text for s in self.special):
            pieces = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
        else:
            pieces = [text]
        out = []
        for piece in pieces:
            if piece in self.special:
                out.append(np.array([self.special[piece]], "<u4").tobytes())
            elif piece:
                if not piece.isascii():
                    # Each character is lower-cased for itself: no special form of sigma at a word's end.
                    piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
                piece = piece.lower()
                # str.split() takes four control characters for white space that belong to words here.
                out += map(self.word, _WORD.findall(piece)) if _CONTROL.search(piece) else map(self.__getitem__, piece.split())
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        """The vocabulary strings of packed ids, one space between them."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def _restore(state: dict) -> BytePairCodec:
    codec = BytePairCodec.__new__(BytePairCodec)
    vars(codec).update(state)
    return codec


def vocabulary_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """Encode and decode every whole ``text``: ``key``, ``ids`` (packed binary,
    four bytes a token) and ``decoded``. A null text counts as empty and gives
    no ids and an empty string; repeated rows are encoded each for itself."""
    # A worker process unpacks a broadcast value once and keeps it, with the words it remembers, for all its tasks.
    shared = docs.sparkSession.sparkContext.broadcast(BytePairCodec(path))
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            start, ids, decoded, size = 0, [], [], 0
            for row, text in enumerate(batch[1]):
                text = text.as_py() or ""
                ids.append(codec.encode(text))
                decoded.append(codec.decode(ids[-1]))
                size += len(text)
                if size > BATCH_CHARS or row == len(batch) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [batch[0][start : row + 1], pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], [key, "ids", "decoded"]
                    )
                    start, ids, decoded, size = row + 1, [], [], 0

    return docs.select(key, "text").mapInArrow(encode, f"`{key}` {kind}, ids binary, decoded string")
