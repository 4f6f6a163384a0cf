"""Benchmark decontamination by q-gram filtering and banded alignment.

If a passage of ``m`` bytes occurs in a text with at most ``k`` edits, the two
share at least ``m + 1 - q - k * q`` runs of ``q`` bytes (the q-gram lemma), and
these lie on diagonals at most ``k`` apart. Shared q-grams are counted in
overlapping diagonal bands; a band that reaches the bound is aligned with the
passage by dynamic programming over the band, which decides.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.bytes import LOWER, text_blocks

#: Length of a q-gram in bytes, 9 to 16. Shorter ones allow more edits but are shared by chance far more often.
Q = 10
#: Edits allowed, as a share of a passage's bytes.
EDIT_SHARE = 0.08
#: Longer benchmark items are cut into passages of at most this many bytes, each searched for itself.
PASSAGE_BYTES = 400
#: Items longer than a window are also cut into overlapping windows: their length, and from one's start to the next. An excerpt of both together holds a whole one.
WINDOW_BYTES, WINDOW_STEP = 200, 50
#: Benchmark text (overlaps included) searched in one pass over the documents; more text means more passes.
PASS_BYTES = 4 << 20
MATCHES = "doc_id long, item_id long, start long, edits int"

#: Letters A-Z in lower case, white space as a space.
_FOLD = LOWER.copy()
_FOLD[9:14] = 32
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS = 22


def _qgrams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` bytes from every position on."""
    packed = data.astype(np.uint64)
    for width in (1, 2, 4):
        packed = packed[:-width] | (packed[width:] << np.uint64(8 * width))
    return packed[: 8 - Q] * _MULTIPLIER + packed[Q - 8 :]


def edit_distance(passage: np.ndarray, region: np.ndarray, diagonal: int, band: int, limit: int) -> int:
    """Least edits between ``passage`` and any part of ``region`` on the diagonals
    ``diagonal`` to ``diagonal + band`` (position in the region less position in
    the passage), or ``limit + 1`` if there are more."""
    width, far = band + 1, limit + 1
    steps = np.arange(width)
    at = diagonal + steps
    row = np.where((at >= 0) & (at <= len(region)), 0, far)
    for i, byte in enumerate(passage):
        at = diagonal + i + steps
        inside = (at >= 0) & (at < len(region))
        same = inside & (region[np.clip(at, 0, max(len(region) - 1, 0))] == byte) if len(region) else inside
        new = np.where(inside, row + ~same, far)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        valid = (at + 1 >= 0) & (at + 1 <= len(region))
        new = np.where(valid, new, far)
        row = np.minimum(np.minimum.accumulate(new - steps) + steps, far)
        row[~valid] = far
        if row.min() >= far:
            return far
    return int(row.min())


def passages(data: np.ndarray) -> list[np.ndarray]:
    """The parts of an item that are searched. Windows find short excerpts; longer
    passages allow more edits in one place."""
    if len(data) <= WINDOW_BYTES:
        return [data]
    last = len(data) - WINDOW_BYTES
    windows = [data[i : i + WINDOW_BYTES] for i in [*range(0, last, WINDOW_STEP), last]]
    return np.array_split(data, -(-len(data) // PASSAGE_BYTES)) + windows


class PassageIndex:
    """All q-grams of a bounded set of passages, sorted."""

    def __init__(self, items: list[tuple[int, str]]):
        self.passages, self.items, self.limits, grams, owners, places = [], [], [], [], [], []
        for item, text in items:
            data = _FOLD[np.frombuffer((text or "").encode(), np.uint8)]
            for part in passages(data):
                if len(part) < Q:
                    continue
                own = _qgrams(part)
                self.limits.append(min(int(EDIT_SHARE * len(part)), (len(part) - Q) // Q))
                grams.append(own)
                owners.append(np.full(len(own), len(self.items)))
                places.append(np.arange(len(own)))
                self.passages.append(part)
                self.items.append(item)
        grams = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(grams, kind="stable")
        self.keys, self.first = np.unique(grams[order], return_index=True)
        self.first = np.append(self.first, len(grams))
        self.owner = np.concatenate(owners)[order] if owners else order
        self.place = np.concatenate(places)[order] if places else order
        self.limits = np.array(self.limits, np.int64)
        self.sizes = np.array([len(p) for p in self.passages], np.int64)
        self.needed = self.sizes + 1 - Q - self.limits * Q
        self.known = np.zeros(1 << _BITS, bool)
        self.known[self._slot(self.keys)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * _MULTIPLIER) >> np.uint64(64 - _BITS)

    def search(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int]]:
        """``(row, item, start, edits)`` of the best match of each item in each row."""
        if len(data) < Q or not len(self.keys):
            return []
        data = _FOLD[data]
        grams = _qgrams(data)
        hits = np.flatnonzero(self.known[self._slot(grams)])
        at = np.minimum(np.searchsorted(self.keys, grams[hits]), len(self.keys) - 1)
        real = self.keys[at] == grams[hits]
        hits, at = hits[real], at[real]
        rows = np.searchsorted(offsets, hits, "right") - 1
        real = hits + Q <= offsets[rows + 1]
        hits, at, rows = hits[real], at[real], rows[real]
        copies = self.first[at + 1] - self.first[at]
        entry = np.repeat(self.first[at] - np.append(0, np.cumsum(copies)[:-1]), copies) + np.arange(copies.sum())
        owner, row = self.owner[entry], np.repeat(rows, copies)
        diagonal = np.repeat(hits, copies) - offsets[row] - self.place[entry]
        # Band b of a passage holds the diagonals b * (k + 1) to (b + 2) * (k + 1) - 1, so any k + 1 neighbours share one.
        step = self.limits[owner] + 1
        band = diagonal // step
        keys = np.stack([np.tile(row, 2), np.tile(owner, 2), np.concatenate([band, band - 1])])
        top = band.max(initial=0) - band.min(initial=0) + 2
        code = (keys[0] * len(self.items) + keys[1]) * top + keys[2] - band.min(initial=0) + 1
        code, first, count = np.unique(code, return_index=True, return_counts=True)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        whole: dict[tuple[int, int], int] = {}
        for i in first[count >= self.needed[keys[1][first]]]:
            row, owner, band = keys[:, i]
            limit, passage = int(self.limits[owner]), self.passages[owner]
            low = int(band) * (limit + 1)
            text = data[offsets[row] : offsets[row + 1]]
            start = max(0, low)
            pair = (int(row), int(owner))
            if pair not in whole:
                whole[pair] = text.tobytes().find(passage.tobytes())
            if whole[pair] >= 0:
                start, edits = whole[pair], 0
            else:
                region = text[start : low + 3 * limit + 2 + len(passage)]
                edits = edit_distance(passage, region, low - start, 2 * limit + 1, limit)
            if edits <= limit:
                key = (int(row), self.items[owner])
                best[key] = min(best.get(key, (edits, start)), (edits, start))
        return [(row, item, start, edits) for (row, item), (edits, start) in sorted(best.items())]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where passages of ``benchmark`` (``item_id``, ``text``) stand in the whole
    texts of ``docs`` (``doc_id``, ``text``), up to case, kind of white space and
    edits in 8 % of its bytes. Items of up to ``WINDOW_BYTES`` must stand there whole;
    of longer ones, any excerpt of ``WINDOW_BYTES + WINDOW_STEP`` bytes is found.

    One row per document and item: ``doc_id``, ``item_id``, ``start`` (about the
    first byte of the best match) and ``edits``. Null and empty texts match
    nothing; nor do items shorter than ``Q`` bytes, which any text may hold by
    chance. Repeated rows are each searched, and repeated items count once. The
    benchmark is read in passes of bounded size, whatever its length."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    items: list[tuple[int, str]] = []
    size = 0

    def scan(index: PassageIndex) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, _, data, offsets in text_blocks(batch["text"]):
                    if rows := index.search(data, offsets):
                        at, item, place, edits = (np.array(x) for x in zip(*rows))
                        yield pa.RecordBatch.from_arrays(
                            [batch["doc_id"].take(pa.array(at + start)), pa.array(item, pa.int64()), pa.array(place, pa.int64()), pa.array(edits, pa.int32())],
                            ["doc_id", "item_id", "start", "edits"],
                        )

        return texts.mapInArrow(search, MATCHES)

    for item in benchmark.where("text is not null and item_id is not null").select("item_id", "text").distinct().toLocalIterator():
        items.append((item[0], item[1]))
        size += len(item[1]) * (1 + WINDOW_BYTES // WINDOW_STEP if len(item[1]) > WINDOW_BYTES else 1)
        if size > PASS_BYTES:
            found = scan(PassageIndex(items)) if found is None else found.unionByName(scan(PassageIndex(items)))
            items, size = [], 0
    if items:
        found = scan(PassageIndex(items)) if found is None else found.unionByName(scan(PassageIndex(items)))
    return found if found is not None else spark.createDataFrame([], MATCHES)
