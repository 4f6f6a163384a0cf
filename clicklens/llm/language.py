"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts of up to ``DEPTH`` bytes. A byte
costs ``log2((n + d) / c)`` bits in a context seen ``n`` times with ``d``
different followers, ``c`` times with this byte; a byte new to the context
first costs an escape of ``log2((n + d) / d)`` bits and is then coded in the
next shorter context (PPM's method C, without exclusions). The language with
the shortest code wins. Statistics are frozen after training, so the code
length of a text is a sum of table entries and texts are scored independently.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.bytes import LOWER, row_sums, text_blocks
from clicklens.llm.common import about

#: Longest context in bytes.
DEPTH = 3
#: About so many labelled texts train the trees.
TRAINING_TEXTS = 8_000
UNKNOWN = "und"


def _grams(data: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Each byte with the ``depth`` bytes before it, packed into an integer;
    zeros stand before the start of a row."""
    codes = LOWER[data].astype(np.int64)
    packed = codes.copy()
    at = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for k in range(1, depth + 1):
        earlier = np.zeros_like(codes)
        earlier[k:] = codes[:-k] if k < len(codes) else codes[:0]
        earlier[at < k] = 0
        packed |= earlier << (8 * k)
    return packed


def _count_grams(depth: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for start, end, data, offsets in text_blocks(batch["text"]):
                grams, lengths = _grams(data, offsets, depth), np.diff(offsets)
                for lang in set(langs[start:end]):
                    mine = np.repeat(langs[start:end] == lang, lengths)
                    gram, n = np.unique(grams[mine], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(gram), pa.string()), "gram": gram, "n": n})

    return count


class ContextTrees:
    """Frozen context trees of several languages as sorted tables.

    ``costs[k]`` holds, for every byte after a context of ``k`` bytes that any
    language knows, its full code length in each language; ``escapes[k]`` holds
    the escape cost of every such context."""

    def __init__(self, langs: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray, depth: int):
        self.langs, self.depth = langs, depth
        self.grams, self.costs, self.contexts, self.escapes = [], [], [], []
        shorter = np.full((1, len(langs)), 8.0)
        for k in range(depth + 1):
            keys, at = np.unique(gram & ((1 << (8 * (k + 1))) - 1), return_inverse=True)
            c = np.zeros((len(keys), len(langs)))
            np.add.at(c, (at, lang), n)
            contexts, of = np.unique(keys >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(langs)))
            np.add.at(total, of, c)
            np.add.at(kinds, of, c > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
                seen = np.log2((total + kinds)[of] / c)
            below = shorter[np.searchsorted(self.grams[-1], keys & ((1 << (8 * k)) - 1))] if k else shorter
            shorter = np.where(c > 0, seen, escape[of] + below)
            self.grams.append(keys)
            self.costs.append(shorter)
            self.contexts.append(contexts)
            self.escapes.append(escape)
        # Most bytes are found in one step: each slot of a hash table names the
        # longest known byte run that falls there, the most frequent one if several do.
        self.shift = 64 - max(10, len(keys).bit_length() + 2)
        self.slots = np.zeros(1 << (64 - self.shift), np.int64)
        order = np.argsort(c.sum(1), kind="stable")
        self.slots[self._slot(keys[order])] = order

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return ((grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(self.shift)).astype(np.int64)

    def bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length of every row in every language."""
        total = np.zeros((len(offsets) - 1, len(self.langs)))
        if not len(data):
            return total
        grams = _grams(data, offsets, self.depth)
        at = self.slots[self._slot(grams)]
        costs = self.costs[-1][at]
        left = np.flatnonzero(self.grams[-1][at] != grams)
        costs[left] = 0
        for k in range(self.depth, -1, -1):
            own = grams[left] & ((1 << (8 * (k + 1))) - 1)
            at = np.minimum(np.searchsorted(self.grams[k], own), len(self.grams[k]) - 1)
            known = self.grams[k][at] == own
            costs[left[known]] += self.costs[k][at[known]]
            left, own = left[~known], own[~known] >> 8
            at = np.minimum(np.searchsorted(self.contexts[k], own), len(self.contexts[k]) - 1)
            known = self.contexts[k][at] == own
            costs[left[known]] += self.escapes[k][at[known]]
        costs[left] += 8
        return row_sums(costs, offsets)


def train_context_trees(labelled: DataFrame, depth: int = DEPTH, texts: int = TRAINING_TEXTS) -> ContextTrees | None:
    """Trees for every value of ``lang`` from ``text``, ``lang`` and ``doc_id``.

    Rows with a null text or language are left out. Byte runs seen once in a
    language are not kept once there are enough texts to choose from. Returns
    None if nothing is left to learn from."""
    known = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = (
        about(known, "doc_id", texts)
        .select("lang", "text")
        .mapInArrow(_count_grams(depth), "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    table = counts.where("n > 1").toArrow()
    if not len(table):
        return None
    langs = sorted(set(table["lang"].to_pylist()))
    index = pa.compute.index_in(table["lang"], value_set=pa.array(langs)).to_numpy()
    return ContextTrees(langs, index, table["gram"].to_numpy(), table["n"].to_numpy(), depth)


def identify_language(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (share of the winner in the probability that
    the languages give the text) and ``bits_per_byte`` of the winner to ``docs``.

    A null text and a text without any letter get ``und`` and 0; so do all
    texts if there are no trees. Of equally good languages the first in
    alphabetical order wins. Columns of ``docs`` with the new names are
    replaced; all others stay."""
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("bits_per_byte", pa.float64())])

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            langs, scores, rates = [], [], []
            for _, _, data, offsets in text_blocks(texts):
                bits = trees.bits(data, offsets)
                best = bits.argmin(1)
                least = bits[np.arange(len(bits)), best]
                langs += [trees.langs[i] for i in best]
                scores.append(1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1))
                rates.append(least / np.maximum(np.diff(offsets), 1))
            columns = [pa.array(langs, pa.string())] + [pa.array(np.concatenate(x) if x else [], pa.float64()) for x in (scores, rates)]
            yield pa.StructArray.from_arrays(columns, fields=list(kind))

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) if trees else F.lit(False)
    none = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte"))
    found = classify.asNondeterministic()(F.col("text")) if trees else none
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score", "bits_per_byte", "_found", "_readable")]
    return (
        docs.withColumn("_readable", readable)
        .withColumn("_found", found)
        .select(*kept, *(F.when(F.col("_readable"), F.col(f"_found.{c}")).otherwise(none[c]).alias(c) for c in ("lang_pred", "score", "bits_per_byte")))
    )
