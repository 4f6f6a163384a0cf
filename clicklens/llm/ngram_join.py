"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

Two texts link if the sets of their distinct shingles (runs of ``WIDTH``
words) reach a Jaccard similarity of ``PERCENT`` %. The search follows the
adaptive prefix join (Wang, Li and Feng, 2012). All shingles have one global
order, rare ones first. Of two texts that link, the first ``n - required + l``
shingles of both have at least ``l`` in common, for every ``l``. A longer prefix
costs more look-ups but asks for more matches before a pair is verified, so each
text takes the ``l`` with the least estimated cost. Most shingles of a prefix occur
in no other one; a bit map of fixed size tells them, and only the others are kept.

Texts with equal sets are joined as one. Pairs with enough matches, directly or
through others, form a group, and only texts of a group meet. A shingle that very
many texts have in their prefix is not expanded into pairs: its texts share a group.

A large group is searched in two steps, as the texts of one are mostly copies of
each other. First each text meets those of one block, and a few texts that all
blocks of the group get; this connects the copies, at one look at each text. Then
only pairs that this left apart have to meet: the texts outside the group's
largest component meet all others, cut into blocks by set size and hash. A task
returns the links that connect its texts, not all pairs.
"""

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.bytes import LOWER, mix, row_sums, shingles, text_blocks, word_hashes, words
from clicklens.llm.common import bounded_ids, cut_lineage
from clicklens.llm.components import connected_components

WIDTH = 4
PERCENT = 85
#: Longest choice of ``l``.
MOST_MATCHES = 4
#: Cost of verifying a pair, in look-ups.
VERIFY_COST = 8
#: Shingles whose frequency shapes the global order: the most frequent ones, at 16 bytes each.
COUNTED_SHINGLES = 1 << 20
#: A prefix shingle of more texts than this puts them in one group instead of giving pairs.
MOST_PAIRED = 50
#: Texts of one block of a large group.
BLOCK_TEXTS = 500
#: Texts of a large group that all of its first blocks get, about.
SHARED_TEXTS = 25
#: Parts in which hashes of prefixes are searched for repeated ones (2 to this power).
PART_BITS = 8
#: Size of the bit map of repeated hashes (2 to this power, in bits).
MAP_BITS = 27


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, hashes, offsets)`` of blocks of rows: each row's distinct
    shingles in ascending order."""
    for start, end, data, offsets in text_blocks(texts):
        data = LOWER[data]
        begins, ends, first = words(data, offsets)
        found, row = shingles(word_hashes(data, begins, ends), first, width)
        order = np.lexsort((found, row))
        found, row = found[order], row[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
        yield start, found[new], np.searchsorted(row[new], np.arange(end - start + 1))


def _frequent(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles and how often they were seen. Shingles that
    are rare within every task are not counted: they come first in any case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashes for _, hashes, _ in shingle_sets(batch["text"], width)]
            if found:
                shingle, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_pydict({"shingle": shingle[n > 2].view(np.int64), "n": n[n > 2]})

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    table = counts.orderBy(F.desc("n"), "shingle").limit(COUNTED_SHINGLES).toArrow()
    shingle = table["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingle)
    return np.append(shingle[order], np.uint64((1 << 64) - 1)), np.append(table["n"].to_numpy()[order], 1)


def _cutter(docs: DataFrame, width: int, percent: int) -> Callable[[pa.Array], Iterator[tuple]]:
    """A function that gives, for blocks of texts, the first row, the shingle sets and their
    offsets, each text's ``l``, and the prefixes: length, shingles and the ``l`` from which
    on a shingle belongs to the prefix."""
    known, times = _frequent(docs, width)

    def cut(texts: pa.Array) -> Iterator[tuple]:
        for start, found, offsets in shingle_sets(texts, width):
            n = np.diff(offsets)
            row = np.repeat(np.arange(len(n)), n)
            at = np.searchsorted(known, found)
            seen = np.where(known[at] == found, times[at], 1)
            order = np.lexsort((found, seen, row))
            cost = np.append(0, np.cumsum(seen[order]))
            spare = n - -(-percent * n // 100)
            best, least = np.ones(len(n), np.int64), np.full(len(n), np.inf)
            for matches in range(1, MOST_MATCHES + 1):
                stop = offsets[:-1] + np.minimum(spare + matches, n)
                price = (cost[stop] - cost[offsets[:-1]]) * (1 + VERIFY_COST / matches)
                better = (price < least) & (matches <= n - spare)
                best, least = np.where(better, matches, best), np.where(better, price, least)
            length = np.minimum(spare + best, n)
            place = np.arange(len(found)) - offsets[row]
            inside = place < length[row]
            level = np.maximum(1, place + 1 - spare[row])[inside]
            yield start, found, offsets, best, length, found[order][inside], level

    return cut


def _repeated(docs: DataFrame, cut: Callable[[pa.Array], Iterator[tuple]]) -> np.ndarray:
    """A bit map over the first ``MAP_BITS`` bits of a shingle: set for each shingle that
    is in the prefixes of several texts, and for few others. Shingles are compared by
    their first 32 + ``PART_BITS`` bits."""
    inner = MAP_BITS - PART_BITS

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.sort(np.concatenate([np.zeros(0, np.uint64), *(block[5] for block in cut(batch["text"]))]))
            # Two of a kind tell as much as more.
            found = found[np.append(np.ones(min(2, len(found)), bool), found[2:] != found[:-2])]
            cuts = np.searchsorted(found >> np.uint64(64 - PART_BITS), np.arange((1 << PART_BITS) + 1, dtype=np.uint64))
            short = (found >> np.uint64(32 - PART_BITS)).astype(np.uint32)
            parts = np.flatnonzero(np.diff(cuts))
            hashes = pa.array([short[cuts[i] : cuts[i + 1]].tobytes() for i in parts], pa.binary())
            yield pa.RecordBatch.from_pydict({"part": pa.array(parts, pa.int32()), "hashes": hashes})

    def mark(table: pa.Table) -> pa.Table:
        hashes = np.sort(np.concatenate([np.frombuffer(h.as_buffer(), np.uint32) for h in table["hashes"]]))
        bits = np.zeros(1 << inner, bool)
        bits[hashes[1:][hashes[1:] == hashes[:-1]] >> np.uint32(32 - inner)] = True
        return pa.table({"part": table["part"][:1], "bits": pa.array([zlib.compress(np.packbits(bits).tobytes(), 1)])})

    dealt = docs.select("text").mapInArrow(deal, "part int, hashes binary")
    bits = np.zeros((1 << PART_BITS, 1 << inner - 3), np.uint8)
    for row in dealt.groupBy("part").applyInArrow(mark, "part int, bits binary").collect():
        bits[row.part] = np.frombuffer(zlib.decompress(row.bits), np.uint8)
    return bits.ravel()


def _prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per text: set size ``n``, two checksums of the set, ``l`` and the shingles of the
    prefix that other prefixes may hold too, each with its ``level``, the ``l`` from which
    on it belongs to the prefix."""
    cut = _cutter(docs, width, percent)
    repeated = _repeated(docs, cut)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, found, offsets, matches, length, prefix, level in cut(batch["text"]):
                slot = (prefix >> np.uint64(64 - MAP_BITS)).astype(np.int64)
                kept = (repeated[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)
                cuts = pa.array(np.append(0, np.cumsum(kept))[np.append(0, np.cumsum(length))], pa.int32())
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"][start : start + len(length)],
                        "n": np.diff(offsets),
                        "check_a": row_sums(mix(found), offsets).view(np.int64),
                        "check_b": row_sums(mix(found ^ np.uint64(0x5851F42D4C957F2D)), offsets).view(np.int64),
                        "matches": matches,
                        "prefix": pa.ListArray.from_arrays(cuts, pa.array(prefix[kept].view(np.int64))),
                        "levels": pa.ListArray.from_arrays(cuts, pa.array(level[kept], pa.int8())),
                    }
                )

    return docs.mapInArrow(keep, "doc_id long, n long, check_a long, check_b long, matches long, prefix array<long>, levels array<byte>")


def _link(percent: int, width: int):
    """Links that connect the texts of one block as all links among them would.
    Texts of one ``component`` are connected already."""

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids, matches = table["doc_id"].to_numpy(), table["matches"].to_numpy()
        prefixes = table["prefix"].combine_chunks()
        sets = [found[a:b] for _, found, cuts in shingle_sets(table["text"], width) for a, b in zip(cuts, cuts[1:])]
        n = np.array([len(s) for s in sets])
        sizes = np.diff(prefixes.offsets.to_numpy())
        shingle = prefixes.flatten().to_numpy()
        owner = np.repeat(np.arange(len(ids)), sizes)
        level = table["levels"].combine_chunks().flatten().to_numpy()
        order = np.argsort(shingle, kind="stable")
        shingle, owner, level = shingle[order], owner[order], level[order]
        left, right = np.searchsorted(shingle, shingle), np.searchsorted(shingle, shingle, "right")
        by_owner = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[by_owner], np.arange(len(ids) + 1))
        root = np.unique(table["component"].to_numpy(), return_inverse=True)[1]
        links = []
        for i in range(len(ids)):
            own = by_owner[cuts[i] : cuts[i + 1]]
            own = own[right[own] - left[own] > 1]
            if not len(own):
                continue
            found = np.concatenate([np.arange(left[k], right[k]) for k in own])
            needs = np.repeat(level[own], right[own] - left[own])
            other = owner[found]
            valid = (other > i) & (needs <= matches[other]) & (level[found] <= matches[i])
            shared = np.bincount(other[valid], minlength=len(ids))
            near = np.flatnonzero((shared >= np.minimum(matches, matches[i])) & (shared > 0) & (root != root[i]))
            near = near[(100 * np.minimum(n[near], n[i]) >= percent * np.maximum(n[near], n[i]))]
            if not len(near):
                continue
            joined = np.concatenate([sets[j] for j in near])
            at = np.minimum(np.searchsorted(sets[i], joined), n[i] - 1)
            common = np.add.reduceat((sets[i][at] == joined).astype(np.int64), np.cumsum(n[near]) - n[near])
            for j in near[100 * common >= percent * (n[near] + n[i] - common)]:
                if root[j] != root[i]:
                    links.append((ids[i], ids[j]))
                    root[root == root[j]] = root[i]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return link


def _first_blocks(members: DataFrame) -> DataFrame:
    """The ``block`` of each of ``members`` (``doc_id``, ``n``, ``group``): its
    whole group if that is small, else a part of it. A few texts of a large group
    are in all of its blocks."""
    sizes = members.groupBy("group").agg(F.count("*").alias("texts")).where("texts > 1")
    parts = F.ceil(F.col("texts") / BLOCK_TEXTS).cast("int")
    shared = (F.col("parts") > 1) & (F.pmod(F.xxhash64("doc_id", F.lit("shared")), F.col("texts")) < SHARED_TEXTS)
    own = F.array(F.expr("cast(pmod(xxhash64(doc_id), parts) as int)"))
    return (
        members.join(sizes.withColumn("parts", parts), "group")
        .withColumn("part", F.explode(F.when(shared, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(own)))
        .select("doc_id", F.col("doc_id").alias("component"), F.xxhash64("group", "part").alias("block"))
    )


def _apart(members: DataFrame, linked: DataFrame) -> DataFrame:
    """The ``members`` of large groups that the first blocks left in several
    components, with their ``component`` and whether it is the ``main`` one, the
    largest of the group."""
    members = members.join(linked.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    largest = (
        members.groupBy("group", "component").agg(F.count("*").alias("texts"))
        .groupBy("group").agg(F.sum("texts").alias("texts"), F.max(F.struct("texts", "component")).alias("largest"))
        .where((F.col("texts") > BLOCK_TEXTS) & (F.col("largest.texts") < F.col("texts")))
    )
    return members.join(largest.drop("texts"), "group").select(
        "doc_id", "n", "group", "component", (F.col("component") == F.col("largest.component")).alias("main")
    )


def _further_blocks(apart: DataFrame, percent: int) -> DataFrame:
    """The ``block`` pairs in which the texts of ``apart`` meet others, those of
    the main component only texts outside it. Sets link only if their sizes differ
    by a factor of at most 100 / ``percent``, so they lie in the same class of sizes
    or in neighbouring ones."""
    level = F.floor(F.log("n") / float(np.log(100 / percent) * 1.0001)).cast("int")
    apart = apart.withColumn("level", level)
    parts = apart.groupBy("group", "level", "main").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("parts"))
    near = (
        parts.alias("x").join(parts.alias("y"), "group")
        .where("abs(x.level - y.level) <= 1 and not (x.main and y.main)")
        .groupBy("group", "x.level", "x.main")
        .agg(F.max("x.parts").alias("parts"), F.collect_list(F.struct("y.level", "y.main", "y.parts")).alias("near"))
    )
    seat = lambda level, main, part: F.struct(level.alias("level"), main.alias("main"), part.alias("part"))
    seats = F.flatten(F.transform("near", lambda y: F.transform(F.sequence(F.lit(0), y.parts - 1), lambda p: seat(y.level, y.main, p))))
    return (
        apart.join(near, ["group", "level", "main"])
        .withColumn("own", seat(F.col("level"), F.col("main"), F.expr("cast(pmod(xxhash64(doc_id), parts) as int)")))
        .withColumn("other", F.explode(seats))
        .select("doc_id", "component", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("block"))
    )


def _candidates(heads: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect every two texts whose prefixes match often enough."""
    postings = heads.select("doc_id", "n", "matches", F.explode(F.arrays_zip("prefix", "levels")).alias("p"))
    postings = postings.select("doc_id", "n", "matches", F.col("p.prefix").alias("shingle"), F.col("p.levels").alias("level"))
    shared = postings.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("doc_id").alias("first")).where("texts > 1")
    postings = cut_lineage(postings.join(shared, "shingle"))
    few = postings.where(F.col("texts") <= MOST_PAIRED).select("shingle", "doc_id", "n", "matches", "level")
    pairs = (
        few.alias("x")
        .join(few.alias("y"), "shingle")
        .where("x.doc_id < y.doc_id and x.level <= y.matches and y.level <= x.matches")
        .where(F.expr(f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)"))
        .groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .agg(F.count("*").alias("shared"), F.min(F.least("x.matches", "y.matches")).alias("needed"))
        .where("shared >= needed")
    )
    many = postings.where(F.col("texts") > MOST_PAIRED).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    return pairs.select("a", "b").unionByName(many)


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs`` (``doc_id`` long, ``text``): ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Words are runs of characters other than space and \\x09-\\x0D, with A-Z in
    lower case. A text of fewer than ``width`` words has its whole sequence as
    its one shingle; one without words, or null, has none and links with
    nothing. Repeated rows give repeated results. Shingles are compared by
    64-bit hashes."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    texts = cut_lineage(_prefixes(docs, width, percent))
    same = ["n", "check_a", "check_b"]
    firsts = cut_lineage(texts.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("first")))
    heads = texts.join(firsts.select(F.col("first").alias("doc_id"), *same), ["doc_id", *same], "left_semi").dropDuplicates(["doc_id"])
    groups = connected_components(_candidates(heads, percent))
    members = cut_lineage(
        texts.select("doc_id", "n", "matches", "prefix", "levels")
        .join(groups.select(F.col("id").alias("doc_id"), F.col("component").alias("group")), "doc_id")
        .dropDuplicates(["doc_id"])
    )
    chosen, members = members.select("doc_id", "matches", "prefix", "levels"), members.select("doc_id", "n", "group")

    def links(ids: DataFrame, blocks: DataFrame) -> DataFrame:
        wanted = docs.join(bounded_ids(ids), "doc_id", "left_semi").dropDuplicates(["doc_id"])
        return wanted.join(chosen.join(blocks, "doc_id"), "doc_id").groupBy("block").applyInArrow(_link(percent, width), "a long, b long")

    linked = connected_components(links(members.select("doc_id"), _first_blocks(members)))
    apart = cut_lineage(_apart(members, linked))
    if not apart.isEmpty():
        further = links(apart.select("doc_id"), _further_blocks(apart, percent))
        linked = connected_components(linked.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(further))
    classes = firsts.join(linked.withColumnRenamed("id", "first"), "first", "left").select(
        *same, F.coalesce("component", "first").alias("component_id")
    )
    return texts.select("doc_id", *same).join(classes, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
