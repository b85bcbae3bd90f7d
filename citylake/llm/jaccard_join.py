"""Join documents whose sets of word shingles overlap, in size-banded tiles with bitmap signatures.

Equal sets are one node. Nodes that could be linked first meet by their smallest shingle hashes: under
each of BANDS permutations, the FEWEST smallest hashes of a set are a key, and nodes with a common key
share a cluster. Two sets at the least similarity of 0.85 have no common key with a chance below one in
a billion, the order of a hash collision. Each cluster is then compared completely. Its nodes are
dealt to tiles by size, so that links join only the same or the next size band, and each pair of tiles
is one task's work: bit counts of hashed bitmaps bound the overlap from above, and sets that pass are
intersected as sorted arrays. A node that was linked is never compared with its group again, so a
group of near copies costs a few passes and no list of all its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.config import ensure_checkpoint_dir
from citylake.llm.components import connected_components
from citylake.llm.shingles import mixed, multipliers, shingle_sets
from citylake.llm.text_batches import in_slices

SHINGLE_WORDS = 4
SIMILARITY = 85  # least share of common shingles, in percent
BANDS = 44
FEWEST = 5
TILE_SHINGLES = 4_000_000  # shingles of one tile, 32 MB
_PERMUTED = 1 << 21  # hashes permuted at once
_SKETCH = pa.struct([("node", pa.binary()), ("n_shingles", pa.int64()), ("keys", pa.list_(pa.int64()))])


def _keys(hashes: np.ndarray) -> np.ndarray:
    """Keys of one set; sets of up to FEWEST shingles have a single one."""
    if len(hashes) <= FEWEST:
        return mixed(np.array([hashes.sum(dtype=np.uint64) + np.uint64(len(hashes))])).view(np.int64)
    factors, weights, parts = multipliers(BANDS, 12), multipliers(FEWEST, 13), []
    step = max(1, _PERMUTED // len(hashes))
    for start in range(0, BANDS, step):
        permuted = factors[start:start + step, None] * hashes
        parts.append(np.sort(np.partition(permuted, FEWEST - 1, axis=1)[:, :FEWEST], axis=1))
    smallest = np.concatenate(parts)
    return mixed((smallest * weights).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketches(texts: pa.Array) -> pa.Array:
    rows = [{"node": xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None, "n_shingles": len(s),
             "keys": _keys(s) if len(s) else []} for s in shingle_sets(texts, SHINGLE_WORDS)]
    return pa.array(rows, _SKETCH)


def _sets(texts: pa.Array) -> pa.Array:
    sets = (s.tobytes() for s in shingle_sets(texts, SHINGLE_WORDS))
    rows = [{"own": xxhash.xxh3_128_digest(s), "hashes": s} for s in sets]
    return pa.array(rows, pa.struct([("own", pa.binary()), ("hashes", pa.binary())]))


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits for each set, about twice as many as a set of middling size has shingles."""
    bits = 1 << min(13, max(6, math.ceil(math.log2(2 * np.median([len(s) for s in sets])))))
    rows = np.zeros((len(sets), bits), dtype=bool)
    for row, s in zip(rows, sets, strict=True):
        row[s & np.uint64(bits - 1)] = True
    return np.packbits(rows, axis=1).view(np.uint64)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Number of values that two sorted arrays of distinct values share."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))


def link_sets(sets: list[np.ndarray], percent: int = SIMILARITY) -> list[tuple[int, int]]:
    """Links that join all sets (sorted arrays) which reach each other over similar ones."""
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    bitmap = _bitmaps(sets)
    waiting, found, links = order, [], []
    while len(waiting):
        if found:
            seed = found.pop()
        else:
            seed, waiting = waiting[0], waiting[1:]
        n = size[seed]
        low, high = np.searchsorted(size[waiting], [-(-percent * n // 100), 100 * n // percent + 1])
        near = waiting[low:high]
        # Each differing bit stands for at least one shingle that only one of the sets has.
        apart = np.bitwise_count(bitmap[near] ^ bitmap[seed]).sum(axis=1, dtype=np.int64)
        near = near[apart * (100 + percent) <= (100 - percent) * (size[near] + n)]
        linked = []
        for other in near.tolist():
            common = _common(sets[seed], sets[other])
            if 100 * common >= percent * (n + size[other] - common):
                linked.append(other)
        if linked:
            links += [(int(seed), other) for other in linked]
            found += linked
            waiting = waiting[~np.isin(waiting, linked)]
    return links


def _tiles(members: DataFrame) -> DataFrame:
    """Add ``tile`` to ``members`` (node, n_shingles, cluster): each pair of tiles that a node takes part in.

    A cluster that fits one tile is a tile. Larger ones are cut into size bands, in which linked
    nodes are neighbours, and bands into parts by hash.
    """
    total = F.sum("n_shingles").alias("total")
    small = F.col("total") <= TILE_SHINGLES
    whole = members.groupBy("cluster").agg(total)
    sized = members.join(whole, "cluster").withColumn(
        "band", F.when(small, 0).otherwise(F.floor(F.log("n_shingles") / math.log(100 / SIMILARITY) + 1e-9)).cast("int"))
    parts = sized.groupBy("cluster", "band").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("parts"))
    beside = lambda step, name: parts.select("cluster", (F.col("band") + step).alias("band"), F.col("parts").alias(name))
    parts = parts.join(beside(1, "below"), ["cluster", "band"], "left").join(beside(-1, "above"), ["cluster", "band"], "left")

    def pairs(count: Column, pair) -> Column:
        numbers = F.sequence(F.lit(0), F.coalesce(count, F.lit(0)))  # one too many, so that none is empty
        return F.transform(F.slice(numbers, F.lit(1), F.coalesce(count, F.lit(0))), pair)

    band, part = F.col("band"), F.col("part")
    tile = lambda a, i, b, j: F.struct(a.alias("a"), i.alias("i"), b.alias("b"), j.alias("j"))
    placed = sized.join(parts, ["cluster", "band"]).withColumn(
        "part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    return placed.select("node", "cluster", F.explode(F.concat(
        pairs(F.col("parts"), lambda j: tile(band, F.least(part, j), band, F.greatest(part, j))),
        pairs(F.col("above"), lambda j: tile(band, part, band + 1, j)),
        pairs(F.col("below"), lambda j: tile(band - 1, j, band, part)))).alias("tile"))


def _link_tile(group: pa.Table) -> pa.Table:
    nodes = group.column("node").to_pylist()
    sets = [np.frombuffer(h, dtype=np.uint64) for h in group.column("hashes").to_pylist()]
    links = link_sets(sets) if len(sets) > 1 else []
    ends = [pa.array([nodes[link[i]] for link in links], pa.binary()) for i in (0, 1)]
    return pa.table(ends, names=["a", "b"])


def join_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``.

    A set holds a text's distinct shingles of four words between ASCII white space, A-Z lower-cased; a
    shorter text is one shingle. Documents link when their sets share at least 85 % of all their
    shingles, and ``component_id`` is the smallest id that links lead to, the document's own included.
    Null texts and those without words link with nothing. Repeated rows stay repeated. A document
    without an id joins the component of documents equal to it, and links no others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketch = F.arrow_udf(lambda texts: in_slices(_sketches, texts), "struct<node:binary,n_shingles:long,keys:array<long>>")
    own = named.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*").checkpoint()
    nodes = own.where("node is not null and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))

    keys = nodes.select("node", F.explode("keys").alias("key"))
    met = keys.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b != last")
    clusters = connected_components(keys.join(met, "key").select(F.col("node").alias("a"), "b"))
    members = nodes.select("node", "least", "n_shingles").join(clusters, "node").withColumnRenamed(
        "root", "cluster").checkpoint()

    # The texts of one document for each node are read again; ids may repeat, so the set's digest is compared.
    chosen = members.select(F.col("least").alias("doc_id"), "node")
    sets = F.arrow_udf(lambda texts: in_slices(_sets, texts), "struct<own:binary,hashes:binary>")
    hashed = named.join(chosen, "doc_id").select("node", sets("text").alias("s")).where("s.own = node").select(
        "node", "s.hashes")
    tiles = hashed.join(_tiles(members), "node").select("node", "hashes", "cluster", "tile")
    links = tiles.groupBy("cluster", "tile").applyInArrow(_link_tile, "a binary, b binary")

    roots = connected_components(links)
    rooted = nodes.select("node", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    found = rooted.join(least, "root").select("node", "component_id")
    return own.join(found, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
