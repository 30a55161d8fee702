"""Exact Jaccard self-join of documents' word-shingle sets.

A set can only be linked if most of its shingles occur in other sets, too.  The
first pass finds the sets for which that may hold; most documents of a corpus
drop out there.

Among the rest, shingles are ordered by how many sets have them, rarest first.
Two linked sets share one of the first few of each (prefix filtering), so a
common passage brings no sets together that are otherwise unlike.  Chains of
sets with such a shingle in common form clusters.

In each cluster, a T-occurrence search over inverted lists finds the sets that
hold at least T of a query's shingles.  As in DivideSkip, the shortest lists are
merged by counting and the longest only probed for what the merge left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinimap.llm.membership import with_likely
from clinimap.llm.storage import dealt, new_folder, open_folder, stored
from clinimap.llm.tokens import slices
from clinimap.llm.words import mix, shingles
from clinimap.operators.graph import component_roots

CLUSTER_SETS = 4096  # sets that one task indexes at once; larger clusters are dealt to several
MU = 0.0085  # weighs probing long lists against merging them


def set_key(items: np.ndarray) -> int:
    """A 64-bit name for a set of hashes."""
    return int(mix(np.cumsum(mix(items), dtype=np.uint64)[-1:] + np.uint64(len(items))).view(np.int64)[0])


class Groups:
    """Groups of numbers that links join."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def find(self, item: int) -> int:
        """The number that stands for the item's group."""
        while (above := self.parent.get(item, item)) != item:
            self.parent[item] = item = self.parent.get(above, above)
        return item

    def join(self, a: int, b: int) -> bool:
        """Join two groups; false if they are one already."""
        a, b = self.find(a), self.find(b)
        self.parent[b] = a
        return a != b


class ShingleIndex:
    """Inverted lists of shingles over a few thousand sets."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes, self.percent = [len(s) for s in sets], percent
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.items, self.begins = np.unique(every[order], return_index=True)
        self.begins = np.append(self.begins, len(every))

    def linked(self, query: np.ndarray) -> list[int]:
        """Numbers of the sets whose Jaccard similarity with ``query`` is at least ``percent`` per cent."""
        at = np.minimum(np.searchsorted(self.items, query), len(self.items) - 1)
        at = at[self.items[at] == query]
        least = -(-self.percent * len(query) // 100)  # shingles that any linked set shares
        if len(at) < least:
            return []
        lengths = self.begins[at + 1] - self.begins[at]
        at = at[np.argsort(lengths, kind="stable")]
        long = min(least - 1, int(least / (MU * math.log2(int(lengths.max()) + 1) + 1)))
        lists = [self.owners[self.begins[i]:self.begins[i + 1]] for i in at]
        short, rest = lists[:len(lists) - long], lists[len(lists) - long:]
        counts = np.bincount(np.concatenate(short), minlength=len(self.sizes))
        left = np.flatnonzero(counts >= least - long)
        shared = counts[left]
        if rest and 8 * len(left) * len(rest) > sum(map(len, rest)):  # so many are left that probing costs more than merging
            shared, rest = shared + np.bincount(np.concatenate(rest), minlength=len(self.sizes))[left], []
        for k, found in enumerate(rest):
            if not len(left):
                break
            place = np.minimum(np.searchsorted(found, left), len(found) - 1)
            shared = shared + (found[place] == left)
            able = shared + (len(rest) - k - 1) >= least
            left, shared = left[able], shared[able]
        return [i for i, both in zip(left.tolist(), shared.tolist(), strict=True)
                if 100 * both >= self.percent * (len(query) + self.sizes[i] - both)]


def _cluster_links(percent: int):
    """Links within the groups that rows come sorted by; enough of them to keep every component whole.

    A set that is already connected with the cluster's first isn't searched
    for: its links lead to sets that are connected too or are searched for.
    """

    def search(rows: list[tuple]) -> list[tuple[int, int]]:
        if len(rows) < 2:
            return []
        sets = [np.frombuffer(row[3], dtype=np.uint64) for row in rows]
        index, names, groups = ShingleIndex(sets, percent), [row[2] for row in rows], Groups()
        first = next((i for i, row in enumerate(rows) if row[2] == row[0]), 0)
        links = []
        for i in [first, *(k for k in range(len(sets)) if k != first)]:
            if i == first or groups.find(i) != groups.find(first):
                links += [(names[i], names[other]) for other in index.linked(sets[i]) if groups.join(i, other)]
        return links

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, rows = None, []
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False, name=None):
                if row[:2] != group:
                    out += search(rows)
                    group, rows = row[:2], []
                rows.append(row)
            yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")
        yield pd.DataFrame(search(rows), columns=["a", "b"], dtype="int64")

    return run


def _links_between_shards(folder: str, percent: int):
    """Links of the sets apart in one shard of a cluster with the sets of another, which alone is held in memory.

    Sets come with the root of what links within shards connect them to.  Only
    links that join two such groups are given, so there are fewer than groups.
    """

    def contents(cluster: int, shard: int) -> Iterator[tuple[int, bool, int, np.ndarray]]:
        system, path = open_folder(f"{folder}/cluster={cluster}/shard={shard}")
        for found in system.get_file_info(fs.FileSelector(path)):
            if found.base_name.startswith("part-"):
                with system.open_input_file(found.path) as file:
                    for batch in ParquetFile(file).iter_batches(256, columns=["name", "apart", "root", "items"]):
                        for name, apart, root, items in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                            yield name, apart, root, np.frombuffer(items, dtype=np.uint64)

    def links(cluster: int, shard: int, other: int) -> Iterator[tuple[int, int]]:
        # Two sets apart are compared once, when the lower shard is the one in memory.
        held = [(name, root, items) for name, apart, root, items in contents(cluster, other) if other < shard or not apart]
        if not held:
            return
        index, groups = ShingleIndex([items for *_, items in held], percent), Groups()
        apart_yet = {root for _, root, _ in held}  # groups that hold a set in memory
        for name, apart, root, items in contents(cluster, shard):
            if not apart or apart_yet == {groups.find(root)}:
                continue
            for i in index.linked(items):
                own, met = groups.find(root), groups.find(held[i][1])
                if groups.join(own, met):
                    apart_yet.discard(met)
                    apart_yet.add(own)
                    yield name, held[i][0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False, name=None):
                yield pd.DataFrame(list(links(*pair)), columns=["a", "b"], dtype="int64")

    return run


def _sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    return [np.unique(found) for found in shingles(texts, size, ignore_case=True)]


def _first_of_runs(*columns: np.ndarray) -> np.ndarray:
    """Where a row of sorted columns differs from the row before it."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return new


def sets_with_partners(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """The key ``name`` of each set that may be linked with a different one; no linked set is missing.

    A linked set has few shingles of its own.  So a set drops out once more
    than that are found in the lower part of the range of hashes; the rest of
    the range needn't be looked at.
    """
    part = np.uint64(min((1 << 64) - 1, (1 << 64) * 5 * (100 - percent) // 200))

    def offer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, sets, gaps = batch.text.tolist(), {}, {}
            for start, stop in slices(texts):
                for items in _sets(texts[start:stop], size):
                    if len(items):
                        name, low = set_key(items), items[:np.searchsorted(items, part)]
                        sets[name] = low
                        gaps[name] = len(low) - len(items) * (100 - percent) // 100  # low shingles that others must have
            names = np.fromiter(sets, np.int64, len(sets))
            keys = np.concatenate([np.zeros(0, np.uint64), *sets.values()]).view(np.int64)
            owners = np.repeat(np.arange(len(names)), [len(low) for low in sets.values()])
            order = np.argsort(keys, kind="stable")
            keys, owners = keys[order], owners[order]
            new = _first_of_runs(keys)
            alone = new & np.append(new[1:], True)[:len(new)]
            # What several sets of the batch have is settled here; one row tells the other batches.
            gap = np.fromiter(gaps.values(), np.int64, len(gaps)) - np.bincount(owners[~alone], minlength=len(names))
            shared = keys[new & ~alone]
            yield pd.DataFrame({"shingle": keys[alone], "name": names[owners[alone]], "shared": False, "gap": pd.array([None] * int(alone.sum()), "Int64")})
            yield pd.DataFrame({"shingle": shared, "name": 0, "shared": True, "gap": pd.array([None] * len(shared), "Int64")})
            yield pd.DataFrame({"shingle": names, "name": names, "shared": False, "gap": pd.array(gap, "Int64")})

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        """Count each set's shingles that others have; rows hold whole groups."""
        keys, names, shared = rows.shingle.to_numpy(), rows.name.to_numpy(), rows.shared.to_numpy()
        kept = _first_of_runs(keys, names, shared)
        keys, names, shared = keys[kept], names[kept], shared[kept]
        group = np.cumsum(_first_of_runs(keys)) - 1
        several = (np.bincount(group) > 1)[group] if len(group) else shared
        found, counts = np.unique(names[several & ~shared], return_counts=True)
        return pd.DataFrame({"name": found, "found": counts, "gap": pd.array([None] * len(found), "Int64")})

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            gaps = batch.gap.notna()
            yield batch.loc[gaps, ["name", "gap"]].assign(found=0)[["name", "found", "gap"]]
            batch = batch.loc[~gaps, ["shingle", "name", "shared"]]
            batch = batch if held is None else pd.concat([held, batch])
            if len(batch):
                last = batch.shingle == batch.shingle.iloc[-1]
                held = batch[last]
                yield settle(batch[~last])
        if held is not None:
            yield settle(held)

    offered = rows.select("text").mapInPandas(offer, "shingle long, name long, shared boolean, gap long")
    met = offered.repartition("shingle").sortWithinPartitions("shingle", "name", "shared").mapInPandas(meet, "name long, found long, gap long")
    return met.groupBy("name").agg(F.sum("found").alias("found"), F.min("gap").alias("gap")).where("found >= gap").select("name")


def candidate_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of set keys that chain together all sets with a rare shingle in common.

    A linked set shares at least ``least`` shingles with its partner.  So if
    all but the last ``least - 1`` of the shared shingles, rarest first, lead
    nowhere, nothing does.
    """

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch[start:start + 500]
                sizes = part["items"].map(len).to_numpy() // 8
                yield pd.DataFrame({"name": np.repeat(part.name.to_numpy(), sizes), "least": np.repeat(-(-percent * sizes // 100), sizes),
                                    "shingle": np.frombuffer(b"".join(part["items"]), dtype=np.int64)})

    single = sets.select("name", "items").mapInPandas(unpack, "name long, least int, shingle long")
    # A plain table, so that the join can split a common shingle.
    counts = stored(single.groupBy("shingle").count().where("count > 1"), "shared-shingles")
    shared = single.join(counts, "shingle").groupBy("name", "least").agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shared"))
    rarest = F.slice("shared", F.lit(1), F.greatest(F.lit(0), F.size("shared") - F.col("least") + 1))
    rare = stored(shared.select("name", F.explode(rarest).alias("rare")).select("name", "rare.shingle"), "rare-shingles")
    first = rare.groupBy("shingle").agg(F.min("name").alias("b"))
    return rare.join(first, "shingle").where("name != b").select(F.col("name").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` per cent or more.

    Returns ``doc_id, n_shingles, component_id``: the number of distinct
    shingles, and the smallest doc_id that links lead to.  Only A-Z are
    lower-cased; words are parted by ASCII white space.  A text with fewer
    words is one shingle; null texts and those without words have none and are
    linked with nothing.  Repeated rows are linked with each other.  An empty
    table gives no rows.  Other columns are ignored.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.text.tolist()
            sets = [(len(s), set_key(s) if len(s) else None) for start, stop in slices(texts) for s in _sets(texts[start:stop], size)]
            yield pd.DataFrame({"doc_id": batch.doc_id, "row": batch.row, "n_shingles": [count for count, _ in sets],
                                "name": pd.array([name for _, name in sets], dtype="Int64")})

    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.text.tolist()
            for start, stop in slices(texts):
                yield batch[["name"]][start:stop].assign(items=[s.tobytes() for s in _sets(texts[start:stop], size)])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    named = stored(rows.mapInPandas(measure, "doc_id long, row long, n_shingles long, name long"), "shingle-sets")
    homes = stored(named.join(sets_with_partners(rows, size, percent), "name").groupBy("name").agg(F.min("row").alias("row")), "sets-to-compare")
    texts = with_likely(rows, "row", homes.select("row"), "likely").where("likely").select("row", "text")
    compared = stored(texts.join(homes, "row").dropDuplicates(["name"]).select("name", "text")
                      .mapInPandas(contents, "name long, items binary"), "set-contents")
    clusters = component_roots(candidate_pairs(compared, percent))
    members = stored(clusters.union(clusters.select("root", "root").distinct()).toDF("name", "cluster"), "clusters")
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / CLUSTER_SETS).alias("shards"))
    sets = stored(compared.join(members, "name").join(sizes, "cluster").select("cluster", "name", "shards", "items"), "cluster-contents")

    # The cluster's first set joins every shard, so that most sets are connected through it.
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)
    own = F.pmod(F.xxhash64("name"), F.col("shards"))
    shard = F.explode(F.when(F.col("name") == F.col("cluster"), everywhere).otherwise(F.array(own)))
    within = stored(dealt(sets.select("cluster", shard.alias("shard"), "name", "items"), "cluster", "shard")
                    .sortWithinPartitions("cluster", "shard", "name").mapInPandas(_cluster_links(percent), "a long, b long"), "links")
    # Sets of clusters in several shards that it doesn't reach are searched for in the other shards.  Tasks read
    # both shards from a shared table, so no set is sent to each of them.
    roots = stored(component_roots(within), "shard-roots")
    large = sets.where("shards > 1").select("cluster", own.alias("shard"), "name")
    reached = large.join(roots.withColumnRenamed("node", "name"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    main = reached.where("name = cluster").select("cluster", F.col("root").alias("main"))
    placed = stored(reached.join(main, "cluster").select("cluster", "shard", "name", "root", (F.col("root") != F.col("main")).alias("apart")), "placed-sets")
    folder = new_folder(docs.sparkSession, "shard-contents")
    (dealt(placed.join(sets.select("name", "items"), "name").select("cluster", "shard", "name", "apart", "root", "items"), "cluster", "shard")
     .write.partitionBy("cluster", "shard").parquet(folder))
    others = placed.select("cluster", F.col("shard").alias("other")).distinct()
    both = placed.where("apart").select("cluster", "shard").distinct().join(others, "cluster")
    across = dealt(both.where("shard != other"), "cluster", "shard", "other").mapInPandas(_links_between_shards(folder, percent), "a long, b long")

    linked = component_roots(within.union(across))
    grouped = named.join(linked.withColumnRenamed("node", "name"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    least = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
