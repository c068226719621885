"""Near duplicates: an exact Jaccard join of word n-gram sets by a prefix tree.

1. Each text becomes the set of its n-grams' hashes.
2. Of each set, the n-grams with the smallest hashes are compared across all
   texts. A text can only have a partner if enough of them occur elsewhere, which
   leaves few texts that have none.
3. Those left are brought together where they share one of their rarest
   n-grams. Two similar sets always do.
4. Sets that came together are put into a prefix tree, in one common order. A
   search follows the tree, so sets that begin alike are compared once, and
   leaves a branch as soon as what remains of both sides cannot suffice.

The order and the filters only decide how much work there is. Every pair above
the threshold is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pageflow.llm.components import connected_components
from pageflow.llm.tables import Workspace, read_table, slices

FILTER_BITS = 23
#: N-grams compared in one task.
TASK_GRAMS = 1_000_000
#: Bytes of n-grams that a worker takes up at a time (8 bytes each).
SLICE_BYTES = 4 << 20


def gram_hashes(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams; of all its words if they are fewer.

    Words are what stands between ASCII white space, with A-Z as lower case.
    """
    found = text.encode().lower().split()
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(h))
    if not size:
        return h
    mixed = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + h[k:len(h) - size + 1 + k]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


def _cut(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """8-byte values as one binary value for each run of the given sizes, without copying them."""
    ends = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(np.asarray(sizes, np.int64) * 8, out=ends[1:], dtype=np.int32)
    values = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _flat(column: pa.Array | pa.ChunkedArray, kind=np.uint64) -> np.ndarray:
    """The 8-byte values that a binary column holds, one row's after the other's."""
    parts = []
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        _, ends, data = chunk.buffers()
        if len(chunk) and data is not None:
            ends = np.frombuffer(ends, np.int32)[[chunk.offset, chunk.offset + len(chunk)]]
            parts.append(np.frombuffer(data, kind, (ends[1] - ends[0]) // 8, ends[0]))
    return parts[0] if len(parts) == 1 else np.concatenate([np.empty(0, kind), *parts])


def _sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """How many 8-byte values each row of a binary column holds."""
    return pc.binary_length(column).to_numpy() // 8


def _by_bucket(grams: np.ndarray, buckets: int, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The buckets that ``grams`` fall into, and each column with one binary value for each of them."""
    bucket = (grams % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    used, sizes = np.unique(bucket, return_counts=True)
    return used, [_cut(c[order], sizes) for c in columns]


def gram_sets(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``row``, ``id``, ``n`` (set size), ``same`` (equal for equal sets) and ``grams``."""
    plain = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.col(text_col).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            sets = [gram_hashes(t or "", words) for t in batch.column("text").to_pylist()]
            same = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            sizes = np.array([len(s) for s in sets], np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes), pa.array(same, pa.binary()), _cut(np.concatenate(sets), sizes)],
                names=["row", "id", "n", "same", "grams"])

    kind = plain.schema["id"].dataType.simpleString()
    return plain.mapInArrow(hashed, f"row long, id {kind}, n long, same binary, grams binary")


def with_possible_partner(sets: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``row`` of those ``classes`` of equal sets of which enough n-grams occur in another class.

    Of n n-grams, the 1.5 * (1 - t) * n with the smallest hashes are looked up, t being the
    threshold. A partner lacks (1 - t) * n at most, so at least a third of those are found.
    Copies of a text are no partners of each other, however many there are. An n-gram may be
    counted again for each batch that holds a copy, which can only let more classes through.
    """
    miss = 100 - percent
    total = sets.agg(F.sum("n")).first()[0] or 0
    buckets = max(1, int(total * 1.5 * miss / 100 / TASK_GRAMS) + 1)
    parts = buckets // 4 + 1
    kin = F.shiftrightunsigned(F.xxhash64("same"), 1).alias("kin")

    def distinct(grams: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each pair once, by n-gram, and how many owners its n-gram has."""
        order = np.lexsort((owner, grams))
        grams, owner = grams[order], owner[order]
        new = np.r_[True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])][:len(grams)]
        grams, owner = grams[new], owner[new]
        first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]][:len(grams)])
        times = np.diff(np.r_[first, len(grams)])
        return grams, owner, np.repeat(times, times)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "grams", SLICE_BYTES):
            size, grams = _sizes(batch.column("grams")), _flat(batch.column("grams"))
            head = -(-3 * miss * size // 200)
            within = np.arange(len(grams)) - np.repeat(np.cumsum(size) - size, size)
            grams, owner, times = distinct(grams[within < np.repeat(head, size)],
                                           np.repeat(batch.column("kin").to_numpy(), head))
            # What several classes here share is settled for them; others need to hear of it once.
            kins, shared = np.unique(owner[times > 1], return_counts=True)
            once = np.r_[True, grams[1:] != grams[:-1]][:len(grams)]
            grams, owner = grams[once], np.where(times > 1, -1, owner)[once]
            used, (grams, owner) = _by_bucket(grams, buckets, grams, owner)
            if len(used):
                first = np.r_[len(kins), np.zeros(len(used) - 1, np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used), grams, owner, _cut(kins, first), _cut(shared, first)],
                    names=["bucket", "grams", "owner", "kins", "shared"])

    def count(table: pa.Table) -> pa.Table:
        kins, shared = _flat(table.column("kins"), np.int64), _flat(table.column("shared"), np.int64)
        _, owner, times = distinct(_flat(table.column("grams")), _flat(table.column("owner"), np.int64))
        # -1 stands for several owners, so a class that meets it shares the n-gram too.
        more, times = np.unique(owner[(times > 1) & (owner >= 0)], return_counts=True)
        kins, shared = np.r_[more, kins], np.r_[times, shared]
        used, (kins, shared) = _by_bucket(kins.view(np.uint64), parts, kins, shared)
        return pa.table({"part": used, "kins": kins, "shared": shared})

    def add(table: pa.Table) -> pa.Table:
        kins, place = np.unique(_flat(table.column("kins"), np.int64), return_inverse=True)
        shared = np.bincount(place, _flat(table.column("shared"), np.int64), len(kins))
        return pa.table({"kin": kins, "shared": shared.astype(np.int64)})

    found = (sets.select(kin, "grams").mapInArrow(
        deal, "bucket long, grams binary, owner binary, kins binary, shared binary")
        .groupBy("bucket").applyInArrow(count, "part long, kins binary, shared binary")
        .groupBy("part").applyInArrow(add, "kin long, shared long"))
    return (classes.select(F.col("node").alias("row"), "n", kin).join(found, "kin")
            .where(F.col("shared") * 200 >= F.col("n") * miss).select("row"))


def only_rows(sets: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``sets`` of the given rows.

    A bit table of fixed size leaves out most others before the join, so that their n-grams
    are not shuffled. It never leaves out a row that is asked for.
    """
    size = 1 << FILTER_BITS

    def places(column: pa.Array) -> np.ndarray:
        mixed = column.to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size, bool)
        for batch in batches:
            bits[places(batch.column("row"))] = True
        if bits.any():
            yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([np.packbits(bits).tobytes()], pa.binary())],
                                             names=["all", "bits"])

    def unite(table: pa.Table) -> pa.Table:
        bits = np.zeros(size // 8, np.uint8)
        for part in table.column("bits"):
            bits |= np.frombuffer(part.as_buffer(), np.uint8)
        return pa.table({"all": [0], "bits": pa.array([bits.tobytes()], pa.binary())})

    schema = "all long, bits binary"
    found = rows.coalesce(16).mapInArrow(mark, schema).groupBy("all").applyInArrow(unite, schema).first()
    packed = found["bits"] if found else bytes(size // 8)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
        for batch in batches:
            yield batch.filter(pa.array(bits[places(batch.column("row"))]))

    return sets.mapInArrow(likely, sets.schema).join(rows, "row")


def rarest_grams(sets: DataFrame, percent: int) -> DataFrame:
    """``row`` and ``gram`` for the rarest n-grams of each row: similar sets have one in common.

    Each n-gram is counted over all rows. Those that only one row has need not be returned, but
    count among its rarest; where they are enough, the row cannot have a partner.

    Rows are dealt into slices. A slice counts its own n-grams, sends each of them once, however many
    rows hold it, and hears back how often all slices have it.
    """
    total = sets.agg(F.sum("n")).first()[0] or 0
    buckets = total // TASK_GRAMS + 1
    dealt = sets.select("row", "n", "grams", F.pmod(F.xxhash64("row"), F.lit(total * 8 // SLICE_BYTES + 1))
                        .alias("slice"))

    def deal(table: pa.Table) -> pa.Table:
        grams, times = np.unique(_flat(table.column("grams")), return_counts=True)
        used, (grams, times) = _by_bucket(grams, buckets, grams, times)
        return pa.table({"bucket": used, "slice": np.full(len(used), table.column("slice")[0].as_py()),
                         "grams": grams, "times": times})

    def count(table: pa.Table) -> pa.Table:
        size, grams = _sizes(table.column("grams")), _flat(table.column("grams"))
        _, place = np.unique(grams, return_inverse=True)
        times = np.bincount(place, _flat(table.column("times"), np.int64)).astype(np.int64)[place]
        size = np.bincount(np.repeat(np.arange(len(size)), size)[times > 1], minlength=len(size))
        return pa.table({"slice": table.column("slice"), "grams": _cut(grams[times > 1], size),
                         "times": _cut(times[times > 1], size)})

    def rare(rows: pa.Table, counted: pa.Table) -> pa.Table:
        n, size, grams = rows.column("n").to_numpy(), _sizes(rows.column("grams")), _flat(rows.column("grams"))
        known, times = _flat(counted.column("grams")), _flat(counted.column("times"), np.int64)
        order = np.argsort(known)
        known, times = known[order], times[order]
        place = np.searchsorted(known, grams)
        shared = np.zeros(len(grams), bool)
        inside = place < len(known)
        shared[inside] = known[place[inside]] == grams[inside]
        owner = np.repeat(np.arange(len(n)), size)[shared]
        grams, times = grams[shared], times[place[shared]]
        held = np.bincount(owner, minlength=len(n))
        wanted = n - -(-percent * n // 100) + 1 - (n - held)
        order = np.lexsort((grams, times, owner))
        owner, grams = owner[order], grams[order]
        taken = np.arange(len(owner)) - (np.cumsum(held) - held)[owner] < wanted[owner]
        return pa.table({"row": rows.column("row").to_numpy()[owner[taken]], "gram": grams[taken].view(np.int64)})

    counted = (dealt.groupBy("slice").applyInArrow(deal, "bucket long, slice long, grams binary, times binary")
               .groupBy("bucket").applyInArrow(count, "slice long, grams binary, times binary"))
    return dealt.groupBy("slice").cogroup(counted.groupBy("slice")).applyInArrow(rare, "row long, gram long")


class PrefixTree:
    """Sets as sorted paths. Inserting one returns which earlier group it belongs to."""

    def __init__(self, size: int, percent: int):
        self.percent = percent
        self.marked = np.zeros(size, bool)
        self.parent: list[int] = []
        self.root = [np.empty(0, np.int64), {}, size, 0, None, -1]  # label, children, least, most, member, ends

    def group(self, member: int) -> int:
        while self.parent[member] != member:
            self.parent[member] = self.parent[self.parent[member]]
            member = self.parent[member]
        return member

    def add(self, path: np.ndarray) -> None:
        """Links a new member with all groups that hold a similar set, then stores it."""
        me = len(self.parent)
        self.parent.append(me)
        self._search(path, me)
        self._insert(path, me)

    def _search(self, path: np.ndarray, me: int) -> None:
        marked, size, t = self.marked, len(path), self.percent
        marked[path] = True
        todo = [(self.root, 0, 0)]
        while todo:
            node, depth, common = todo.pop()
            label, children, least, most, member, ends = node
            if member is not None and self.group(member) == self.group(me):
                continue  # all sets below belong to this group already
            if len(label):
                common += int(np.count_nonzero(marked[label]))
                depth += len(label)
                left = size - int(np.searchsorted(path, label[-1], "right"))
            else:
                left = size
            # common >= t * (size + other - common), with the most that both sides can still add
            if (common + min(left, most - depth)) * (100 + t) < t * (size + least):
                continue
            if ends >= 0 and common * (100 + t) >= t * (size + depth):
                self.parent[self.group(me)] = self.group(ends)
            todo.extend((child, depth, common) for child in children.values())
        marked[path] = False

    def _insert(self, path: np.ndarray, me: int) -> None:
        node, at, size = self.root, 0, len(path)
        while True:
            self._note(node, size, me)
            if at == size:
                node[5] = me
                return
            child = node[1].get(int(path[at]))
            if child is None:
                node[1][int(path[at])] = [path[at:], {}, size, size, me, me]
                return
            label = child[0]
            width = min(len(label), size - at)
            differ = np.flatnonzero(label[:width] != path[at:at + width])
            width = int(differ[0]) if len(differ) else width
            if width < len(label):  # part the edge where the paths part
                upper = [label[:width], {int(label[width]): child}, *child[2:5], -1]
                child[0] = label[width:]
                node[1][int(path[at])] = upper
                child = upper
            node, at = child, at + width

    def _note(self, node: list, size: int, me: int) -> None:
        node[2], node[3] = min(node[2], size), max(node[3], size)
        if node is self.root and len(self.parent) == 1:
            node[4] = me
        elif node[4] is not None and self.group(node[4]) != self.group(me):
            node[4] = None


def similar_groups(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the number of a set that it is linked with, directly or through others."""
    grams, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Common n-grams come first, so that sets of one family begin alike.
    order = np.empty(len(grams), np.int64)
    order[np.argsort(-times, kind="stable")] = np.arange(len(grams))
    paths = np.split(order[place], np.cumsum([len(s) for s in sets])[:-1])
    tree = PrefixTree(len(grams), percent)
    for path in paths:
        tree.add(np.sort(path))
    return [tree.group(i) for i in range(len(sets))]


def similar_links(sets: DataFrame, met: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between similar rows among those that came together in ``met``.

    Small companies share a task. A large one is cut into blocks, and each two of them meet in a
    task of their own.
    """
    grouped = sets.select("row", "n", "grams").join(met.select(F.col("node").alias("row"), "root"), "row")
    sizes = grouped.groupBy("root").agg(F.sum("n").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    blocks = F.ceil(F.col("size") / TASK_GRAMS).cast("int")
    mine = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (grouped.join(sizes.select("root", blocks.alias("blocks")), "root")
             .select("row", "root", "grams", "blocks", mine.alias("mine"), other.alias("other"))
             .select("row", "root", "grams",
                     F.when(F.col("blocks") > 1, F.col("root")).otherwise(
                         -1 - F.pmod(F.xxhash64("root"), F.lit(total // TASK_GRAMS + 1))).alias("task"),
                     F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j")))

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("root", "ascending"), ("row", "ascending")]).combine_chunks()
        rows, roots = table.column("row").to_numpy(), table.column("root").to_numpy()
        sets = np.split(_flat(table.column("grams")), np.cumsum(_sizes(table.column("grams")))[:-1])
        a, b = [], []
        cuts = [0, *(np.flatnonzero(roots[1:] != roots[:-1]) + 1).tolist(), len(rows)]
        for start, end in zip(cuts, cuts[1:]):
            if end - start > 1:
                a.append(rows[start:end])
                b.append(rows[start + np.array(similar_groups(sets[start:end], percent))])
        none = np.empty(0, np.int64)
        return pa.table({"a": np.concatenate([none, *a]), "b": np.concatenate([none, *b])})

    return dealt.groupBy("task", "i", "j").applyInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Groups texts whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest id that can be reached by links, its own included) and ``kept`` (true for one row
    of each group). A null or empty text, or one of white space alone, has no n-grams and is linked with nothing.
    Null ids are passed over for ``component_id`` unless a group has no other. Other columns are
    ignored; an empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    sets = work.store(gram_sets(docs, id_col, text_col, words), "sets")
    light = work.store(sets.select("row", "id", "n", "same"), "rows")
    # Rows with equal sets go on as one.
    classes = work.store(light.where("n > 0").groupBy("same").agg(
        F.min("row").alias("node"), F.first("n").alias("n")), "classes")
    partnered = with_possible_partner(sets.where("n > 0"), classes, percent)
    kept = work.store(only_rows(sets.select("row", "n", "grams"), work.store(partnered, "partnered")), "kept")
    work.remove("sets")
    rare = work.store(rarest_grams(kept, percent), "rare")
    hubs = rare.groupBy("gram").agg(F.min("row").alias("hub"), F.count("*").alias("rows")).where("rows > 1")
    met = connected_components(rare.join(hubs, "gram").select(F.col("row").alias("a"), F.col("hub").alias("b")),
                               work)
    groups = connected_components(similar_links(kept, met, percent), work)
    roots = classes.join(groups, "node", "left").select("same", F.coalesce("root", "node").alias("root"))
    member: Column = F.coalesce("root", "row")
    rows = light.join(roots, "same", "left").select("row", "id", "n", member.alias("root"))
    first = rows.groupBy("root").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"))
    return rows.join(first, "root").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("first.id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 85 % or more of their four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4, percent=85).drop("kept")
