"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Every distinct text gets a signature of minwise tokens. Several independent
trees branch the texts by the tokens at coordinates that each tree node picks at
random. Nodes with few texts are compared exhaustively; larger ones branch again.
Only texts that known links don't join yet are compared, so a large node is easy once links to a few of its
texts have joined most of it. Trees are added until every text has been compared in enough of them. Candidate pairs
are confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodweave.llm.components import connected_components
from moodweave.llm.tables import WorkTables
from moodweave.llm.word_hashes import hash_windows, hash_words, text_blocks

# Minwise tokens per text: all of them enter the sketch, the first ones are branched by.
SKETCHED, COORDINATES = 512, 64
# Texts whose shingle sets are held at once, so that memory doesn't grow with a batch.
PART_TEXTS = 64
# A node is compared exhaustively if its texts meet at most so many others on average that known links don't join to them.
# That takes less time than more levels in all trees would.
NODE_LIMIT = 4096
# Texts of a larger node that all others in it are compared with; one on the first level.
CENTERS = 32
BROADCAST_IDS = 1_000_000
# Texts, and shingles of them together, that are compared at once; larger nodes are cut into blocks that meet in pairs.
NODE_TEXTS, NODE_SHINGLES = 2048, 4_000_000
MATRIX_CELLS = 8_000_000
MAX_DEPTH = 6
# Share of the pairs at the threshold that each of the two sketch tests, and the trees of an easy text, may miss.
MISS_RATE = 1e-6
_random = np.random.RandomState(7)
_FACTOR = (_random.randint(1, 2 ** 31 - 1, SKETCHED) * 2 + 1).astype(np.uint32)[:, None]
_OFFSET = _random.randint(1, 2 ** 31 - 1, SKETCHED).astype(np.uint32)[:, None]
_SKETCH = [f"s{i}" for i in range(SKETCHED // 32)]
_QUICK = _SKETCH[:4]


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, with ASCII letters in lower case.

    A text of fewer words than ``width`` has its whole word sequence as the only
    shingle; one without words has none.
    """
    found = []
    for _, data, offsets in text_blocks(texts):
        words, first = hash_words(data, offsets, lower=True)
        shingles = hash_windows(words, width)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                found.append(np.unique(shingles[a:b - width + 1]))
            else:
                found.append(hash_windows(words[a:b], b - a) if b > a else words[:0])
    return found


def _signatures(width: int):
    @F.arrow_udf(f"struct<n_shingles:bigint,{''.join(f'{name}:bigint,' for name in _SKETCH)}tokens:binary>")
    def sign(texts: pa.Array) -> pa.Array:
        sizes, branching = [], []
        sketch = np.zeros((len(texts), len(_SKETCH)), np.int64)
        for start in range(0, len(texts), PART_TEXTS):
            sets = shingle_sets(texts[start:start + PART_TEXTS], width)
            tokens = np.zeros((len(sets), SKETCHED), np.uint16)
            for i, shingles in enumerate(sets):
                lowest = np.full(SKETCHED, 2 ** 32 - 1, np.uint32)
                for at in range(0, len(shingles), 128):
                    part = (shingles[at:at + 128] >> np.uint64(32)).astype(np.uint32)
                    np.minimum(lowest, (part * _FACTOR + _OFFSET).min(axis=1), out=lowest)
                tokens[i] = lowest * np.uint32(0x9E3779B1) >> np.uint32(16)
            bits = np.packbits(np.concatenate([tokens & 1, tokens >> 1 & 1], axis=1).astype(bool), axis=1)
            sketch[start:start + len(sets)] = bits.view(np.int64)
            sizes += map(len, sets)
            branching += [row[:COORDINATES].tobytes() for row in tokens]
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), *(pa.array(sketch[:, i]) for i in range(len(_SKETCH))), pa.array(branching, pa.binary())],
            ["n_shingles", *_SKETCH, "tokens"])
    return sign


def _overlap(width: int):
    @F.arrow_udf("struct<common:bigint,total:bigint>")
    def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        common, total = [], []
        for at in range(0, len(left), PART_TEXTS):
            for a, b in zip(shingle_sets(left[at:at + PART_TEXTS], width), shingle_sets(right[at:at + PART_TEXTS], width)):
                both = len(np.intersect1d(a, b, assume_unique=True))
                common.append(both)
                total.append(len(a) + len(b) - both)
        return pa.StructArray.from_arrays([pa.array(common, pa.int64()), pa.array(total, pa.int64())],
                                          ["common", "total"])
    return overlap


def _packed_sets(width: int):
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        """The sorted distinct shingle hashes of each text as bytes."""
        parts = [pa.array([], pa.binary())]
        for at in range(0, len(texts), PART_TEXTS):
            parts.append(pa.array([shingles.tobytes() for shingles in shingle_sets(texts[at:at + PART_TEXTS], width)], pa.binary()))
        return pa.concat_arrays(parts)
    return pack


def _common_shingles(places: list[np.ndarray], rows: np.ndarray, width: int) -> np.ndarray:
    """How many places each set of ``rows`` shares with every set, as products of membership matrices; places are below ``width``."""
    common = np.zeros((len(rows), len(places)), np.float32)
    step = max(256, MATRIX_CELLS // len(places))
    for start in range(0, width, step):
        member = np.zeros((len(places), min(step, width - start)), np.float32)
        for row, at in enumerate(places):
            first, last = np.searchsorted(at, (start, start + step))
            member[row, at[first:last] - start] = 1
        common += member[rows] @ member.T
    return common


def _node_links(percent: int):
    def link(node: pa.Table) -> pa.Table:
        """Links between the components of one node, each confirmed on whole shingle sets; as few as join all that belong together."""
        ids, component = (node[name].to_numpy() for name in ("text_id", "component"))
        sets = [np.frombuffer(part.as_buffer(), np.uint64) for part in node["shingles"]]
        sizes = np.array([len(part) for part in sets])
        names, group, members = np.unique(component, return_inverse=True, return_counts=True)
        # Pairs inside the largest component need no look, so its texts only meet the others.
        outside, label, links = np.flatnonzero(group != members.argmax()), np.arange(len(names)), []
        # Only shingles that occur twice can be common; each set becomes the sorted places of its own among them.
        shared = np.concatenate(sets)
        shared.sort()
        shared = np.unique(shared[1:][shared[1:] == shared[:-1]])
        places = []
        for part in sets:
            at = np.searchsorted(shared, part)
            places.append(at[np.searchsorted(shared, part, "right") > at].astype(np.int32))
        step = max(1, MATRIX_CELLS // len(sets))
        for start in range(0, len(outside), step):
            rows = outside[start:start + step]
            for i, common in zip(rows, _common_shingles(places, rows, len(shared))):
                common = common.astype(np.int64)
                alike = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes - common))
                while len(alike := alike[label[group[alike]] != label[group[i]]]):
                    links.append((ids[i], ids[alike[0]]))
                    label[label == label[group[alike[0]]]] = label[group[i]]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return link


def _least_agreeing(tokens: int, share: float) -> int:
    """The count of agreeing tokens that at most ``MISS_RATE`` of pairs stay below, if each agrees with chance ``share``."""
    count, below = 0, 0.0
    while True:
        below += math.comb(tokens, count) * share ** count * (1 - share) ** (tokens - count)
        if below > MISS_RATE:
            return count
        count += 1


def _alike(percent: int) -> Column:
    """Whether two rows ``a`` and ``b`` can be similar, by set size and by their sketches.

    The sketch holds two bits of each minwise token. At most ``MISS_RATE`` of the pairs
    at the threshold are missed, and pairs above it far more rarely.
    """
    least = _least_agreeing(SKETCHED, (1 + 3 * percent / 100) / 4)
    half = len(_SKETCH) // 2
    differ = [F.bit_count((F.col(f"a.s{i}").bitwiseXOR(F.col(f"b.s{i}")))
                          .bitwiseOR(F.col(f"a.s{i + half}").bitwiseXOR(F.col(f"b.s{i + half}")))) for i in range(half)]
    sizes = [F.col("a.n_shingles"), F.col("b.n_shingles")]
    return ((100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            & (reduce(operator.add, differ) <= SKETCHED - least))


def _maybe_alike(percent: int) -> Column:
    """A cheaper test by set size and one bit of 256 tokens, for rows that known links don't join yet.

    It misses at most ``MISS_RATE`` of the pairs at the threshold, too.
    """
    bits = 64 * len(_QUICK)
    least = _least_agreeing(bits, (1 + percent / 100) / 2)
    differ = [F.bit_count(F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}"))) for name in _QUICK]
    sizes = [F.col("a.n_shingles"), F.col("b.n_shingles")]
    return ((F.col("a.component") != F.col("b.component"))
            & (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (reduce(operator.add, differ) <= bits - least))


def _pair() -> list[Column]:
    return [F.least("a.text_id", "b.text_id").alias("a"), F.greatest("a.text_id", "b.text_id").alias("b")]


def _branch(node: Column, percent: int) -> Column:
    """The tokens by which a node branches: one, and now and then a second, 100 / percent on average."""
    at = [F.pmod(F.xxhash64(node, F.lit(i)), F.lit(COORDINATES)).cast("int") for i in range(2)]
    both = F.pmod(F.xxhash64(node, F.lit("both")), F.lit(percent)) < 100 - percent
    return F.when(both, F.array(*at)).otherwise(F.array(at[0]))


def _child(node: Column, coordinate: Column) -> Column:
    return F.xxhash64(node, coordinate, F.substring(F.col("tokens"), 2 * coordinate + 1, F.lit(2)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80, trees: int = 24) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: the id, ``text_id`` (equal for equal texts),
    ``n_shingles``, ``component_id``, the smallest id that can be reached
    over links, and ``text_component``, the smallest ``text_id`` that can be reached. Only the latter tells
    groups apart where ids are null or repeated. Words are runs of characters other than ASCII white space, with A-Z
    in lower case. Documents without a word are linked with nothing. Repeated rows
    and equal texts share a component; a null id never names one unless all ids of
    the component are null. Other columns are ignored.

    A pair at the threshold is missed by each of the two sketches and by the trees with a probability of at most one in a million. Only
    pairs whose every token is frequent are missed by the trees more often: with up to two in a thousand if all levels of
    all ``trees`` are needed. More alike pairs, and pairs that a third text joins, are missed more rarely.
    """
    work = WorkTables(docs.sparkSession)
    signed = (docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_id"),
                          _signatures(shingle_words)(F.col(text_col)).alias("s"))
              .select("id", "text_id", "s.*"))
    signed = work.write(signed, "signatures")
    texts = work.write_narrow(signed.where("n_shingles > 0").drop("id").dropDuplicates(["text_id"]), "texts")
    rows = work.write(signed.select("id", "text_id", "n_shingles"), "rows")
    work.drop(signed)
    bodies = docs.select(F.xxhash64(F.col(text_col)).alias("text_id"), F.col(text_col).alias("body"))
    groups = _Search(work, bodies, texts, shingle_words, percent).run(trees)
    work.drop(texts)
    ids = rows.where("n_shingles > 0").groupBy("text_id").agg(F.min("id").alias("first_id"))
    ids = ids.join(groups.withColumnRenamed("id", "text_id"), "text_id", "left")
    ids = ids.withColumn("component", F.coalesce("component", "text_id"))
    lowest = ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = ids.join(lowest, "component").select("text_id", "component", "component_id")
    return (rows.join(named, "text_id", "left")
            .select(F.col("id").alias(id_col), "text_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
                    F.coalesce("component", "text_id").alias("text_component")))


class _Search:
    """Joins distinct texts into components, tree by tree.

    ``groups`` holds the component of every text that a confirmed link joins to a smaller id.
    """

    def __init__(self, work: WorkTables, bodies: DataFrame, texts: DataFrame, width: int, percent: int) -> None:
        self.work, self.bodies, self.texts, self.width, self.percent = work, bodies, texts, width, percent
        # Pairs that were compared in full and aren't similar enough.
        self.unlike: list[DataFrame] = []
        self.groups = connected_components(texts.select("text_id", F.col("text_id").alias("other")).where(F.lit(False)), work)

    def run(self, trees: int) -> DataFrame:
        """One tree first, which joins most texts of large groups, then as many as an easy text needs, then all.

        A pair at the threshold shares each token with a chance of ``percent``. So a text has met nearly all of its partners once its
        first node was small in ``needed`` trees, and the later trees do without it.
        """
        needed = math.ceil(math.log(MISS_RATE) / math.log(1 - self.percent / 100)) if self.percent < 100 else 1
        texts, hard, start = self.texts, None, 0
        while start < trees:
            stop = min(trees, needed if start else 1) if start < 2 else trees
            large = self._grow(texts, range(start, stop))
            known = large if hard is None else hard.union(large)
            counts = self.work.write_narrow(known.groupBy("text_id").agg(F.sum("n").alias("n")), "hard")
            self.work.drop(hard, large)
            hard, start = counts, stop
            if stop >= needed:
                open_ids = hard.where(stop - F.col("n") < needed).select("text_id")
                left = self.work.write(texts.join(open_ids, "text_id", "left_semi"), "texts")
                if texts is not self.texts:
                    self.work.drop(texts)
                texts = left
                if texts.isEmpty():
                    break
        self.work.drop(hard, *self.unlike)
        if texts is not self.texts:
            self.work.drop(texts)
        return self.groups

    def _grow(self, texts: DataFrame, trees: range) -> DataFrame:
        """Look for links in some trees; returns in how many of them each text's first node was large."""
        tree = F.explode(F.sequence(F.lit(trees.start), F.lit(trees.stop - 1)))
        members = (texts.select("text_id", "tokens", tree.alias("tree"))
                   .select("text_id", _child(F.col("tree"), F.col("tree")).alias("node")))
        hard = large = None
        for depth in range(1, MAX_DEPTH + 1):
            nodes = self.work.write_narrow(self._mixed(members).join(texts.select("text_id", "n_shingles", *_QUICK), "text_id"), "nodes")
            self.work.drop(large)
            easy = F.lit(True) if depth == MAX_DEPTH else F.col("easy")
            small, large = nodes.where(easy), nodes.where(~easy)
            if hard is None:
                hard = self.work.write_narrow(large.groupBy("text_id").agg(F.count(F.lit(1)).alias("n")), "hard")
            self._compare(small)
            if large.isEmpty():
                self.work.drop(nodes)
                large = None
                break
            chosen = F.pmod(F.xxhash64("text_id", F.lit(depth)), F.col("size")) < min(8 ** (depth - 1), CENTERS)
            centers = large.where(chosen | (F.col("text_id") == F.col("first")))
            self._join(_node_pairs(large, centers, self.percent))
            large = self.work.write_narrow(large.select("text_id", "node"), "large")
            self.work.drop(nodes)
            # Known links can have made a node easy. It stays as it is; the others branch.
            known = self._mixed(large).join(texts.select("text_id", "tokens"), "text_id")
            branches = (known.where(~F.col("easy")).withColumn("coordinate", F.explode(_branch(F.col("node"), self.percent)))
                        .select("text_id", _child(F.col("node"), F.col("coordinate")).alias("node")))
            members = known.where("easy").select("text_id", "node").union(branches)
        self.work.drop(large)
        return hard

    def _compare(self, small: DataFrame) -> None:
        """Link the texts of small nodes.

        Only texts that may be alike to one of another component take part. A node yields fewer links than it has texts for each
        pair of its blocks, however many of its pairs are similar.
        """
        sides = small.alias("a"), small.alias("b")
        met = self.work.write_narrow(sides[0].join(sides[1], (F.col("a.node") == F.col("b.node")) & _maybe_alike(self.percent), "left_semi"), "met")
        ids = self.work.write_narrow(met.select("text_id").distinct(), "wanted")
        count = ids.count()
        if count:
            texts = self.bodies.join(F.broadcast(ids) if count <= BROADCAST_IDS else ids, "text_id", "left_semi").dropDuplicates(["text_id"])
            sets = texts.select("text_id", _packed_sets(self.width)("body").alias("shingles"))
            load = F.greatest(F.count(F.lit(1)) / NODE_TEXTS, F.sum("n_shingles") / NODE_SHINGLES)
            blocks = met.groupBy("node").agg(F.when(load > 1, F.ceil(2 * load)).otherwise(1).cast("int").alias("blocks"))
            parts = met.join(blocks, "node").select("node", "text_id", "component", F.explode(_block_pairs()).alias("part"))
            links = self.work.write_narrow(parts.join(sets, "text_id").groupBy("node", "part").applyInArrow(_node_links(self.percent), "a bigint, b bigint"), "links")
            if not links.isEmpty():
                self._merge(links)
            self.work.drop(links)
        self.work.drop(ids, met)

    def _mixed(self, members: DataFrame) -> DataFrame:
        """The members of nodes with several components, their own ``component``, the node's ``size`` and ``first`` text, and whether it is ``easy``."""
        named = (members.join(self.groups.withColumnRenamed("id", "text_id"), "text_id", "left")
                 .withColumn("component", F.coalesce("component", "text_id")))
        parts = named.groupBy("node", "component").agg(F.count(F.lit(1)).cast("double").alias("n"), F.min("text_id").alias("first"))
        sizes = parts.groupBy("node").agg(F.sum("n").cast("bigint").alias("size"), F.sum(F.col("n") * F.col("n")).alias("joined"),
                                          F.count(F.lit(1)).alias("components"), F.min("first").alias("first"))
        apart = (F.col("size").cast("double") * F.col("size") - F.col("joined")) / 2
        mixed = sizes.where("components > 1").select("node", "size", "first", (apart <= NODE_LIMIT * F.col("size")).alias("easy"))
        return named.join(mixed, "node")

    def _join(self, pairs: DataFrame) -> None:
        """Join the components of those pairs that are similar: by their whole sketches first, then by their shingle sets.

        Only texts that occur in a pair are moved; up to ``BROADCAST_IDS`` of their ids are sent to the scan to find them.
        """
        sketches = self.texts.drop("tokens")
        sides = [sketches.select(F.col("text_id").alias(f"{side}_id"), F.struct(*sketches.columns).alias(side)) for side in "ab"]
        # Written first, so that a pair that many trees find again is looked up once.
        met = self.work.write_narrow(pairs.distinct(), "met")
        new = met.join(reduce(DataFrame.union, self.unlike), ["a", "b"], "left_anti") if self.unlike else met
        alike = new.toDF("a_id", "b_id").join(sides[0], "a_id").join(sides[1], "b_id").where(_alike(self.percent))
        found = self.work.write_narrow(alike.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")), "pairs")
        wanted = self.work.write_narrow(found.select("a").union(found.select("b")).distinct().toDF("text_id"), "wanted")
        count = wanted.count()
        if count:
            ids = F.broadcast(wanted) if count <= BROADCAST_IDS else wanted
            texts = self.bodies.join(ids, "text_id", "left_semi").dropDuplicates(["text_id"])
            overlap = _overlap(self.width)(F.col("left"), F.col("right"))
            links = (found.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
                     .select("a", "b", overlap.alias("o")).where(100 * F.col("o.common") >= self.percent * F.col("o.total")))
            links = self.work.write_narrow(links.select("a", "b"), "links")
            self.unlike.append(self.work.write_narrow(found.join(links, ["a", "b"], "left_anti"), "unlike"))
            if not links.isEmpty():
                self._merge(links)
            self.work.drop(links)
        self.work.drop(met, found, wanted)

    def _merge(self, links: DataFrame) -> None:
        """Add links: the components at their ends are joined, which takes far fewer rows than all links so far."""
        known = self.groups
        ends = (links.join(known.toDF("a", "ga"), "a", "left").join(known.toDF("b", "gb"), "b", "left")
                .select(F.coalesce("ga", "a").alias("a"), F.coalesce("gb", "b").alias("b")))
        joined = connected_components(ends, self.work)
        moved = (known.join(joined.toDF("component", "to"), "component", "left")
                 .select("id", F.coalesce("to", "component").alias("component")))
        self.groups = self.work.write_narrow(moved.union(joined), "groups")
        self.work.drop(known, joined)


def _block_pairs() -> Column:
    """The pairs of blocks that a text of a node with so many ``blocks`` belongs to; any two texts meet in one of them."""
    own = F.pmod(F.xxhash64("text_id", F.lit("block")), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own)
    pairs = F.transform(others, lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    return F.when(F.col("blocks") > 1, pairs).otherwise(F.array(F.lit(0)))


def _node_pairs(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts that share a node and may be alike."""
    return left.alias("a").join(right.alias("b"), (F.col("a.node") == F.col("b.node")) & _maybe_alike(percent)).select(_pair())
