"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Two documents can only be similar if the rarest of their shingles, a short prefix of each set,
have one in common. Documents are listed under their prefix shingles; those listed together are
candidates if length, position and a sketch of their sets allow the similarity, and the sets
themselves decide. Only groups are wanted, so pairs inside a known group are never compared:
listed sets first meet one of their number, which joins most groups; then all sets meet in small
random blocks of their lists, and in larger and larger ones, between groups only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondwx.llm.components import connected_components
from diamondwx.llm.stored import stored
from diamondwx.llm.words import distinct_values, mix, row_blocks, word_hashes
from diamondwx.sources.tables import read_table

BLOCK_BYTES = 4_000_000
#: Slots in which shingles are counted by hash, a table that every task knows, and slots summed together.
SLOTS, PIECE = 1 << 20, 1 << 14
#: Length of a set's sketch, and of the folded one that each listing of the set carries.
SKETCH_LONGS, SHORT_SKETCH_LONGS = 32, 4
#: Sizes of the blocks in which listed sets meet one of their number, and then each other.
STAR_BLOCK, FIRST_BLOCK, BLOCK_GROWTH = 64, 64, 64
#: Sets compared with another one in a task at a time.
COMPARED_TOGETHER = 64
#: Slots of document ids by which texts are left out before the others are shuffled.
ID_SLOTS = 1 << 20


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; shorter texts have one of all their words."""
    hashes, bounds = word_hashes(column)
    padded = np.append(hashes, np.zeros(words, np.uint64))
    rolled = np.zeros(len(hashes), np.uint64)
    for place in range(words):
        rolled = mix(rolled + padded[place : place + len(hashes)])
    sets = []
    for begin, end in zip(bounds.tolist(), bounds[1:].tolist()):
        if end - begin >= words:
            sets.append(distinct_values(rolled[begin : end - words + 1]))
        elif end > begin:
            whole = hashlib.blake2b(hashes[begin:end].tobytes(), digest_size=8).digest()
            sets.append(np.frombuffer(whole, np.uint64))
        else:
            sets.append(hashes[:0])
    return sets


def set_id(shingles: np.ndarray) -> int:
    """The same number for equal sets; 63 bits, so that distinct sets practically never share one."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest()) >> 1


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether each of 2048 slots holds an odd number of shingles: sets differ by at least as many as slots do."""
    slots = 64 * SKETCH_LONGS
    odd = np.bincount((shingles % np.uint64(slots)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _lists(parts: list[np.ndarray], kind: type) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts).astype(kind)))


def shingle_counts(documents: DataFrame, words: int) -> np.ndarray:
    """How many shingles of all documents fall in each of SLOTS slots.

    Every task adds up one table of its own, and tables are summed piece by piece, so nothing
    here grows with the number of different shingles.
    """

    def pieces(counts: np.ndarray) -> pa.RecordBatch:
        own = [part.tobytes() for part in counts.reshape(-1, PIECE)]
        return pa.RecordBatch.from_arrays([pa.array(range(len(own)), pa.int32()), pa.array(own)], ["piece", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for block in row_blocks(batches, "text", BLOCK_BYTES):
            shingles = np.concatenate(shingle_sets(block.column("text"), words))
            counts += np.bincount((shingles % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        yield pieces(counts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, raw in zip(batch.column("piece").to_pylist(), batch.column("counts")):
                totals[piece] = totals.get(piece, 0) + np.frombuffer(raw.as_buffer(), np.int64)
        own = [pa.array(totals, pa.int32()), pa.array([counts.tobytes() for counts in totals.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(own, ["piece", "counts"])

    schema = "piece int, counts binary"
    found = documents.select("text").mapInArrow(count, schema).repartition("piece").mapInArrow(add, schema).collect()
    counts = np.zeros((SLOTS // PIECE, PIECE), np.int64)
    for piece, raw in found:
        counts[piece] = np.frombuffer(raw, np.int64)
    return counts.ravel()


def _signatures(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's text hash, number of shingles, set id, sketch and prefix of rarest shingles."""
    shared = documents.sparkSession.sparkContext.broadcast(shingle_counts(documents, words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for block in row_blocks(batches, "text", BLOCK_BYTES):
            sets = shingle_sets(block.column("text"), words)
            prefixes = []
            for shingles in sets:
                length = len(shingles) - -(-percent * len(shingles) // 100) + 1 if len(shingles) else 0
                often = counts[(shingles % np.uint64(SLOTS)).astype(np.int64)]
                prefixes.append(shingles[np.argsort(often, kind="stable")][:length].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    block.column("_text_hash"),
                    pa.array([len(shingles) for shingles in sets], pa.int64()),
                    pa.array([set_id(shingles) if len(shingles) else None for shingles in sets], pa.int64()),
                    _lists([_sketch(shingles) for shingles in sets], np.int64),
                    _lists(prefixes, np.int64),
                ],
                ["doc_id", "_text_hash", "n_shingles", "node", "sketch", "prefix"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.withColumn("_text_hash", F.xxhash64("text")).mapInArrow(
        sign, f"doc_id {kind}, _text_hash long, n_shingles long, node long, sketch array<long>, prefix array<long>"
    )


def _short_sketch() -> Column:
    """The sketch folded over itself: slots laid on each other hold an odd number if their sum is odd."""
    folds = [range(i, SKETCH_LONGS, SHORT_SKETCH_LONGS) for i in range(SHORT_SKETCH_LONGS)]
    return F.array(*(reduce(Column.bitwiseXOR, (F.col("sketch")[i] for i in fold)) for fold in folds))


def _not_too_far(a: str, b: str, longs: int, percent: int) -> Column:
    """Whether two sets' sketches allow that they are similar."""
    apart = sum(F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(longs))
    return apart * (100 + percent) <= (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")) * (100 - percent)


def _postings(distinct: DataFrame) -> DataFrame:
    """Each prefix shingle that several sets have, with those sets and the shingle's place in each."""
    listed = distinct.select("node", F.posexplode("prefix").alias("place", "shingle"))
    shared = listed.groupBy("shingle").agg(F.count("*").alias("listed")).where("listed > 1")
    return listed.join(shared, "shingle").join(distinct.select("node", "n_shingles", _short_sketch().alias("sketch")), "node")


def _may_be_similar(percent: int) -> Column:
    """Length, position and sketch filters on rows a and b listed under one shingle."""
    a, b = F.col("a.n_shingles"), F.col("b.n_shingles")
    both = a + b
    # Similar sets share at least percent / (100 + percent) of both sizes together.
    reach = F.least(a - F.col("a.place"), b - F.col("b.place"))
    return (
        (F.least(a, b) * 100 >= F.greatest(a, b) * percent)
        & (reach * (100 + percent) >= both * percent)
        & _not_too_far("a", "b", SHORT_SKETCH_LONGS, percent)
    )


def _candidates(postings: DataFrame, groups: DataFrame | None, block_size: int, percent: int) -> DataFrame:
    """Pairs of sets in one block of a list that may be similar and aren't in one group yet.

    Without groups, each set of a block is paired with one of them. With groups, each is paired
    with all others outside its own, but pairs within the largest group of a block are skipped
    as a whole: a list that is one group but for a few sets costs those few times its length.
    """
    block = F.pmod(F.xxhash64("node", F.lit(block_size)), F.ceil(F.col("listed") / block_size))
    members = postings.withColumn("block", block)
    if groups is None:
        members = members.withColumns({"label": F.col("node"), "members": F.lit(1)})
    else:
        members = (
            members.join(groups, "node", "left")
            .withColumn("label", F.coalesce("label", "node"))
            .withColumn("members", F.coalesce("members", F.lit(1)))
        )
    main = (
        members.groupBy("shingle", "block")
        .agg(
            F.max(F.struct("members", "label")).alias("main"), F.min("label").alias("low"), F.max("label").alias("high")
        )
        .where("low != high")
        .select("shingle", "block", F.col("main.label").alias("main"))
    )
    members = members.join(main, ["shingle", "block"])
    paired = "b.label = b.main" if groups is None else "(b.label = b.main or a.node < b.node)"
    pairs = members.where("label != main").alias("a").join(
        members.alias("b"),
        F.expr(f"a.shingle = b.shingle and a.block = b.block and a.label != b.label and {paired}")
        & _may_be_similar(percent),
    )
    hub, other = ("b.node", "a.node") if groups is None else ("a.node", "b.node")
    return pairs.select(F.col(hub).alias("hub"), F.col(other).alias("other")).distinct()


def _close_pairs(pairs: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sketches allow that they are similar."""
    sketches = distinct.select("node", "n_shingles", "sketch")
    return (
        pairs.join(sketches.alias("a"), F.expr("hub = a.node"))
        .join(sketches.alias("b"), F.expr("other = b.node"))
        .where(_not_too_far("a", "b", SKETCH_LONGS, percent))
        .select("hub", "other")
    )


def _texts_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join wanted documents' texts by doc_id.

    Slots of the wanted ids, a table of bounded size, leave out most other texts beforehand.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS))
    slots = F.broadcast(wanted.select(slot.alias("slot")).distinct())
    return documents.withColumn("slot", slot).join(slots, "slot", "left_semi").drop("slot").join(wanted, "doc_id")


def _similar(documents: DataFrame, distinct: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough.

    Each hub's set is sent once to every task that compares others with it.
    """
    parts = pairs.groupBy("hub").agg(F.ceil(F.count("*") / COMPARED_TOGETHER).alias("parts"))
    dealt = pairs.join(parts, "hub").withColumn("part", F.pmod(F.xxhash64("other"), F.col("parts")))
    hubs = dealt.select(F.col("hub").alias("node"), "hub", "part", F.lit(0).alias("turn")).distinct()
    others = dealt.select(F.col("other").alias("node"), "hub", "part", F.lit(1).alias("turn"))
    uses = F.collect_list(F.struct("hub", "part", "turn")).alias("uses")
    wanted = stored(
        hubs.unionByName(others).groupBy("node").agg(uses).join(distinct.select("node", "doc_id"), "node"), "wanted"
    )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, "text", BLOCK_BYTES):
            own = shingle_sets(block.column("text"), words)
            for shingles, node, uses in zip(own, block.column("node"), block.column("uses")):
                if len(shingles) and set_id(shingles) == node.as_py():
                    hub, part, turn = uses.values.flatten()
                    same = pa.array(np.zeros(len(hub), np.int64))
                    columns = [hub, part, turn, pa.array([node.as_py()]).take(same)]
                    packed = pa.array([shingles.tobytes()], pa.large_binary()).take(same).cast(pa.binary())
                    yield pa.RecordBatch.from_arrays([*columns, packed], ["hub", "part", "turn", "node", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, shingles = None, np.zeros(0, np.uint64)
        for batch in batches:
            similar = []
            hubs, turns = (batch.column(name).to_pylist() for name in ("hub", "turn"))
            for own, turn, raw in zip(hubs, turns, batch.column("shingles")):
                found = np.frombuffer(raw.as_buffer(), np.uint64)
                if turn == 0:
                    hub, shingles = own, found
                common = 0
                if turn and own == hub:
                    common = len(np.intersect1d(shingles, found, assume_unique=True))
                similar.append(turn == 1 and 100 * common >= percent * (len(shingles) + len(found) - common))
            yield batch.select(["hub", "node"]).filter(pa.array(similar, pa.bool_()))

    return (
        _texts_of(documents, wanted)
        .select("node", "uses", "text")
        .mapInArrow(sets, "hub long, part long, turn int, node long, shingles binary")
        .repartition("hub", "part")
        .sortWithinPartitions("hub", "part", "turn")
        .mapInArrow(compare, "hub long, node long")
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each row's n_shingles and component_id, the smallest id that similar documents reach.

    Documents are similar if the distinct shingles they share are at least ``percent`` of
    those that either has. Words are compared without regard to the case of A-Z; a text of
    fewer words than a shingle has one shingle of all its words. Null and empty texts have
    none and are similar to nothing. Repeated rows are repeated in the result. Other columns
    are ignored, and an empty table gives no rows.
    """
    narrow = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return _grouped(narrow, shingle_words, percent).select(
        F.col("doc_id").alias(id_column), "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id")
    )


def _rounds(longest: int) -> Iterator[tuple[int, bool]]:
    """Sizes of the blocks in which sets of one list meet, and whether all of them do or only one with the rest."""
    block_size = FIRST_BLOCK
    if longest > 1:
        yield STAR_BLOCK, False
        yield block_size, True
    while block_size < longest:
        block_size *= BLOCK_GROWTH
        yield block_size, True


def _grouped(narrow: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Each row's doc_id, _text_hash, n_shingles, node, and first: the smallest doc_id of its group and that one's node."""
    signatures = stored(_signatures(narrow, shingle_words, percent), "signatures")
    distinct = stored(
        signatures.where("node is not null")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "sketch", "prefix"))),
        "distinct-sets",
    )
    postings = stored(_postings(distinct), "postings")
    longest = postings.agg(F.max("listed")).first()[0] or 0

    groups = narrow.sparkSession.createDataFrame([], "node long, label long, members int")
    compared = 1
    for block_size, among_groups in _rounds(longest):
        listed = postings.where(F.col("listed") > compared)
        pairs = _candidates(listed, groups if among_groups else None, block_size, percent)
        pairs = stored(_close_pairs(pairs, distinct, percent), "pairs")
        compared = block_size if among_groups else compared
        if pairs.isEmpty():
            continue
        links = stored(_similar(narrow, distinct, pairs, shingle_words, percent).toDF("label", "node"), "links")
        if links.isEmpty():
            continue
        labels = connected_components(links.unionByName(groups.select("node", "label")))
        sizes = labels.groupBy("label").agg((F.count("*") + 1).cast("int").alias("members"))
        members = labels.unionByName(sizes.select(F.col("label").alias("node"), "label"))
        groups = stored(members.join(sizes, "label").select("node", "label", "members"), "groups")

    found = distinct.select("node", F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "node")).alias("first"))
    grouped = found.join(groups, "node")
    smallest = grouped.groupBy("label").agg(F.min("first").alias("smallest"))
    of_node = stored(grouped.join(smallest, "label").select("node", "smallest"), "group-ids")
    found = found.join(of_node, "node", "left").select("node", F.coalesce("smallest", "first").alias("first"))
    return signatures.select("doc_id", "_text_hash", "n_shingles", "node").join(found, "node", "left")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with one of each near-duplicate group: that of the smallest doc_id.

    Different texts that share a doc_id count as different documents. Rows that repeat a kept
    doc_id and its text are dropped, too; null ids are kept as they are.
    """
    groups = _grouped(documents.select("doc_id", "text"), shingle_words, percent)
    firsts = groups.where("node is null or (doc_id = first.doc_id and node = first.node)")
    kept = firsts.groupBy("doc_id", "node").agg(F.min("_text_hash").alias("_text_hash")).drop("node")
    hashed = documents.withColumn("_text_hash", F.xxhash64("text"))
    one_each = hashed.join(kept, ["doc_id", "_text_hash"]).dropDuplicates(["doc_id", "_text_hash"])
    return one_each.select(*documents.columns).unionByName(documents.where("doc_id is null"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle_words=3, percent=90)
