"""A hierarchical Pitman-Yor language model, sampled by Gibbs sweeps that Spark runs in parallel.

Each word has a restaurant of its own, whose customers are the words that follow it; all of them
share one parent restaurant. Each table of a word's restaurant is a customer of the parent, where
every word has one table, so a word never seen opens a new table there. A sweep reseats the
customers of each pair of words given the other pairs' tables, which enter only as totals of
either word, so pairs can be reseated in parallel, and sweeps exchange nothing but totals.

Common words are known to every task by number, the most frequent ones by the lowest. Other words
keep their hashes, and their totals are joined. Pairs are dealt to groups as packed arrays, a few
bytes for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondwx.llm.stored import stored
from diamondwx.llm.words import mix, row_blocks, word_hashes
from diamondwx.sources.tables import read_table

BLOCK_BYTES = 4_000_000
#: Bytes of text whose pairs are compared in one group.
GROUP_BYTES = 32_000_000
END = np.uint64(0x5851F42D4C957F2D)
#: Words that every task knows by number, and pairs whose scores it knows; the others' are joined.
COMMON_WORDS, COMMON_PAIRS = 1 << 20, 1 << 21
DISCOUNT, STRENGTH = 0.8, 1.0
#: Pairs of up to so many customers draw their tables at once. More customers sit down in turn,
#: and beyond ONE_BY_ONE so many more at a time share one probability.
AT_ONCE, ONE_BY_ONE, GROWTH = 256, 64, 0.25
PACKED = "part long, contexts binary, followers binary"
#: What precedes the bytes of packed values: the smallest one, how many they are, bytes of each, and whether they ascend.
HEAD = np.dtype([("low", "<u8"), ("count", "<u4"), ("width", "u1"), ("ascending", "?")])


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' words, each text closed by an end token: text numbers, hashes and previous words' hashes."""
    words, bounds = word_hashes(column)
    closed = np.insert(words, bounds[1:], END)
    texts = np.repeat(np.arange(len(column)), np.diff(bounds) + 1)
    return texts, closed, np.append(END, closed[:-1])  # a text begins after the end of another


def pair_hashes(previous: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(mix(previous) + words)


def find(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are among the ordered ones, and their places there (0 for the others)."""
    order = np.argsort(values)  # neighbours in memory are found several times as fast
    at = np.empty(len(values), np.int64)
    at[order] = np.searchsorted(ordered, values[order])
    at[at == len(ordered)] = 0
    found = ordered[at] == values if len(ordered) else np.zeros(len(values), bool)
    return found, at


def numbers(words: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Numbers of the common words, given as sorted hashes and their numbers; other words keep their own hash."""
    found, at = find(words, common[0])
    numbered = words.copy()
    numbered[found] = common[1][at[found]]
    return numbered


def numbered_tokens(column: pa.Array, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' pairs of words by number: text numbers, previous words and words."""
    texts, words, previous = tokens(column)
    words = numbers(words, common)
    return texts, np.append(numbers(previous[:1], common), words[:-1]), words


def pack(values: np.ndarray) -> bytes:
    """64-bit values less the smallest one, compressed: first all lowest bytes, then the next ones.

    Of ascending values only the steps are kept. Most high bytes are zero then, as they are of
    frequent words' numbers, so they take next to nothing.
    """
    low, ascending = values.min(), bool((values[1:] >= values[:-1]).all())
    above = (np.diff(values, prepend=low) if ascending else values - low).astype("<u8")
    width = max(1, (int(above.max()).bit_length() + 7) // 8)
    planes = above.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    head = np.array([(low, len(values), width, ascending)], HEAD)
    return head.tobytes() + pa.compress(planes, "zstd", asbytes=True)


def unpack(column: pa.ChunkedArray) -> np.ndarray:
    parts = [np.zeros(0, np.uint64)]
    for data in column.to_pylist():
        low, count, width, ascending = np.frombuffer(data, HEAD, 1)[0]
        planes = pa.decompress(memoryview(data)[HEAD.itemsize :], int(count) * int(width), "zstd")
        above = np.zeros((count, 8), np.uint8)
        above[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, count).T
        values = above.view("<u8").ravel()
        parts.append((np.cumsum(values, dtype=np.uint64) if ascending else values) + low)
    return np.concatenate(parts)


def deal(previous: np.ndarray, words: np.ndarray, parts: int, common: int, **others: np.ndarray) -> pa.Table:
    """Packed arrays of the pairs of each group, in the order of their first words.

    Pairs of common words are packed apart from the others, whose hashes take more bytes.
    """
    others = {"contexts": previous, "followers": words, **others}
    group = (pair_hashes(previous, words) % np.uint64(parts)).astype(np.int64) * 2 + (np.maximum(previous, words) >= common)
    order = np.argsort(previous)
    order = order[np.argsort(group[order].astype(np.min_scalar_type(2 * parts)), kind="stable")]
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    spans = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)])]
    packed = {name: pa.array([pack(x[span]) for span in spans], pa.binary()) for name, x in others.items()}
    return pa.table({"part": pa.array(group[order[starts]] // 2, pa.int64()), **packed})


def _arranged(tables: list[pa.Table], schema: pa.Schema) -> pa.Table:
    """All rows with the schema's columns, null where their table has none."""
    whole = pa.concat_tables([schema.empty_table(), *tables], promote_options="default")
    return whole.select(schema.names).cast(schema)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each different key, and the sum of its counts."""
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(keys)])
    return order[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each word occurs, ends of texts included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, "text", BLOCK_BYTES):
            _, words, _ = tokens(block.column("text"))
            at, n = _counted(words, np.ones(len(words), np.int64))
            yield pa.RecordBatch.from_arrays([_long(words[at]), pa.array(n)], ["word", "n"])

    counts = documents.select("text").mapInArrow(count, "word long, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def pair_counts(documents: DataFrame, common: Broadcast, parts: int) -> DataFrame:
    """A row for each repeated pair, with both words' numbers and n; pairs that occur once are packed."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, "text", BLOCK_BYTES):
            _, previous, words = numbered_tokens(block.column("text"), common.value)
            at, n = _counted(pair_hashes(previous, words), np.ones(len(words), np.int64))
            yield from deal(previous[at], words[at], parts, len(common.value[0]), counts=n.view(np.uint64)).to_batches()

    schema = pa.schema(
        [(name, pa.int64()) for name in ("previous", "word", "n", "part")]
        + [(name, pa.binary()) for name in ("contexts", "followers")]
    )

    def count(group: pa.Table) -> pa.Table:
        previous, words, counts = (unpack(group.column(name)) for name in ("contexts", "followers", "counts"))
        at, n = _counted(pair_hashes(previous, words), counts.view(np.int64))
        order = np.argsort(previous[at])  # stored in fewer bytes
        at, n = at[order], n[order]
        previous, words, again = previous[at], words[at], n > 1
        repeated = pa.table({"previous": _long(previous[again]), "word": _long(words[again]), "n": pa.array(n[again])})
        return _arranged([repeated, deal(previous[~again], words[~again], parts, len(common.value[0]))], schema)

    dealt = documents.select("text").mapInArrow(read, f"{PACKED}, counts binary")
    return dealt.groupBy("part").applyInArrow(count, f"previous long, word long, n long, {PACKED}")


def _least_common(counted: DataFrame, limit: int) -> int:
    """The lowest n that, with all higher ones, at most ``limit`` rows have."""
    least, rows = np.iinfo(np.int64).max, 0
    for n, count in counted.groupBy("n").count().orderBy(F.desc("n")).collect():
        rows += count
        if rows > limit:
            break
        least = n
    return int(least)


def _saved(seating: DataFrame) -> DataFrame:
    """By how much each word's tables are fewer than its customers: in its own restaurant, and of those that serve it.

    Only pairs that occur more than once share tables, so no others are needed. Words that save nothing have no row.
    """
    seating = seating.where("n > t")
    none, fewer = F.lit(0).cast("long"), F.col("n") - F.col("t")
    own = seating.select(F.col("previous").alias("word"), fewer.alias("own"), none.alias("served"))
    served = seating.select("word", none.alias("own"), fewer.alias("served"))
    return own.unionByName(served).groupBy("word").agg(F.sum("own").alias("own"), F.sum("served").alias("served"))


def _with_rare(rows: DataFrame, words: DataFrame, size: int, key: str, **names: str) -> DataFrame:
    """Join the named values of words that have no number in column ``key``; null for all others, which stay in place."""
    numbered = F.col(key).between(0, size - 1)
    values = words.select(F.col("word").alias(key), *(F.col(x).alias(y) for x, y in names.items()))
    return rows.where(~numbered).join(values, key, "left").unionByName(rows.where(numbered), allowMissingColumns=True)


def _filled(words: np.ndarray, common: np.ndarray, joined: pa.Array, missing: float = 0) -> np.ndarray:
    """Values of words: of common ones by number, else joined ones, else ``missing``."""
    values = joined.fill_null(missing).to_numpy(zero_copy_only=False).astype(common.dtype)
    numbered = (words >= 0) & (words < len(common))
    values[numbered] = common[words[numbered]]
    return values


def seatings(most: int) -> np.ndarray:
    """Logarithms of the discounted number of ways for c customers (row) to share t tables (column t - 1).

    These are generalised Stirling numbers: a customer opens a table, or joins one of t by its
    customers less the discount, which makes c - DISCOUNT * t in all.
    """
    ways = np.full((most + 1, most), -np.inf)
    ways[1, 0] = 0
    tables = np.arange(1, most + 1)
    for c in range(1, most):
        joined = ways[c] + np.log(np.maximum(c - DISCOUNT * tables, 1 - DISCOUNT))
        ways[c + 1] = np.logaddexp(joined, np.append(-np.inf, ways[c, :-1]))
    return ways


def _appeal(taken: np.ndarray, own: np.ndarray, served: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Weight of one more table for a word that has ``taken`` ones here, each a customer of the parent."""
    return (STRENGTH + DISCOUNT * (own + taken)) * (served + taken - DISCOUNT) / (STRENGTH + tables + taken)


def seat(
    customers: np.ndarray,
    own: np.ndarray,
    served: np.ndarray,
    tables: np.ndarray,
    ways: np.ndarray,
    random: np.random.Generator,
) -> np.ndarray:
    """Draw the number of tables of each pair's customers, given all other pairs' tables.

    These are the others' tables in the pair's restaurant (``own``), those that serve its word
    anywhere (``served``), and all there are (``tables``). Each table that the pair opens counts
    for its next ones. Up to as many customers as ``ways`` has rows for, the draw is exact.
    """
    taken = np.ones(len(customers), np.int64)
    low, width = 1, 4
    while low < len(ways) - 1:
        width = min(width, len(ways) - 1)
        at = np.flatnonzero((customers > low) & (customers <= width))
        opened = np.arange(1, width)
        more = np.log(_appeal(opened, own[at, None], served[at, None], tables[at, None]))
        weights = ways[customers[at], :width]
        weights[:, 1:] += np.cumsum(more, axis=1)
        weights = np.cumsum(np.exp(weights - weights.max(axis=1, keepdims=True)), axis=1)
        taken[at] += (weights < random.random((len(at), 1)) * weights[:, -1:]).sum(axis=1)
        low, width = width, width * 4
    seated, waiting = 1, np.flatnonzero(customers >= len(ways))
    while len(waiting):
        group = 1 if seated < ONE_BY_ONE else int(seated * GROWTH)
        new = _appeal(taken[waiting], own[waiting], served[waiting], tables[waiting])
        chance = new / (new + seated - DISCOUNT * taken[waiting])
        taken[waiting] += random.binomial(np.minimum(group, customers[waiting] - seated), chance)
        seated += group
        waiting = waiting[customers[waiting] > seated]
    return taken


def _sweep(
    seating: DataFrame, rare: DataFrame, common: Broadcast, size: int, tables: int, number: int, kept: bool
) -> DataFrame:
    """Reseat the customers of every pair; ``sampled`` adds up the tables of kept seatings."""

    def reseat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ways = seatings(AT_ONCE)
        for batch in batches:
            if not batch.num_rows:
                continue
            names = ("previous", "word", "n", "t", "sampled")
            previous, word, n, t, sampled = (batch.column(name).to_numpy() for name in names)
            own = _filled(previous, common.value[0], batch.column("own"))
            served = _filled(word, common.value[1], batch.column("served"))
            seed = [number, int(previous[0]) & 0xFFFFFFFF, int(word[0]) & 0xFFFFFFFF]
            taken = seat(n, own - t, served - t, tables - t, ways, np.random.default_rng(seed))
            columns = [previous, word, n, taken, sampled + taken * kept]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], list(names))

    rows = _with_rare(_with_rare(seating, rare, size, "previous", own="own"), rare, size, "word", served="served")
    reseated = rows.mapInArrow(reseat, "previous long, word long, n long, t long, sampled long")
    return stored(reseated, "seating", compression="zstd")


class Scores:
    """Scores of pairs from their words' customers and tables, averaged over several seatings."""

    def __init__(self, tokens: int, size: int):
        self.tokens, self.size = tokens, size
        self.customers = np.zeros(0, np.int64)
        self.own, self.served, self.tables = [], [], []  # of the common words, and all tables, in each seating

    def base(self, customers: np.ndarray) -> np.ndarray:
        return np.log10((customers + 0.5) / (self.tokens + 0.5 * (self.size + 1)))

    def score(self, seated: np.ndarray, customers: np.ndarray, own: list, served: list) -> np.ndarray:
        """log10 probability of each pair, of which ``seated`` customers less discounts are at its tables.

        An unknown word's restaurant is empty and asks the parent, where an unknown word opens a table.
        """
        back = np.zeros(len(seated))
        for mine, theirs, tables in zip(own, served, self.tables):
            parent = np.where(theirs > 0, theirs - DISCOUNT, STRENGTH + DISCOUNT * self.size) / (STRENGTH + tables)
            back += (STRENGTH + DISCOUNT * mine) * parent
        return np.log10((seated + back / len(self.tables)) / (STRENGTH + customers))

    def of_common(self, seated: np.ndarray, previous: np.ndarray, words: np.ndarray) -> np.ndarray:
        own, served = [x[previous] for x in self.own], [x[words] for x in self.served]
        return self.score(seated, self.customers[previous], own, served)


class Model:
    """Words and repeated pairs of the training texts, with their tables in several seatings."""

    def __init__(self, training: DataFrame, burn_in: int, samples: int):
        self.context = training.sparkSession.sparkContext
        words = stored(word_counts(training), "words")
        size, total = words.agg(F.count("*"), F.sum("n")).first()
        self.scores = Scores(total or 0, size)
        least = _least_common(words, COMMON_WORDS)
        common = words.where(F.col("n") >= least).toArrow()
        hashes = common.column("word").to_numpy().view(np.uint64)
        order = np.lexsort((hashes, -common.column("n").to_numpy()))
        self.scores.customers = customers = common.column("n").to_numpy()[order]
        by_hash = np.argsort(hashes[order])
        self.common = self.context.broadcast((hashes[order][by_hash], by_hash.astype(np.uint32)))
        self.size = len(order)
        self.rare = rare = words.where(F.col("n") < least)
        counts = stored(pair_counts(training, self.common, groups(training)), "pairs", compression="zstd")
        self.single = counts.where("part is not null").select("contexts", "followers")
        one = F.lit(1).cast("long")
        # A single customer always has one table, so only the others are reseated.
        seating = counts.where("n is not null").select("previous", "word", "n", one.alias("t"), (one * 0).alias("sampled"))
        for number in range(burn_in + samples + 1):
            saved = stored(_saved(seating), "saved")
            tables = self.scores.tokens - (saved.agg(F.sum("served")).first()[0] or 0)
            numbered = saved.where(F.col("word").between(0, self.size - 1)).toArrow()
            own, served = customers.copy(), customers.copy()
            at = numbered.column("word").to_numpy()
            own[at] -= numbered.column("own").to_numpy()
            served[at] -= numbered.column("served").to_numpy()
            fewer = rare.join(saved.withColumnsRenamed({"own": "_own", "served": "_served"}), "word", "left")
            left = {x: F.col("n") - F.coalesce(f"_{x}", F.lit(0)) for x in ("own", "served")}
            if number > burn_in:
                sample = len(self.scores.tables)
                self.scores.own.append(own)
                self.scores.served.append(served)
                self.scores.tables.append(tables)
                values = fewer.select("word", *(column.alias(f"{x}{sample}") for x, column in left.items()))
                self.rare = self.rare.join(values, "word")
            if number < burn_in + samples:
                totals = self.context.broadcast((own, served))
                rest = fewer.select("word", *(column.alias(x) for x, column in left.items()))
                seating = _sweep(seating, rest, totals, self.size, tables, number, number >= burn_in)
        self.seated = seating.select("previous", "word", "n", (F.col("n") - DISCOUNT * F.col("sampled") / samples).alias("seated"))

    def common_pairs(self) -> tuple[np.ndarray, np.ndarray, Column]:
        """Sorted hashes of the most frequent pairs, their scores, and which pairs of ``seated`` these are."""
        chosen = F.col("previous").between(0, self.size - 1) & F.col("word").between(0, self.size - 1)
        chosen &= F.col("n") >= _least_common(self.seated, COMMON_PAIRS)
        table = self.seated.where(chosen).select("previous", "word", F.col("seated").cast("float")).toArrow()
        previous, word, seated = (column.to_numpy() for column in table.columns)
        hashes = pair_hashes(previous.view(np.uint64), word.view(np.uint64))
        order = np.argsort(hashes)
        return hashes[order], self.scores.of_common(seated, previous, word)[order].astype(np.float32), chosen


def _arrow_schema(frame: DataFrame, columns: str) -> pa.Schema:
    """The Arrow schema of Spark columns."""
    return frame.sparkSession.createDataFrame([], columns).toArrow().schema


def groups(documents: DataFrame) -> int:
    """Into how many groups the pairs of all texts are dealt."""
    return 1 + (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES


def score_documents(documents: DataFrame, training: DataFrame, burn_in: int = 2, samples: int = 2) -> DataFrame:
    """A row for each document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    score is the log10 probability that a model of the training texts gives the whole text and
    its end, averaged over ``samples`` seatings after ``burn_in`` sweeps; base_score that of
    smoothed word frequencies. Null texts count as empty: an end token alone. Repeated rows are
    scored alike. Pairs that no task knows by heart meet the model's in groups, and words without
    a number are joined with theirs, so neither words nor texts need to fit one machine.
    """
    model = Model(training, burn_in, samples)
    hashes, scores, by_heart = model.common_pairs()
    size, common, parts = model.size, model.common, max(groups(documents), groups(training))
    known, values = (model.context.broadcast(x) for x in ((hashes, scores), model.scores))
    kind = documents.schema["doc_id"].dataType.simpleString()
    sums = "row long, n_tokens long, n_known long, base_score double, score double"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, "text", BLOCK_BYTES):
            texts, previous, words = numbered_tokens(block.column("text"), common.value)
            found, at = find(pair_hashes(previous, words), known.value[0])
            numbered = words < size
            base = values.value.base(values.value.customers[words[numbered].view(np.int64)])
            rows, count = block.column("row").to_numpy(), block.num_rows
            whole = pa.table(
                {
                    "doc_id": block.column("doc_id"),
                    "row": pa.array(rows),
                    "n_tokens": pa.array(np.bincount(texts, minlength=count)),
                    "n_known": pa.array(np.bincount(texts[numbered], minlength=count)),
                    "base_score": pa.array(np.bincount(texts[numbered], base, count).astype(float)),
                    "score": pa.array(np.bincount(texts[found], known.value[1][at[found]], count).astype(float)),
                    "part": pa.array(rows % parts),
                }
            )
            rest = deal(previous[~found], words[~found], parts, size, rows=rows[texts[~found]].view(np.uint64))
            yield from _arranged([whole, rest], read_schema).to_batches()

    def deal_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            previous, words, seated = (batch.column(name).to_numpy() for name in ("previous", "word", "seated"))
            dealt = deal(previous.view(np.uint64), words.view(np.uint64), parts, size, seated=seated.view(np.uint64))
            yield from dealt.to_batches()

    def deal_single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pairs = (unpack(pa.chunked_array([batch.column(name).slice(i, 1)])) for name in ("contexts", "followers"))
                yield from deal(*pairs, parts, size).to_batches()

    def compare(group: pa.Table) -> pa.Table:
        whole = group.filter(group.column("row").is_valid()).select(["doc_id", *(x.split()[0] for x in sums.split(", "))])
        packed = group.filter(group.column("contexts").is_valid())
        asked = packed.filter(packed.column("rows").is_valid())
        several = packed.filter(packed.column("seated").is_valid())
        single = packed.filter(pc.and_(packed.column("rows").is_null(), packed.column("seated").is_null()))
        pairs = [pair_hashes(unpack(x.column("contexts")), unpack(x.column("followers"))) for x in (single, several)]
        seated = np.append(np.full(len(pairs[0]), 1 - DISCOUNT), unpack(several.column("seated")).view(np.float64))
        pairs = np.concatenate(pairs)
        order = np.argsort(pairs)
        previous, words, rows = (unpack(asked.column(name)) for name in ("contexts", "followers", "rows"))
        found, at = find(pair_hashes(previous, words), pairs[order])
        own = np.zeros(len(rows))
        own[found] = seated[order[at[found]]]
        numbered = (previous < size) & (words < size)
        score = values.value.of_common(own[numbered], *(x[numbered].view(np.int64) for x in (previous, words)))
        texts, place = np.unique(rows[numbered], return_inverse=True)
        summed = pa.table({"row": _long(texts), "score": pa.array(np.bincount(place, score, len(texts)).astype(float))})
        rest = {"row": rows, "previous": previous, "word": words}
        others = pa.table({name: _long(x[~numbered]) for name, x in rest.items()} | {"seated": pa.array(own[~numbered])})
        return _arranged([whole, summed, others], compare_schema)

    def score_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = values.value
        for batch in batches:
            previous, words = (batch.column(name).to_numpy() for name in ("previous", "word"))
            customers = _filled(previous, model.customers, batch.column("customers"))
            frequency = _filled(words, model.customers, batch.column("frequency"))
            own = [_filled(previous, x, batch.column(f"own{i}")) for i, x in enumerate(model.own)]
            served = [_filled(words, x, batch.column(f"served{i}")) for i, x in enumerate(model.served)]
            score = model.score(batch.column("seated").to_numpy(), customers, own, served)
            new = (frequency > 0) & (words.view(np.uint64) >= size)  # those with a number are counted already
            base = np.where(words.view(np.uint64) >= size, model.base(frequency), 0)
            columns = [batch.column("row"), pa.array(new.astype(np.int64)), pa.array(base), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_known", "base_score", "score"])

    texts = documents.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    packed = f"{PACKED}, rows binary, seated binary"
    read_schema = _arrow_schema(documents, f"doc_id {kind}, {sums}, {packed}")
    compare_schema = _arrow_schema(documents, f"doc_id {kind}, {sums}, previous long, word long, seated double")
    dealt = texts.mapInArrow(read, f"doc_id {kind}, {sums}, {packed}")
    for pairs in (
        model.single.mapInArrow(deal_single, PACKED),
        model.seated.where(~by_heart).mapInArrow(deal_model, f"{PACKED}, seated binary"),
    ):
        dealt = dealt.unionByName(pairs, allowMissingColumns=True)
    compared = dealt.groupBy("part").applyInArrow(compare, f"doc_id {kind}, {sums}, previous long, word long, seated double")
    compared = stored(compared, "scores", compression="zstd")
    own, served = ({f"{name}{i}": f"{name}{i}" for i in range(samples)} for name in ("own", "served"))
    rest = compared.where("previous is not null").select("row", "previous", "word", "seated")
    rest = _with_rare(rest, model.rare, size, "previous", n="customers", **own)
    rest = _with_rare(rest, model.rare, size, "word", n="frequency", **served)
    rest = rest.mapInArrow(score_rest, "row long, n_known long, base_score double, score double")
    names = ("n_known", "base_score", "score")
    parts_of_sums = compared.where("previous is null and n_tokens is null").select("row", *names).unionByName(rest)
    summed = parts_of_sums.groupBy("row").agg(*(F.sum(name).alias(f"rest_{name}") for name in names))

    def total(name: str) -> Column:
        return (F.col(name) + F.coalesce(f"rest_{name}", F.lit(0))).alias(name)

    return compared.where("n_tokens is not null").select("doc_id", "row", "n_tokens", *names).join(summed, "row", "left").select(
        "doc_id", "n_tokens", total("n_known"), F.lit(int(model.scores.tokens)).alias("train_tokens"), *map(total, names[1:])
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents by a model of four fifths of them, chosen by a checksum of their ids."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scores = score_documents(documents, documents.where(~held_out))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
