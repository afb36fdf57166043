"""The training-text operators on small rows made up for the tests, odd ones included."""

import os
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from diamondwx.llm import language_model, neighbours, packing, quality, toxicity, web_archive
from diamondwx.llm.mixing import mix_sources, repeat_documents, source_targets
from diamondwx.llm.near_duplicates import SLOTS, drop_near_duplicates, near_duplicate_groups, shingle_counts
from diamondwx.llm.personal_data import KINDS, find_personal_data, fit_span_model, redact
from diamondwx.llm.samples import LabelledSample
from diamondwx.llm.winnowing import GRAM, WINDOW, winnow
from diamondwx.llm.words import mix, word_hashes

WORDS = "river stone cloud paper light green table window garden music silver morning".split()


def sentence(seed: int, length: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, length))


@pytest.fixture(scope="module")
def documents(spark):
    long = sentence(1, 400).split()
    texts = [None, "", "  \n ", "One", "one", " ".join(long), " ".join(long[:-1] + ["new"]), sentence(2, 400)]
    texts += [" ".join(long).upper(), "x" * 50_000, "mail a@b.org now"]
    rows = [(i, text, "en", None if i == 3 else f"s{i % 3}", 0.5) for i, text in enumerate(texts)] + [(5, texts[5], "en", "s2", 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double")


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("false")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def test_near_duplicates_equal_all_pairs(documents, nothing):
    rows = [row for row in documents.collect()]
    sets = {}
    for row in rows:
        own = words(row.text)
        sets[row.doc_id] = {tuple(own[i : i + 3]) for i in range(max(1, len(own) - 2))} if own else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            group = {i: group[a] if g == group[b] else g for i, g in group.items()}
    found = near_duplicate_groups(documents, 3, 90).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert near_duplicate_groups(nothing).count() == 0


def test_packing_returns_every_token_once(documents, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    distinct = documents.dropDuplicates(["doc_id"])
    pieces = packing.pack_documents(distinct, path, capacity=64).toPandas()
    for row in distinct.collect():
        own = pieces[pieces.doc_id == row.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.tokens), "<u4").tolist()
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64
    assert packing.pack_documents(nothing, path).count() == 0


def test_targets_equal_stepwise_resharing(spark):
    sizes = {"a": 10, "b": 1000, "c": 0, "d": 70, None: 500}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    weights = dict(zip(sizes, (3, 1, 2, 3, 1)))
    capped: set = set()
    while True:
        free = {s for s in sizes if s not in capped}
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        due = {s: rest * weights[s] / sum(weights[f] for f in free) for s in free}
        if not (over := {s for s in free if due[s] > 2 * sizes[s]}):
            break
        capped |= over
    for row in source_targets(frame, (3, 1, 2), 1.5, 2).collect():
        assert row.target == pytest.approx(due.get(row.source, 2 * sizes[row.source]))


def test_mixed_rows_hold_the_words_taken(documents, nothing):
    mixed = mix_sources(documents).cache()
    assert mixed.columns == [*documents.columns, "size", "source_size", "target", "repeats", "taken"]
    assert mixed.count() == documents.count() and mixed.where("taken > 2 * size").count() == 0
    taken = mixed.agg(F.sum("taken")).first()[0]
    assert sum(len(words(row.text)) for row in repeat_documents(mixed).collect()) == taken
    assert mix_sources(nothing).count() == 0


def test_very_long_texts_are_cut_after_a_word(spark):
    row = ("\tab  c" * 200_000, 400_000, 1, 400_000 + 300_000)
    mixed = spark.createDataFrame([row], "text string, size long, repeats long, taken long")
    whole, part = sorted((r.text for r in repeat_documents(mixed).collect()), key=len, reverse=True)
    assert whole == row[0] and whole.startswith(part) and len(words(part)) == 300_000


def test_personal_data_spans_and_redaction(spark, nothing):
    # Numbers and addresses are made up; the card number is a public test number.
    text = "é a.b@c.org%d@e.f, 10.0.0.256 10.0.0.25 card 4111 1111-1111 1111 or 4111111111111112, +1 (499) 555-0100"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "1" * 30_000), (4, "")], "doc_id long, text string")
    model = fit_span_model(rows)
    found = {row.doc_id: row for row in find_personal_data(rows, model).withColumn("clean", redact(F.col("text"), model)).collect()}
    values = [(KINDS[s.kind], s.value) for s in found[1].personal_data if s.fixed]
    assert values == [
        ("email", "a.b@c.org"),
        ("email", "%d@e.f"),
        ("ip", "10.0.0.25"),
        ("card", "4111 1111-1111 1111"),
        ("phone", "+1 (499) 555-0100"),
    ]
    assert all(text[s.start : s.end] == s.value for s in found[1].personal_data)
    assert "[CARD] or 4111111111111112, [PHONE]" in found[1].clean and "@" not in found[1].clean
    assert not found[2].personal_data and found[3].clean == "1" * 30_000 and found[4].clean == ""
    assert find_personal_data(nothing, fit_span_model(nothing)).count() == 0


def test_classifiers_tell_unseen_texts_apart(spark, documents, nothing):
    texts = [sentence(i, 60) for i in range(200)]
    noisy = [text.replace(" ", "### ") + " rubbish" for text in texts[:100]]
    sample = LabelledSample(noisy + texts[100:], [0] * 100 + [1] * 100, 0.5)
    unseen = spark.createDataFrame([(0, sentence(900, 50).replace(" ", "### ") + " rubbish"), (1, sentence(901, 50))], "doc_id long, text string")
    good = quality.score_quality(unseen, quality.fit_quality_model(sample)).collect()
    assert [row.quality_score >= 0.5 for row in good] == [False, True]
    sample.labels = [1 - label for label in sample.labels]
    model = toxicity.fit_toxicity_model(sample)
    assert [row.toxicity_score >= 0.5 for row in toxicity.score_toxicity(unseen, model).collect()] == [True, False]
    empty = LabelledSample([], [], 0.5)
    assert quality.score_quality(documents, quality.fit_quality_model(empty)).where("quality_score = 0.5").count() == 12
    assert toxicity.score_toxicity(nothing, toxicity.fit_toxicity_model(empty)).count() == 0


def test_neighbours_include_ties_and_skip_unusable_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(300, 8)).tolist()
    vectors[10:40] = [vectors[0]] * 30
    rows = [*enumerate(vectors), (400, None), (500, [0.0] * 8), (600, [float("nan")] * 8), (700, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 100 == 0).toPandas()
    assert sorted(found.query_id.unique()) == [0, 100, 200]
    assert found[found.query_id == 0].sort_values("rank").vec_id.tolist() == list(range(10, 20))
    assert neighbours.nearest_neighbours(frame.where("false"), F.lit(True)).count() == 0


def test_archives_return_what_was_written(spark, tmp_path):
    page = "<p>" + "text " * 40
    rows = [(1, "u", page), (2, None, page), (3, "u", None), (4, "u", "short"), (5, "u", "short"), (6, "u\r\nX: y", "é" * 60)]
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/a")
    found = {row.page_id: row for row in web_archive.read_archives(spark, f"{tmp_path}/a").collect()}
    assert [found[i].refers_to for i in range(1, 7)] == [None, 1, None, None, None, None]
    assert all(found[i].payload == (html or "").encode() for i, _, html in rows if i != 2)
    assert found[2].payload_bytes == len(page) and found[2].record_type == "revisit"
    with pytest.raises(ValueError):
        web_archive.parse_record(b"WARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 9\r\n\r\n\r\n\r\n")


def test_shared_passages_share_a_fingerprint(spark):
    passage = sentence(5, GRAM + WINDOW - 1)
    texts = [f"{sentence(i, 50)} {passage} {sentence(i + 50, 50)}" for i in (10, 11)] + ["two words", "", None]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    kept = [{x.hash for x in row.kept} for row in frame.select(winnow(F.col("text")).alias("kept")).collect()]
    assert kept[0] & kept[1] and len(kept[2]) == 1 and not kept[3] and not kept[4]


def test_fingerprints_equal_a_sliding_window(spark):
    texts = [sentence(i, 10 * i) for i in range(1, 20)] + ["a " * 50, "a b " * 40, "é  x\ty"]
    grams = F.expr("transform(sequence(0, size(w) - 3), i -> xxhash64(xxhash64(get(w, i), get(w, i + 1)), get(w, i + 2)))")
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    frame = frame.withColumn("w", F.expr("transform(regexp_extract_all(text, '[^\\\\x20\\\\x09-\\\\x0D]+', 0), x -> xxhash64(x))"))
    for row in frame.select("text", F.when(F.size("w") >= 3, grams).alias("grams"), winnow(F.col("text")).alias("kept")).collect():
        if not row.grams:
            continue
        places = []
        for begin in range(max(1, len(row.grams) - WINDOW + 1)):
            window = row.grams[begin : begin + WINDOW]
            place = begin + max(i for i, x in enumerate(window) if x == min(window))
            places += [place] if place not in places else []
        assert [(x.hash, x.place) for x in row.kept] == [(row.grams[i], i) for i in places]


def test_language_model_prefers_likely_texts(documents, nothing):
    scores = {row.doc_id: row for row in language_model.score_documents(documents, documents).collect()}
    assert scores[0].n_tokens == scores[1].n_tokens == 1 and scores[5].n_tokens == 401
    assert scores[5].score > scores[5].base_score and np.isfinite([row.score for row in scores.values()]).all()
    assert language_model.score_documents(nothing, documents).count() == 0


def test_language_model_keeps_each_previous_word_apart(spark):
    # Made-up words, each always followed by the same one.
    chain = " ".join(f"w{i}" for i in range(1000))
    rows = spark.createDataFrame([(i, chain) for i in range(20)] + [(20, "w5 w900 new")], "doc_id long, text string")
    scores = {row.doc_id: row for row in language_model.score_documents(rows, rows.where("doc_id < 20")).collect()}
    assert scores[0].score / scores[0].n_tokens > -0.1
    assert scores[20].n_known == 3 and scores[20].score < -6


def test_toxicity_follows_the_share_of_all_labels(spark):
    # As many texts of either class, though one in ten of all labelled ones is toxic; no word tells them apart.
    sample = LabelledSample([sentence(i, 60) for i in range(400)], [0, 1] * 200, 0.1)
    unseen = spark.createDataFrame([(i, sentence(i + 900, 60)) for i in range(50)], "doc_id long, text string")
    scores = toxicity.score_toxicity(unseen, toxicity.fit_toxicity_model(sample))
    assert scores.agg(F.avg("toxicity_score")).first()[0] < 0.2


def test_archives_keep_each_text_of_a_repeated_page(spark, tmp_path):
    pages = {name: f"<p>{name} " + "text " * 40 for name in "abc"}
    rows = [(1, "u", pages["a"]), (2, "u", pages["b"]), (3, "u", pages["a"]), (3, "u", pages["b"]), (3, "u", pages["c"])]
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/a")
    found = web_archive.read_archives(spark, f"{tmp_path}/a").where("page_id = 3").collect()
    assert sorted((row.refers_to or 0, row.payload or b"") for row in found) == [(0, pages["c"].encode()), (1, b""), (2, b"")]


def test_different_texts_of_one_id_are_kept(spark):
    a, b, c = (sentence(i, 200) for i in (1, 2, 3))
    rows = [(1, a), (1, b), (1, b), (2, b + " new"), (2, c), (3, a), (4, ""), (4, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.text or "") for row in kept) == sorted([(1, a), (1, b), (2, c), (4, "")])


def test_shingles_are_counted_over_all_partitions(spark):
    rows = spark.range(8, numPartitions=8).select(F.concat(F.lit("one two three x"), "id").alias("text"))
    counts = shingle_counts(rows, 3)
    assert len(counts) == SLOTS and counts.sum() == 16 and counts.max() == 8
    assert shingle_counts(rows.where("false"), 3).sum() == 0


def test_sources_without_words_and_clashing_columns(spark):
    rows = [(1, None, "a", "x"), (2, " ", "a", "x"), (3, "one two", "b", "x"), (4, "", "b", "x"), (5, "one", None, "x")]
    names = ["_text", "text2", "row", "whole", "part", "planned", "extra"]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, x string")
    frame = frame.select("*", *(F.col("x").alias(name) for name in names))
    mixed = {row.doc_id: row for row in mix_sources(frame).collect()}
    assert [mixed[i].taken for i in (1, 2, 4)] == [0, 0, 0] and mixed[1].repeats == mixed[2].repeats == 0
    assert mixed[4].repeats <= 2 and mixed[3].taken in (2, 3)
    sample = LabelledSample(["one", "two"] * 5, [0, 1] * 5, 0.5)
    for scored in (
        quality.score_quality(frame, quality.fit_quality_model(sample)),
        toxicity.score_toxicity(frame, toxicity.fit_toxicity_model(sample)),
    ):
        assert scored.columns[:-1] == frame.columns and {row["_text"] for row in scored.collect()} == {"x"}


def test_equal_texts_score_the_share_of_their_labels(spark):
    texts = ["the very same text of both classes"] * 40
    model = quality.fit_quality_model(LabelledSample(texts, [0, 1] * 20, 0.5))
    frame = spark.createDataFrame([(texts[0],)], "text string")
    assert quality.score_quality(frame, model).first().quality_score == pytest.approx(0.5)


def test_language_model_scores_texts_without_known_pairs(spark):
    rows = spark.createDataFrame([(1, "new words"), (2, None)], "doc_id long, text string")
    for training in (rows.where("false"), rows.where("doc_id = 2")):
        scores = {row.doc_id: row for row in language_model.score_documents(rows, training).collect()}
        assert scores[1].n_tokens == 3 and np.isfinite(scores[1].score) and scores[2].n_tokens == 1


def test_sets_are_compared_by_whole_hashes(spark):
    # Made-up words; two of them have shingles whose hashes begin with the same 40 bits.
    names = np.array([f"w{i}" for i in range(4_000_000)])
    hashes = mix(word_hashes(pa.array([" ".join(names)]))[0])
    order = np.argsort(hashes)
    alike = np.flatnonzero(np.diff(hashes[order] >> np.uint64(24)) == 0)[0]
    x, y = names[order[alike : alike + 2]]
    common = [f"c{i}" for i in range(3789)]
    texts = [" ".join([*common, word, *(f"{side}{i}" for i in range(210))]) for side, word in (("a", x), ("b", y))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [row.component_id for row in near_duplicate_groups(rows, 1, 90).orderBy("doc_id").collect()] == [0, 1]
