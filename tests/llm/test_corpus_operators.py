"""The corpus operators against brute-force versions, on small rows that include odd ones.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetstream.llm import (
    chat, decontamination, jaccard_join, language_id, line_templates, packing, quality, repeated_spans, sharding, tokens,
)
from fleetstream.llm.digest_index import DigestIndex
from fleetstream.session import Scratch, scratch_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti") for b in ("den", "fal", "gor", "hin", "jul", "kam", "pel")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts with exact and near copies, shared passages, boilerplate, and null, empty and odd rows."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(3, 160)) for _ in range(60)]
    for k in range(12):  # near copies of one text and of each other
        words = texts[0].split() + prose(rng, 0).split()
        words = (words * 3)[:150]
        for _ in range(k % 4):
            words[rng.randrange(150)] = "changed"
        texts.append(" ".join(words))
    passage = prose(rng, 90)
    texts += [f"{prose(rng, 40)}\n{passage}\n{prose(rng, 30)}" for _ in range(8)]
    texts += [texts[3], texts[3].upper(), texts[3] + " \n", "", None, " \t\n", "word", "a a a a a a a a", "ab " * 900, "ü" * 900, "\x1f x \x85"]
    return [(i, t, None if i % 9 == 4 else "xx", f"s{i % 3}" if i % 7 else None, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).withColumns({"key": F.lit(1), "text_crc32": F.lit("x"), "node": F.lit(None).cast("int")}).repartition(3)


def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingle_set(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_classes_match_all_pairs(spark, rows, docs):
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    low = {i: i for i in sets}
    for _ in sets:  # enough passes for any chain
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicate_classes(docs).collect()}
    assert found == {i: (len(sets[i]), low[i]) for i in sets}


def test_signatures_differ_no_more_than_their_sets():
    rng = np.random.default_rng(3)
    for size in (1, 40, 3000):
        a, b = rng.integers(1 << 62, size=(2, size))
        b[: size // 2] = a[: size // 2]
        differing = sum(int(w).bit_count() for w in (jaccard_join._signature(a) ^ jaccard_join._signature(b)).view(np.uint64))
        assert 0 < differing <= len(np.setxor1d(a, b))


def test_texts_that_only_share_passages_are_not_compared(spark, monkeypatch):
    compared = {}

    class Counted(Scratch):
        def store(self, df, table, *folders):
            stored = super().store(df, table, *folders)
            if table.startswith("found-"):
                compared[table] = stored.count()
            return stored

    monkeypatch.setattr(jaccard_join, "Scratch", Counted)
    rng = random.Random(8)
    passages = [prose(rng, 30) for _ in range(14)]
    texts = [" ".join(rng.sample(passages, 6)) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert jaccard_join.near_duplicate_classes(docs).select("component_id").distinct().count() > 70
    assert compared.pop("found-1") > 0
    assert sum(compared.values()) < 80


def test_sets_that_share_many_regions_meet_in_the_first_and_seldom_again(spark):
    rng = random.Random(4)
    keys = [rng.randrange(1 << 63) for _ in range(60)]
    own = {node: set(rng.sample(keys, 50)) for node in range(20)}
    regions = spark.createDataFrame([(key, node) for node, held in own.items() for key in held], "region long, node long")
    rows = jaccard_join._with_earlier(regions)
    pivots = rows.select("region", *(F.col(c).alias(f"pivot_{c}") for c in rows.columns if c != "region"))
    met = rows.join(pivots, "region").filter("node < pivot_node").filter(~jaccard_join._met_earlier())
    found = [tuple(r) for r in met.select("node", "pivot_node", "region").collect()]
    first = {(a, b, min(own[a] & own[b])) for a in own for b in own if a < b}
    assert first <= set(found)
    assert len(found) < 2 * len(first)


def test_near_duplicates_of_empty_table_and_null_ids(spark):
    assert jaccard_join.near_duplicate_classes(empty(spark)).collect() == []
    twice = spark.createDataFrame([(None, "one two"), (None, "one two"), (7, "one two"), (7, "one two")], "doc_id long, text string")
    assert sorted(map(str, jaccard_join.near_duplicate_classes(twice).select("component_id").toPandas()["component_id"])) == ["7.0", "7.0", "nan", "nan"]


def test_one_row_of_each_class_stays_in_the_corpus(spark):
    rows = [(3, "one two"), (3, "one two"), (5, "one two"), (None, "one two"), (None, "three"), (None, "three"), (3, "four"), (6, None), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, left)) == Counter([(3, "one two"), (None, "three"), (3, "four"), (6, None), (7, None)])


def test_repeated_spans_match_all_windows(spark, rows, docs):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    windows = Counter(t[i : i + 400] for t in texts.values() for i in range(len(t) - 399))
    found = {r["doc_id"]: r for r in repeated_spans.remove_repeated_spans(docs, Scratch(spark, "t")).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        gone = set()
        for k in range(len(text) - 399):
            if windows[text[k : k + 400]] > 1:
                gone.update(range(k, k + 400))
        assert bytes(found[i]["kept"]) == bytes(b for k, b in enumerate(text) if k not in gone)
        assert sum(s["end"] - s["start"] for s in found[i]["spans"]) == len(gone)
    assert repeated_spans.remove_repeated_spans(empty(spark), Scratch(spark, "t")).count() == 0


def test_digest_index_keeps_the_longest_and_remembers(spark, rows, docs):
    index = DigestIndex(spark, scratch_table(spark, "index"), buckets=4)
    found = {r["doc_id"]: r for r in index.add(docs, Scratch(spark, "t"), "first").collect()}
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    for text, members in groups.items():
        for _, i in members:
            assert (found[i]["keep_id"], found[i]["group_size"]) == (min(members)[1], len(members))
            assert found[i]["kept"] == (i == min(members)[1])
            assert bytes(found[i]["digest"]) == hashlib.sha256(text.encode()).digest()
    assert index.rows().count() == len(groups)
    later = spark.createDataFrame([(900, rows[3][1]), (901, "not seen before")], "doc_id long, text string")
    again = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in index.add(later, Scratch(spark, "t"), "second").collect()}
    assert again == {900: (found[3]["keep_id"], False), 901: (901, True)}
    assert index.rows().count() == len(groups) + 1


def test_a_batch_added_again_gets_the_same_answer(spark, docs):
    docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(None, "a text without an id")], "doc_id long, text string"))
    later = spark.createDataFrame([(900, "not seen before"), (None, "a text without an id")], "doc_id long, text string")
    names = {t.name for t in spark.catalog.listTables()}
    answers = []
    with DigestIndex(spark, scratch_table(spark, "index"), buckets=4) as index:
        for batch, rows in [("first", docs), ("second", later), ("first", docs), ("second", later)]:
            found = index.add(rows, Scratch(spark, "t"), batch)
            answers.append(sorted(map(str, found.collect())))
            assert found.filter("kept").count() == (1 if batch == "second" else found.select("digest").distinct().count())
    assert answers[:2] == answers[2:]
    assert {t.name for t in spark.catalog.listTables()} == names


def test_shards_have_near_equal_bytes_and_gapless_slots(spark, rows, docs):
    found = sharding.shard_documents(docs, Scratch(spark, "t"), shards=4).toPandas()
    assert set(found["doc_id"]) == {r[0] for r in rows}
    sizes = {r[0]: len((r[1] or "").encode()) + 1 for r in rows}
    assert dict(zip(found["doc_id"], found["size"])) == sizes
    assert dict(zip(found["doc_id"], found["text_crc32"])) == {r[0]: zlib.crc32((r[1] or "").encode()) for r in rows}
    share = sum(sizes.values()) / 4
    for _, shard in found.groupby("shard"):
        assert abs(shard["size"].sum() - share) <= 2 * max(sizes.values())
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert sharding.shard_documents(empty(spark), Scratch(spark, "t")).count() == 0


def test_shards_hold_the_whole_documents(spark, rows, docs):
    scratch = Scratch(spark, "t")
    found = sharding.shard_documents(docs, scratch, shards=4)
    columns = [c for c in docs.columns if c != "text_crc32"]
    assert sorted(map(str, found.select(columns).collect())) == sorted(map(str, docs.select(columns).collect()))
    places = lambda df: {(r.doc_id, r.text, r.shard, r.slot) for r in df.collect()}
    assert places(spark.read.parquet(f"{scratch.base}/shards")) == places(found)


def test_one_large_group_is_split_over_shards(spark):
    same = spark.range(400).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 300, "copy").otherwise(F.col("id").cast("string")).alias("text"))
    sizes = sharding.shard_documents(same, Scratch(spark, "t"), shards=4).groupBy("shard").agg(F.sum("size").alias("n")).toPandas()["n"]
    assert len(sizes) == 4 and sizes.max() - sizes.min() <= 20


def test_small_groups_of_equal_texts_share_a_shard(spark):
    texts = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.floor(F.col("id") / 3)).alias("text"))
    found = sharding.shard_documents(texts, Scratch(spark, "t"), shards=8)
    assert found.groupBy(F.floor(F.col("doc_id") / 3)).agg(F.countDistinct("shard").alias("n")).filter("n > 1").count() == 0
    sizes = found.groupBy("shard").agg(F.sum("size").alias("n")).toPandas()["n"]
    assert len(sizes) == 8 and sizes.max() <= 1.02 * sizes.min()


def test_languages_are_told_apart_and_odd_texts_are_unknown(spark):
    rng = random.Random(2)
    other = ["".join(reversed(w)) for w in WORDS]
    texts = [(i, " ".join(rng.choice(WORDS if i % 2 else other) for _ in range(60)), "aa" if i % 2 else "bb") for i in range(80)]
    train = spark.createDataFrame(texts[:60], "doc_id long, text string, lang string")
    test = spark.createDataFrame(texts[60:] + [(100, None, None), (101, "", None), (102, "12 !?", None)], "doc_id long, text string, lang string")
    dictionaries = language_id.train_dictionaries(train)
    found = {r["doc_id"]: r for r in language_id.identify_languages(test.withColumn("lang_pred", F.lit(3)), dictionaries).collect()}
    assert all(found[i]["lang_pred"] == lang and found[i]["lang_accepted"] for i, _, lang in texts[60:])
    assert all((found[i]["lang_pred"], found[i]["lang_score"], found[i]["lang_accepted"]) == ("und", 0.0, False) for i in (100, 101, 102))
    assert language_id.identify_languages(empty(spark), dictionaries).count() == 0


def test_boilerplate_goes_and_content_of_copies_stays(spark):
    rng = random.Random(9)
    shared, variable = "all rights to this page are reserved", "page {} of the printed edition here"
    texts = [f"{prose(rng, 12)}\n{shared}\n{prose(rng, 12)}\n{variable.format(i)}" for i in range(15)]
    copied = "\n".join(prose(rng, 12) for _ in range(4))
    rows = list(enumerate(texts + [copied] * 20 + [None, "", "\n\n", shared]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_lines", F.lit("x"))
    found = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(docs, Scratch(spark, "t")).collect()}
    assert len(found) == len(rows)
    for i, text in rows[:15]:
        lines = text.split("\n")
        assert found[i]["text"] == f"{lines[0]}\n{lines[2]}" and found[i]["n_dropped"] == 2
    assert all(found[i]["text"] == text for i, text in rows[15:38])
    assert line_templates.drop_recurring_lines(empty(spark), Scratch(spark, "t")).count() == 0


def texts_without_boilerplate(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = line_templates.drop_recurring_lines(docs, Scratch(spark, "t")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["doc_id"])]


def test_boilerplate_goes_from_a_much_copied_document_and_all_others(spark):
    rng = random.Random(10)
    shared = "all rights to this page are reserved"
    own = [f"{prose(rng, 12)}\n{prose(rng, 12)}" for _ in range(15)]
    own += [own[0]] * 60
    assert texts_without_boilerplate(spark, [f"{text}\n{shared}" for text in own]) == own


def test_lines_of_edited_copies_are_content(spark):
    rng = random.Random(11)
    lines = [prose(rng, 30).split() for _ in range(8)]
    texts = []
    for _ in range(60):
        copy = [list(line) for line in lines]
        for line in rng.sample(copy, 5):
            line[rng.randrange(30)] = "changed"
        texts.append("\n".join(" ".join(line) for line in copy))
    assert texts_without_boilerplate(spark, texts) == texts


def test_pages_of_mostly_boilerplate_lose_it(spark):
    rng = random.Random(12)
    shared = [prose(rng, 8) for _ in range(20)]
    own = ["\n".join(prose(rng, 8) for _ in range(5)) for _ in range(15)]
    assert texts_without_boilerplate(spark, ["\n".join([*shared[:10], text, *shared[10:]]) for text in own]) == own


def test_benchmark_items_are_found_in_place(spark):
    rng = random.Random(4)
    items = [(i, prose(rng, 30)) for i in range(6)] + [(8, "too short"), (9, None)]
    changed = items[1][1].split()
    changed[15] = "other"
    texts = [
        f"{prose(rng, 20)} {items[0][1].upper()} {prose(rng, 9)}", f"{prose(rng, 3)}\n{' '.join(changed)}", items[2][1],
        " ".join(items[3][1].split()[:12]) + " " + prose(rng, 40), prose(rng, 200), "too short", "", None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("item", F.lit(1))
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["place"], round(r["similarity"], 3)) for r in decontamination.find_benchmark_items(docs, bench, Scratch(spark, "t")).collect()}
    assert found[0, 0] == (20, 1.0) and found[2, 2] == (0, 1.0)
    # One changed word touches 5 of 26 shingles: similarity 21 / 31, below the threshold.
    assert set(found) == {(0, 0), (2, 2)}
    looser = decontamination.find_benchmark_items(docs, bench, Scratch(spark, "t"), similarity=0.6).collect()
    assert {(r["doc_id"], r["item_id"]) for r in looser} == {(0, 0), (1, 1), (2, 2)}


def test_other_benchmark_rows_do_not_hide_a_near_copy(spark):
    rng = random.Random(14)
    item = prose(rng, 60).split()
    near, other = list(item), list(item)
    near[2], other[57] = "changed", "different"
    docs = spark.createDataFrame([(1, " ".join(near)), (2, prose(rng, 60))], "doc_id long, text string")
    once = [(0, " ".join(item))]
    for rows in (once, once * 4, [(i, once[0][1]) for i in range(4)], once + [(9, " ".join(other[10:] + [str(i)])) for i in range(5)]):
        bench = spark.createDataFrame(rows, "item_id long, text string")
        found = decontamination.find_benchmark_items(docs, bench, Scratch(spark, "t")).collect()
        # The changed word touches 3 of 56 shingles.
        assert {r["item_id"]: r["similarity"] >= 53 / 59 - 1e-9 for r in found if r["item_id"] != 9} == {i: True for i, _ in rows if i != 9}
        assert {r["doc_id"] for r in found} == {1}


def test_benchmark_texts_that_share_an_id_or_have_none_are_found(spark):
    rng = random.Random(15)
    items = [(1, prose(rng, 30)), (1, prose(rng, 30)), (None, prose(rng, 30))]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(items)], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_items(docs, bench, Scratch(spark, "t")).collect()
    assert {(r["doc_id"], r["item_id"], r["similarity"]) for r in found} == {(0, 1, 1.0), (1, 1, 1.0), (2, None, 1.0)}


def test_chat_log_is_folded_and_read_back(spark):
    tricky = "<|role:user|>&lt;|<|end|>|>&amp;"
    events = [
        (1, 0, 1, "begin", "user", None), (1, 0, 2, "delta", None, tricky), (1, 0, 2, "delta", None, tricky), (1, 1, 1, "begin", "assistant", None),
        (1, 1, 2, "delta", None, "wrong"), (1, 1, 3, "regenerate", None, None), (1, 1, 4, "delta", None, "ri"), (1, 1, 5, "delta", None, "ght<"),
        (2, 0, 1, "begin", None, None), (2, 1, 1, "delta", "assistant", "a"), (2, 1, 2, "edit", None, "|>"), (2, 2, 1, "begin", "assistant", None),
    ]
    log = spark.createDataFrame(events, "conv_id long, message int, seq int, kind string, role string, text string")
    rendered = chat.render(chat.fold_events(log))
    read = rendered.select("conv_id", chat.read_turns(F.col("formatted")).alias("t"), chat.trained_text(F.col("formatted"), F.col("loss_spans")).alias("l"))
    found = {r["conv_id"]: ([tuple(t) for t in r["t"]], r["l"]) for r in read.collect()}
    assert found == {
        1: ([("user", tricky), ("assistant", "right<")], "right<"),
        2: ([("", ""), ("assistant", "|>"), ("assistant", "")], "|>"),
    }
    assert chat.render(chat.fold_events(log.limit(0))).count() == 0


def test_dropping_lines_leaves_no_spent_tables(spark, docs):
    scratch = Scratch(spark, "t")
    assert line_templates.drop_recurring_lines(docs, scratch).count() == docs.count()
    assert os.listdir(scratch.base) == ["dropped"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizers")
def test_words_are_encoded_once_whatever_marks_follow():
    words = ["Alpha", "beta's", "É", "İ", "e\u0301", "7", "x<|ENDOFTEXT|>", "<|endoftext|>", "中", "'", "a\x85b"]
    texts = [" ".join(w + marks for w in words) for marks in ("", ".", "***", "&&&", "'.", "|>", "\u0301!")]
    found = tokens.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain, seen = found.tokenizer, []

    class Watched:
        def encode_batch_fast(self, batch, **options):
            seen.extend(batch)
            return plain.encode_batch_fast(batch, **options)

    found.tokenizer = Watched()
    for text, ids in zip(texts, found.encode([t.encode() for t in texts], 0)):
        assert ids.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 0]
    list(found.encode([b"gamma*** gamma&&& gamma. gamma"], 0))
    assert " ".join(seen).count("gamma") == 1


def test_large_batches_are_worked_on_in_parts():
    texts = ["one two three four five six " * 30_000, None, "short text", "seven eight " * 60_000]
    batch = pa.record_batch({"id": pa.array(range(4), pa.int64()), "text": pa.array(texts, pa.string())})
    for run, given in (
        (jaccard_join._probes(5, 80), batch), (jaccard_join._sets(5), batch.select(["text"])),
        (language_id._classifier({"en": b"one two", "xx": b"yy zz"}, 1, [0, 1], 0.0, ["id", "text", *language_id.ADDED]), batch),
    ):
        found = list(run(iter([given])))
        assert len(found) > 1 and sum(part.num_rows for part in found) == 4


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizers")
def test_repeated_words_are_looked_up_once(monkeypatch):
    class Counted(dict):
        asked = 0

        def get(self, word, default=None):
            self.asked += word == b"alpha"
            return super().get(word, default)

        def __getitem__(self, word):
            self.asked += word == b"alpha"
            return super().__getitem__(word)

    found = tokens.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found.known = Counted()
    texts = ["alpha " * 500, "", " beta\talpha\x0b", "Alpha"]
    want = [[*found.tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts]
    assert [ids.tolist() for ids in found.encode([t.encode() for t in texts], 0)] == want
    assert found.known.asked <= 3
    # The same ids come out when there is no room to remember words.
    monkeypatch.setattr(tokens, "WORD_CACHE", 1)
    assert [ids.tolist() for text in texts for ids in found.encode([text.encode()], 0)] == want
    assert list(found.encode([], 0)) == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizers")
def test_packing_holds_every_token_once(spark, rows, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = packing.pack_documents(docs, path, Scratch(spark, "t"), length=256).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = found[found["doc_id"] == i].sort_values("piece")
        cuts = [ids[s : s + 256] for s in range(0, len(ids), 256)]
        assert own["length"].tolist() == [len(c) for c in cuts]
        assert own["ids_crc32"].tolist() == [zlib.crc32(b"".join(t.to_bytes(4, "little") for t in c)) for c in cuts]
    for _, sequence in found.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]]
        assert sequence["length"].sum() <= 256
    assert found["sequence_id"].nunique() <= -(-found["length"].sum() // 256) + 1
    assert packing.pack_documents(empty(spark), path, Scratch(spark, "t")).count() == 0


def test_quality_is_learned_and_held_out_documents_are_told_apart(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        good = i % 3 > 0
        rows.append((i, prose(rng, 40) + ("" if good else " dreadful"), "xx", "s", 1 if good else 0))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, label int")
    model = quality.train(table.drop("label"), table.filter("doc_id < 250").select("doc_id", "label"))
    found = quality.score_documents(table, model).join(table.filter("doc_id >= 250"), "doc_id").toPandas()
    assert (found["keep"] == (found["label"] == 1)).mean() > 0.95
    odd = spark.createDataFrame([(1, None, None, None), (2, "", None, "s")], "doc_id long, text string, lang string, source string")
    assert quality.score_documents(odd, model).filter("score between 0 and 1").count() == 2
    assert quality.score_documents(empty(spark), quality.train(empty(spark), table.limit(0).select("doc_id", "label"))).count() == 0
