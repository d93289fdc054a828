"""Periodic runs, conversation repair and mixture packing against brute-force versions.

All texts and chat turns are made up for the tests.
"""

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetstream.llm import conversation_repair as repair
from fleetstream.llm import mixture, periodic_runs
from fleetstream.session import Scratch


def all_runs(words):
    """Every stretch that a period of at most a quarter explains and that cannot be prolonged."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        for same, group in itertools.groupby(range(len(words) - period), lambda i: words[i] == words[i + period]):
            group = list(group)
            length = len(group) + period
            if same and length >= max(6, 4 * period):
                found.setdefault((group[0], length), period)
    return sorted((*place, period) for place, period in found.items())


@pytest.fixture(scope="module")
def periodic_texts():
    rng = random.Random(3)
    texts = [None, "", " \t", "one", "a " * 5, "a " * 6, "a b " * 3, "a b\n" * 4, "A a " * 9, "\x1f \x85 " * 8, "ü " * 3000]
    for _ in range(150):
        letters = "abcdefghijklmnopqrstuvwxyz"[: rng.choice([1, 2, 3, 26])]
        words = [rng.choice(letters) for _ in range(rng.choice([3, 20, 90, 400]))]
        at, period = rng.randrange(len(words)), rng.randint(1, 20)
        texts.append(" ".join(words[:at] + (words[at : at + period] * 30)[: rng.randint(1, 200)] + words[at:]))
    return texts


def test_runs_match_every_period(spark, periodic_texts):
    docs = spark.createDataFrame(list(enumerate(periodic_texts)), "doc_id long, text string").withColumns({"runs": F.lit(1), "id": F.lit("x")})
    found = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs.repartition(3)).collect()}
    assert len(found) == len(periodic_texts)
    for i, text in enumerate(periodic_texts):
        words = [w for w in (text or "").encode().split()]
        runs = all_runs(words)
        assert [tuple(r) for r in found[i]["runs"]] == runs
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert (found[i]["n_words"], found[i]["collapsed"].encode()) == (len(words), b" ".join(w for k, w in enumerate(words) if k not in gone))


def test_extensions_match_plain_comparison():
    rng = np.random.default_rng(4)
    for letters, n in ((1, 60), (2, 200), (3, 40), (2, 14), (1, 1)):
        words = rng.integers(letters, size=n)
        i, j = (a.ravel() for a in np.meshgrid(np.arange(n), np.arange(n)))
        i, j = i[i != j], j[i != j]
        plain = [next((k for k in range(n) if max(a, b) + k >= n or words[a + k] != words[b + k])) for a, b in zip(i, j)]
        assert (periodic_runs.Extensions(words)(i, j) == plain).all()


def test_summary_of_runs_breaks_ties_by_start(spark):
    docs = spark.createDataFrame([(1, "a a a a a a x b b b b b b"), (2, "plain text"), (3, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in periodic_runs.summarise(periodic_runs.collapse_runs(docs)).collect()}
    assert tuple(rows[1])[1:6] == (2, 0, 6, 1, 6000)
    assert tuple(rows[2])[1:6] == tuple(rows[3])[1:6] == (0, None, None, None, None)
    assert rows[3]["runs_sha256"] == rows[3]["collapsed_sha256"] == rows[2]["runs_sha256"]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


LEGAL = {"", *("ua" * k for k in range(1, 8)), *("s" + "ua" * k for k in range(1, 8))}


def cheapest(symbols, costs):
    """The best of all ways to edit each message, with up to two insertions at every place."""
    best = None
    options = {s: [("D", costs.delete, "")] for s in symbols}
    for s in options:
        if s != "x":
            extra = costs.truncated if s.isupper() else 0
            options[s] += [("K", costs.keep + extra, s.lower()), ("R", costs.rerole + extra, "u"), ("R", costs.rerole + extra, "a")]
    gaps = [("", 0, ""), ("I", costs.insert, "u"), ("I", costs.insert, "a"), ("II", 2 * costs.insert, "ua"), ("II", 2 * costs.insert, "au")]
    slots = [gaps]
    for s in symbols:
        slots += [options[s], gaps]
    for way in itertools.product(*slots):
        if "".join(w[2] for w in way) in LEGAL:
            found = sum(w[1] for w in way), "".join(w[0] for w in way)
            best = min(best or found, found)
    return best


@pytest.mark.parametrize("costs", [repair.Costs(), repair.Costs(rerole=4, delete=7, insert=2, truncated=1)])
def test_parse_finds_the_cheapest_edits(costs):
    rng = random.Random(2)
    for _ in range(60):
        symbols = "".join(rng.choice("suaoxUAS") for _ in range(rng.randint(1, 3)))
        cells = repair.parse(symbols, costs)
        assert min(cells[repair.START, end] for end in repair.COMPLETE if (repair.START, end) in cells) == cheapest(symbols, costs)


def test_cells_do_not_depend_on_the_split():
    rng = random.Random(8)
    for _ in range(100):
        symbols = "".join(rng.choice("suaoxUAS") for _ in range(9))
        whole = repair.parse(symbols, repair.Costs())
        for k in range(1, 9):
            assert repair.combine(repair.parse(symbols[:k], repair.Costs()), repair.parse(symbols[k:], repair.Costs())) == whole


CHAT = "conv_id long, turn long, role string, text string, number int"


def test_repaired_conversations_follow_the_pattern(spark):
    rows = [
        (1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hello?", 0), (1, 2, "user", "Are you there?", 0), (1, 4, "assistant", "Yes.", 0), (1, 5, "assistant", "Yes.", 0),
        (2, 0, "user", "cut of", 0), (2, 1, "assistant", " \t", 0), (3, None, None, None, 0), (None, 0, "user", "Hi.", 0), (None, 1, "assistant", "Hi!", 0),
    ]
    edits = repair.repair_conversations(spark.createDataFrame(rows, CHAT), Scratch(spark, "t"))
    found = {r["conv_id"]: r for r in repair.summarise(edits).collect()}
    got = lambda c: tuple(found[c])[1:8]
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got(1) == (1, 0, 1, 0, 2, 4, "KDKKD")
    assert got(2) == (0, 1, 0, 1, 0, 4, "DD")
    assert got(3) == (0, 1, 0, 0, 0, 2, "D")
    assert got(None) == (0, 0, 0, 0, 0, 0, "KK")
    assert repair.repair_conversations(spark.createDataFrame([], CHAT), Scratch(spark, "t")).count() == 0


def test_long_conversation_is_parsed_in_segments(spark):
    n = 5000
    rows = spark.range(n).select(
        F.lit(7).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 7 == 3, "user").when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("Number "), "id", F.lit(".")).alias("text"),
    )
    edits = repair.repair_conversations(rows, Scratch(spark, "t")).orderBy("place").collect()
    symbols = "".join("u" if k % 7 == 3 or k % 2 == 0 else "a" for k in range(n))
    cells = repair.parse(symbols, repair.Costs())
    cost, audit = min(cells[0, end] for end in repair.COMPLETE if (0, end) in cells)
    assert [e["place"] for e in edits] == list(range(n))
    assert ("".join(e["edit"] for e in edits), sum(e["cost"] for e in edits)) == (audit, cost)
    kept = [e["role"] for e in edits if e["edit"] != "D"]
    assert kept == ["user", "assistant"] * (len(kept) // 2)


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed(spark, docs, tokenizer, **options):
    return mixture.mix_documents(docs, tokenizer, Scratch(spark, "t"), **options).collect()


def test_mixed_sequences_hold_every_token_once(spark, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    rng = random.Random(6)
    texts = [None, "", " ", "Word.", "ü" * 50] + [" ".join(rng.choice(["alpha", "Beta,", "gamma", "delta."]) for _ in range(rng.choice([5, 60, 900]))) for _ in range(120)]
    rows = [(i, text, None if i % 11 == 5 else f"s{i % 3 and 1}") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"n": F.lit(0), "ids": F.lit(0), "queue": F.lit(0)})
    own, sequences = defaultdict(list), defaultdict(list)
    for r in packed(spark, docs.repartition(3), tokenizer, length=512):
        ids = np.frombuffer(r["ids"], dtype="<u4").tolist()
        assert len(ids) == r["length"] > 0
        own[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        want = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert sum((ids for _, ids, _ in sorted(own[i])), []) == want and own[i][0][2] == len(want)
    lengths = []
    for pieces in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(pieces)))
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]]
        lengths.append(ends[-1])
    short = [n for n in lengths if n != 512]
    assert all(n & (n - 1) == 0 for n in short) and len(short) == len(set(short))


def test_sequences_keep_the_shares_of_their_sources(spark, tokenizer):
    rows = [(i, "alpha beta gamma " * (20 + i % 90), "abbcccc"[i % 7]) for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for shares in (None, {"a": 0.5}):
        found = defaultdict(Counter)
        for r in packed(spark, docs, tokenizer, shares=shares, length=2048):
            found[r["sequence_id"]][r["source"]] += r["length"]
        total = sum(found.values(), Counter())
        want = {s: n / total.total() for s, n in total.items()} if shares is None else {"a": 0.5, "b": 1 / 6, "c": 1 / 3}
        full = [c for s, c in sorted(found.items()) if c.total() == 2048]
        # With a share of its own, a source runs dry before the others do.
        full = full if shares is None else full[: int(total["a"] / 1024) - 1]
        assert full and all(abs(c[s] / 2048 - want[s]) < 0.1 for c in full for s in want)


def test_mixture_of_an_empty_table(spark, tokenizer):
    assert packed(spark, spark.createDataFrame([], "doc_id long, text string, source string"), tokenizer) == []
