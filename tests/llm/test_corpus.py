"""Corpus operators against brute-force versions on small made-up documents.

The texts mix nulls, blanks, repeats, ties, one very long document and an extra
column whose name an operator uses itself.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationrain.llm import (fixity, hamming, host_rules, katz, language, line_runs, mixing,
                             near_duplicates, packing, sharding)
from stationrain.llm.words import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, row int"


def _words(rng: random.Random, n: int) -> str:
    return " ".join("w%x" % int(rng.paretovariate(0.6)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    passage = _words(rng, 60)
    out = [None, "", " \n\t ", "One", "one", _words(rng, 30_000)]
    for _ in range(40):
        text = "\n".join(_words(rng, rng.randint(1, 70)) for _ in range(rng.randint(1, 5)))
        out.append(text)
        if rng.random() < 0.4:
            out.append(text.replace(" w1 ", " W1  ", 3))
        if rng.random() < 0.4:
            out.append(text + " changed")
        if rng.random() < 0.3:
            out.append(f"{_words(rng, 9)}\n{passage}\n\n{_words(rng, 9)}")
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en", None if k % 7 == 0 else f"host{k % 3}", 0) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _split(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_words_are_named_alike_only_if_equal():
    column = pa.array([b"a B\x0bb", None, b"", "é x Ab ab".encode()], pa.binary())
    hashes, start = word_hashes(column)
    assert start.tolist() == [0, 3, 3, 3, 6]
    assert hashes[1] == hashes[2] and hashes[4] == hashes[5] and len(set(hashes.tolist())) == 4


def test_pair_model_scores_every_text(docs, empty, texts, monkeypatch):
    monkeypatch.setattr(katz, "BUCKET_TOKENS", 5_000)
    held = F.col("doc_id") % 5 == 0
    rows = {r["doc_id"]: r for r in katz.score_texts(docs.withColumn("held_out", held)).collect()}
    words, pairs = Counter(), Counter()
    for k, text in enumerate(texts):
        if k % 5:
            tokens = [*_split(text), None]
            words.update(tokens)
            pairs.update(zip([None, *tokens], tokens))
    total, times = sum(words.values()), Counter(pairs.values())
    worth = katz.discounted([times[r] for r in range(1, 7)])
    star = lambda r: worth[r - 1] if r <= 5 else r - 0.1
    unknown = min(0.5, max(1, sum(n == 1 for n in words.values())) / (total + 1))
    alone = lambda w: (1 - unknown) * words[w] / total if words[w] else unknown
    after = defaultdict(list)
    for (v, w), r in pairs.items():
        after[v].append((w, r))
    weight = {v: (1 - sum(star(r) for _, r in seen) / words[v]) / (1 - sum(alone(w) for w, _ in seen))
              for v, seen in after.items()}
    for v in list(weight)[:20]:  # each context's chances add up to 1
        known = sum(star(r) / words[v] for _, r in after[v])
        rest = 1 - sum(alone(w) for w, _ in after[v])
        assert known + weight[v] * rest == pytest.approx(1)
    for k, text in enumerate(texts):
        tokens = [*_split(text), None]
        score = sum(math.log10(star(pairs[p]) / words[p[0]] if pairs[p] else weight.get(p[0], 1) * alone(p[1]))
                    for p in zip([None, *tokens], tokens))
        base = sum(math.log10((words[w] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in tokens)
        assert (rows[k]["score"], rows[k]["base_score"]) == (pytest.approx(score), pytest.approx(base))
        assert (rows[k]["n_tokens"], rows[k]["train_tokens"]) == (len(tokens), total)
    assert katz.score_texts(empty.withColumn("held_out", held)).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(docs, empty, texts):
    placed = sharding.shard_documents(docs.where("doc_id != 5"), 3).collect()
    assert len(placed) == len(texts) - 1
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for row in placed:
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
        homes[texts[row["doc_id"]] or ""].add(row["shard"])
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert sharding.shard_documents(empty, 3).count() == 0


def test_packing_round_trip(docs, empty, texts):
    folder = os.environ["TOKENIZER_DIR"]
    odd = docs.union(docs.sparkSession.createDataFrame(
        [(1000, "A made-up <|endoftext|> inside", "en", None, 0), (None, "no id", None, None, None)], SCHEMA))
    rows = packing.pack_documents(odd, folder, length=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, packing.VOCABULARY))
    ids, used = defaultdict(list), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r["doc_id"] or 0, r["piece"])):
        if row["doc_id"] is not None:
            assert row["start"] == len(ids[row["doc_id"]])
            ids[row["doc_id"]] += row["ids"]
        used[row["sequence_id"]].append((row["offset"], row["length"]))
    for k, text in [*enumerate(texts), (1000, "A made-up <|endoftext|> inside")]:
        assert ids[k] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    total = 0
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
        total += at
    assert len(used) <= math.ceil(total / 256) + 3
    assert packing.pack_documents(empty, folder).count() == 0


def test_full_pieces_are_packed_by_many_tasks(spark, monkeypatch):
    """Most pieces are of full length; with their ids they are too much for one task."""
    monkeypatch.setattr(packing, "PART_TOKENS", 80, raising=False)
    # Made-up text.
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("one two three four five six seven " * 5).alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        packed = packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], length=8).withColumn("task", F.spark_partition_id())
        rows = packed.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    full = Counter(r["task"] for r in rows if r["length"] == 8)
    assert max(full.values()) < sum(full.values()) / 2
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)



@pytest.mark.parametrize("blanks", [" ", "\n", "\t\u00a0"])
def test_long_runs_of_blanks_are_tokenised(blanks):
    files = []
    for name in (packing.VOCABULARY, packing.RANKS):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    text = "before" + blanks * 1_500_000 + "after"
    want = Tokenizer.from_buffer(files[0]).encode(text, add_special_tokens=False).ids
    assert packing.token_ids(text, *files).tolist() == want


def test_near_duplicates_equal_brute_force(docs, empty, texts):
    rows = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, 4, 80).collect()}
    sets = []
    for text in texts:
        words = _split(text)
        n = min(4, len(words))
        sets.append({tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set())
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and sets[b] and 100 * len(one & sets[b]) >= 80 * len(one | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [rows[k]["component_id"] for k in range(len(texts))] == group
    assert [rows[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.near_duplicates(empty).count() == 0
    twice = docs.union(docs)
    kept = near_duplicates.distinct_documents(twice, 4, 80)
    blank = sum(not s for s in sets)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + 2 * blank


def test_near_duplicates_in_a_crowd_are_found(spark, monkeypatch):
    """Pages of one template, made up: 300 of each one's 338 shingles are the
    template's (similarity 0.798), and some share one more with the page 500 on."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 300)
    template = " ".join(f"t{k}" for k in range(303))
    pages, group = [], []
    for k in range(1000):
        pair = k - 500 if k >= 500 and k % 10 == 0 else k
        own = [f"p{pair}"] + [f"d{k}x{i}" for i in range(37)]
        pages.append((k, f"{template} {' '.join(own)}"))
        group.append(pair)
    frame = spark.createDataFrame(pages, "doc_id long, text string")
    rows = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(frame, 4, 80).collect()}
    assert [rows[k] for k in range(1000)] == group


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 40))
    vectors[50:90] = vectors[7]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000, None)]
    codes = hamming.sign_codes(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    found = defaultdict(list)
    for row in hamming.nearest(codes, codes.where("id % 100 = 7"), 5).orderBy("query_id", "rank").collect():
        found[row["query_id"]].append((row["distance"], row["id"]))
    bits = vectors > 0
    for query in (7, 107, 207):
        distance = (bits != bits[query]).sum(axis=1).tolist()
        assert found[query] == sorted(zip(distance, range(300)))[:5]
    assert hamming.nearest(codes.limit(0), codes.limit(0), 5).count() == 0


def test_audit_finds_each_damaged_record(spark):
    pages = spark.createDataFrame([(k, f"http://h/{k}", "x" * (k % 50) * 100) for k in range(400)]
                                  + [(None, None, None)], "page_id long, url string, html string")
    records = fixity.warc_records(pages, pages_per_file=150)
    assert fixity.audit(records, records).count() == 0
    # Damage made up for the test.
    replica = records.where("record_id IS NULL OR record_id != 17").withColumn(
        "record", F.when(F.col("record_id") == 200, F.lit(b"spoilt")).otherwise(F.col("record")))
    found = {(r["record_id"], r["status"]) for r in fixity.audit(records, replica).collect()}
    assert found == {(17, "missing"), (200, "changed")}
    assert {r["status"] for r in fixity.audit(replica, records).collect()} == {"extra", "changed"}


def test_repeated_line_runs_equal_brute_force(docs, empty, texts):
    rows = {r["document"]["doc_id"]: r for r in line_runs.without_repeated_lines(docs, 20).collect()}
    first, runs = {}, []
    for doc, text in enumerate(texts):
        lines = [(k, line) for k, line in enumerate((text or "").split("\n")) if line.encode().split()]
        for a in range(len(lines)):
            for b in range(a + 1, min(len(lines), a + 21) + 1):
                run = tuple(line for _, line in lines[a:b])
                if sum(len(line.encode().split()) for line in run) >= 20:
                    at = first.setdefault(run, (doc, a))
                    if at != (doc, a) and (at[0] != doc or at[1] + b - a <= a):
                        runs.append((doc, {k for k, _ in lines[a:b]}))
    gone = defaultdict(set)
    for doc, lines in runs:
        gone[doc] |= lines
    assert any(gone.values())
    for doc, text in enumerate(texts):
        assert set(rows[doc]["removed_lines"]) == gone[doc]
        kept = text and "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone[doc])
        assert rows[doc]["text"] == kept
    assert line_runs.without_repeated_lines(empty).count() == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    parts = {"aa": ["the", "ing", "and", "er"], "bb": ["schen", "und", "ü", "keit"]}
    make = lambda lang: " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(40))
    known = spark.createDataFrame([(lang, make(lang)) for lang in parts for _ in range(20)] + [("aa", None)],
                                  "lang string, text string")
    profiles = language.learn_profiles(known)
    new = [(0, make("aa")), (1, make("bb")), (2, None), (3, "12 !?"), (4, make("bb") * 20)]
    frame = spark.createDataFrame(new, "doc_id long, text string")
    found = {r["doc_id"]: r for r in language.identified(frame, profiles).collect()}
    assert [found[k]["lang_pred"] for k in range(5)] == ["aa", "bb", "und", "und", "bb"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = language.learn_profiles(known.limit(0))
    assert {r["lang_pred"] for r in language.identified(frame, nothing).collect()} == {"und"}


def test_language_counts_do_not_depend_on_pieces(monkeypatch):
    rng = random.Random(4)
    for text in ["", "a", "--", "ab", *("".join(rng.choices("abÜΣ -1中", k=n)) for n in (7, 64, 65, 500))]:
        letters = re.sub(r"[^\w]+|[\d_]+", " ", text.lower())
        letters = re.sub(" +", " ", f" {letters} ")
        expected = Counter(letters.replace(" ", ""))
        expected.update(letters[k:k + 2] for k in range(len(letters) - 1))
        expected.update(t for k in range(len(letters) - 2) if (t := letters[k:k + 3])[1] != " ")
        whole = language.counted(text)
        assert sorted(whole[1]) == sorted(expected.values())
        for size in (1, 2, 3, 64):
            monkeypatch.setattr(language, "_PIECE", size)
            grams, counts = language.counted(text)
            assert grams.tolist() == whole[0].tolist() and counts.tolist() == whole[1].tolist()
        monkeypatch.undo()


def test_quality_counts_and_host_verdicts(docs, empty, texts):
    rows = {r["document"]["doc_id"]: r for r in host_rules.judge(docs).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            if often[window] > 1:
                covered |= {i, i + 1, i + 2}
        assert (rows[k]["n_words"], rows[k]["n_repeat_words"]) == (len(words), len(covered))
        assert rows[k]["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert host_rules.judge(empty).count() == 0
    # One host of failing pages takes its only good page with it.
    good = " ".join(f"word{k}" for k in range(80))
    pages = [(k, "short", "en", "bad", 0) for k in range(60)] + [(99, good, "en", "bad", 0)]
    pages += [(100 + k, f"{good} {k}", "en", "fine", 0) for k in range(60)]
    frame = docs.sparkSession.createDataFrame(pages, SCHEMA)
    assert {r["doc_id"] for r in host_rules.passing_documents(frame).collect()} == set(range(100, 160))


def test_mixing_reaches_its_targets(spark, empty):
    rng = random.Random(2)
    rows = []
    for k in range(300):
        bad = k % 3 == 0  # "meanword" stands for an insult
        rows.append((k, _words(rng, 50) + " meanword" * bad, "en", None, 0))
    frame = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(k, "bad" if k % 3 == 0 else "good") for k in range(0, 300, 2)],
                                   "doc_id long, domain string")
    mixed = mixing.mix_documents(frame, labels, {"good": 0.9, "bad": 0.1}).collect()
    total = sum(r["tokens"] for r in mixed)
    for domain, share in (("good", 0.9), ("bad", 0.1)):
        used = sum(r["tokens"] * r["rate"] * r["membership"][domain] for r in mixed)
        assert used / total == pytest.approx(share, abs=0.01)
    right = sum((r["membership"]["bad"] > 0.5) == (r["document"]["doc_id"] % 3 == 0) for r in mixed)
    assert right > 290
    assert mixing.mix_documents(empty, labels, {"good": 1.0}).count() == 0


def test_copies_of_a_labelled_text_leave_other_domains_their_words(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for k in range(300):
        domain = ("good", "low", "toxic")[k % 3]
        rows.append((k, _words(rng, 40) + {"good": "", "low": " cheapword", "toxic": " meanword"}[domain], "en", None, 0))
        labels.append((k, domain))
    copied = " ".join(f"copied{k}" for k in range(400))
    for k in range(300, 900):
        rows.append((k, copied, "en", None, 0))
        labels.append((k, "low"))
    rows += [(900, None, "en", None, 0), (901, "", "en", None, 0), (902, "word " * 300_000, "en", None, 0)]
    marks = spark.createDataFrame(labels, "doc_id long, domain string")
    targets = {"good": 0.5, "low": 0.2, "toxic": 0.1, "unseen": 0.2}
    mixed = mixing.mix_documents(spark.createDataFrame(rows, SCHEMA), marks, targets).collect()
    assert len(mixed) == len(rows)
    likeliest = {r["document"]["doc_id"]: max(r["membership"], key=r["membership"].get) for r in mixed}
    assert sum(likeliest[k] == "toxic" for k in range(2, 300, 3)) >= 97
    assert {r["tokens"] for r in mixed if r["document"]["doc_id"] in (900, 901)} == {0}
    # The share of a domain without labelled documents goes to the others.
    total = sum(r["tokens"] for r in mixed)
    used = sum(r["tokens"] * r["rate"] for r in mixed)
    assert used / total == pytest.approx(1, abs=0.01)
    with pytest.raises(ValueError):
        mixing.mix_documents(spark.createDataFrame(rows, SCHEMA), marks, {"unseen": 1.0})
