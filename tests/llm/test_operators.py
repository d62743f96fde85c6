"""Corpus operators on small made-up rows, odd ones included, against plain Python."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from aqflow.llm import (decontaminate, html_text, jaccard_join, language, line_dedup, mixing, pii,
                        quality, sharding, url_reputation)

SCHEMA = "doc_id bigint, text string, lang string, source string, shard string, size string"
WORDS = [a + b for a in ("ka", "lo", "mi", "su", "te", "ra", "no") for b in (
    "ban", "dor", "fel", "gim", "hus", "pel", "rin", "tas", "vok", "zem")]


def sentence(rng, length):
    return " ".join(rng.choice(WORDS) for _ in range(length))


def rows(texts):
    """Documents with columns whose names clash with the operators' own."""
    return [(at, text, "en" if at % 7 else None, f"s{at % 3}" if at % 5 else None, "x", None)
            for at, text in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    made = [sentence(rng, rng.choice([3, 20, 60, 150])) for _ in range(40)]
    edited = made[5].split()
    made += [made[0], made[1], made[5], None, "", " \n\t", "one", "one two", "one two",
             "Élan " * 70, made[7] * 200, "\n".join([made[8], made[9], made[8]]),
             " ".join(edited[:-1]), " ".join(edited[:-2] + ["new", "end"])]
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows(texts), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_similar_documents_equal_brute_force(spark, docs, texts, empty):
    sets = []
    for text in texts:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in split(text)]
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:  # smallest label over links, until nothing changes
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= 85 * len(one | other):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in jaccard_join.join_documents(docs).collect()}
    assert found == {at: (len(one), root[at]) for at, one in enumerate(sets)}
    assert jaccard_join.join_documents(empty).count() == 0


def test_pivots_give_the_same_groups(spark, monkeypatch):
    """A crowded group of variants, with lists so short that nearly all get a pivot."""
    rng = random.Random(9)
    base = sentence(rng, 120).split()
    made = []
    for _ in range(60):
        words = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 4])):
            words[rng.randrange(len(words))] = rng.choice(WORDS) + "x"
        made.append(" ".join(words))
    docs = spark.createDataFrame(rows(made), SCHEMA)
    expected = sorted(map(tuple, jaccard_join.join_documents(docs).collect()))
    monkeypatch.setattr(jaccard_join, "DIRECT", 2)
    assert sorted(map(tuple, jaccard_join.join_documents(docs).collect())) == expected


def test_only_close_sets_are_made_again(spark, monkeypatch):
    """Made-up texts of which every two share most words; only the last is close to another."""
    rng, tables, made = random.Random(3), {}, []
    for _ in range(15):
        shared = sentence(rng, 75)
        made += [f"{shared} {sentence(rng, 25)}" for _ in range(2)]
    made.append(made[0] + " end")
    written = jaccard_join.written

    def kept(frame, name):
        tables[name] = written(frame, name)
        return tables[name]

    monkeypatch.setattr(jaccard_join, "written", kept)
    found = jaccard_join.join_documents(spark.createDataFrame(rows(made), SCHEMA)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {at: at % 30 for at in range(31)}
    assert tables["candidate-sets"].count() == 2


def test_near_copies_are_not_all_paired(spark, monkeypatch):
    """Sixty made-up variants of one text give a few pairs each, not one for every two."""
    rng, tables = random.Random(6), []
    base, written = sentence(rng, 150).split(), jaccard_join.written
    made = [" ".join(base[:at] + ["edited"] + base[at + 1:]) for at in range(0, 120, 2)]

    def kept(frame, name):
        table = written(frame, name)
        if name == "pairs":
            tables.append(table.count())
        return table

    monkeypatch.setattr(jaccard_join, "written", kept)
    monkeypatch.setattr(jaccard_join, "FEW_PAIRS", 0)
    found = jaccard_join.join_documents(spark.createDataFrame(rows(made), SCHEMA)).collect()
    assert {r["component_id"] for r in found} == {0} and len(found) == 60
    assert sum(tables) <= 6 * 60


def test_texts_with_a_few_common_phrases_are_not_paired(spark, monkeypatch):
    """Made-up texts of which each has five phrases of four words in common with one other."""
    tables, written, made = [], jaccard_join.written, []
    for at in range(40):
        phrases = [f"a{at // 2}x{i} b{at // 2}x{i} c{at // 2}x{i} d{at // 2}x{i}" for i in range(5)]
        made.append(" ".join(f"{phrase} " + " ".join(f"w{at}x{i}x{k}" for k in range(25))
                             for i, phrase in enumerate(phrases)))

    def kept(frame, name):
        table = written(frame, name)
        if name == "pairs":
            tables.append(table.count())
        return table

    monkeypatch.setattr(jaccard_join, "written", kept)
    monkeypatch.setattr(jaccard_join, "sampled_pairs", lambda sets: sets.select(
        F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).limit(0))
    found = jaccard_join.join_documents(spark.createDataFrame(rows(made), SCHEMA)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {at: at for at in range(40)}
    assert sum(tables) == 0


def test_quality_counts_equal_plain_counts(docs, texts, empty):
    for row in quality.rate_quality(docs).collect():
        text, words = texts[row["doc_id"]] or "", split(texts[row["doc_id"]])
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} \
            if len(words) < 1000 else None
        lines = [line for line in text.split("\n") if split(line)]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert repeated is None or row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] or row["n_words"] >= 50
    assert quality.rate_quality(empty).count() == 0


def test_mix_meets_targets(docs, empty):
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == docs.count() and mixing.mix_sources(empty).count() == 0
    assert sorted(mixed) == sorted(mixing.mix_sources(docs.repartition(2)).collect())
    total = sum(row["size"] for row in mixed)
    targets = {(row["source_size"], row["target"]) for row in mixed}
    assert sum(target for _, target in targets) == pytest.approx(1.5 * total)
    assert all(target <= 2 * size + 1e-6 for size, target in targets)
    assert all(row["taken"] <= 2 * row["size"] for row in mixed)


def test_shards_are_minimal_and_gapless(spark, docs, empty):
    sizes = [7, 3, 9, 2, 2, 8, 4, 6, 1, 5]
    frame = spark.createDataFrame(list(enumerate(sizes)), "group bigint, size bigint")
    starts = sharding.shard_starts(frame, 4)
    edges = [0, *starts, len(sizes)]
    largest = max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:]))

    def needed(capacity):
        count, filled = 1, 0
        for size in sizes:
            count, filled = (count + 1, size) if filled + size > capacity else (count, filled + size)
        return count

    assert largest == min(c for c in range(max(sizes), sum(sizes) + 1) if needed(c) <= 4)
    placed = sharding.shard_documents(docs.union(docs), 4).collect()
    for shard in {row["shard"] for row in placed}:
        slots = sorted(row["slot"] for row in placed if row["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len({(row["text"] or "", row["shard"]) for row in placed}) == len(
        {row["text"] or "" for row in placed})
    assert sharding.shard_documents(empty).count() == 0


def test_lines_keep_the_first_of_each_group(docs, texts, empty):
    found = line_dedup.deduplicate_lines(docs).collect()
    assert len(found) == sum((text or "").count("\n") + 1 for text in texts)
    seen = set()
    for row in sorted(found):
        assert row["kept"] == (row["group_id"] is None or row["group_id"] not in seen)
        seen.add(row["group_id"])
    groups = {(row["doc_id"], row["line_no"]): row["group_id"] for row in found}
    assert groups[5, 1] == groups[42, 1] and groups[0, 1] != groups[2, 1]
    assert line_dedup.deduplicate_lines(empty).count() == 0


def test_similar_lines_meet_in_crowded_bands(spark):
    """A template filled in 150 ways, with a near copy of each line."""
    rng = random.Random(8)
    template, made = sentence(rng, 18), []
    for _ in range(150):
        line = f"{template} {sentence(rng, 7)}"
        made += [line, line + "x"]
    sets = [{line[i:i + 10] for i in range(len(line) - 9)} for line in made]
    root = list(range(len(made)))
    pairs = [(a, b) for a in range(len(made)) for b in range(a)
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    while any(root[a] != root[b] for a, b in pairs):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    found = line_dedup.deduplicate_lines(spark.createDataFrame(rows(made), SCHEMA)).collect()
    assert {r["doc_id"] for r in found if r["kept"]} == set(root)


def test_leaks_are_found_reworded(spark, texts, empty):
    rng = random.Random(2)
    items = [(at, sentence(rng, 25) + f" rare{at} answer{at}.") for at in range(12)] + [(90, None)]
    moved = items[3][1].split()
    moved[4:6] = ["other", "words"]
    made = [f"{texts[5]} {items[1][1]} {texts[6]}", " ".join(moved), texts[5], None, ""]
    docs = spark.createDataFrame(rows(made + [sentence(rng, 80) for _ in range(60)]), SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, benchmark).collect()} \
        == {(0, 1), (1, 3)}
    assert decontaminate.find_leaks(empty, benchmark).count() == 0
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_word_for_word_copies_of_many_items_are_found(spark):
    """Short items, which fill less than a quarter of a passage."""
    rng = random.Random(12)
    known = [a + b for a in WORDS for b in WORDS[:40]]
    items = [(at, " ".join(rng.choices(known, k=15))) for at in range(2000)]
    made = [" ".join([*rng.choices(known, k=50), items[at][1], *rng.choices(known, k=50)])
            for at in range(0, 2000, 10)]
    found = decontaminate.find_leaks(
        spark.createDataFrame(rows(made), SCHEMA),
        spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(at, 10 * at) for at in range(200)}


def test_leaks_copied_all_over_the_corpus_are_found(spark):
    rng = random.Random(6)
    items = [(at, sentence(rng, 20) + f" rare{at}.") for at in range(9)] + [(9, "only here")]
    made = [f"{sentence(rng, 90)} {items[4][1] if at % 2 else ''}" for at in range(40)]
    found = decontaminate.find_leaks(
        spark.createDataFrame(rows(made), SCHEMA),
        spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(at, 4) for at in range(1, 40, 2)}


def test_languages_held_out(spark, empty):
    rng = random.Random(3)
    kinds = {"aa": "abel nado rumi tako".split(), "bb": "strch zwolf grumpf krantz".split()}
    made = [(at, " ".join(rng.choices(kinds[kind], k=30)), kind if at % 4 else None, "s", None, None)
            for at in range(80) for kind in [("aa", "bb")[at % 2]]]
    made += [(100, None, "aa", "s", None, None), (101, "", None, None, None, None)]
    found = {r["doc_id"]: (r["language"], r["kept"]) for r in language.identify_languages(
        spark.createDataFrame(made, SCHEMA), declared=F.col("lang"), host=F.col("source")).collect()}
    assert all(found[at] == (("aa", "bb")[at % 2], True) for at in range(80))
    assert found[100] == found[101] == ("und", False)
    assert language.identify_languages(empty, declared=F.col("lang")).count() == 0


def test_rare_languages_are_known(spark, monkeypatch):
    """Two texts of one language among 600 of another, and a sample of 30."""
    monkeypatch.setattr(language, "TRAINING_TEXTS", 30)
    made = [(at, "abel nado rumi tako " * 6, "aa", "s", None, None) for at in range(600)]
    made += [(at, "strch zwolf grumpf krantz " * 6, "bb", "s", None, None) for at in (700, 701)]
    found = {r["doc_id"]: r["language"] for r in language.identify_languages(
        spark.createDataFrame(made, SCHEMA), declared=F.col("lang")).collect()}
    assert (found[0], found[700], found[701]) == ("aa", "bb", "bb")


PAGE = """<html><head><title>No</title><style>p{}</style></head><body><nav><a href=x>Menu</a></nav>
<div class="cookie-notice">Accept</div><div id=side class=sidebar><p>Side</div>
<div class="story7"><h1>The &amp; title</h1><p>First&nbsp; <b>part
two<p>Second<br>line<script>var a = "</p>";</script></div>
<section class="comments"><p>A reader says</section><form>Send<input></form><footer>End</footer>"""


def test_page_text(spark):
    pages = [(1, "http://a.org/x", PAGE), (2, "http://a.org/y", None), (3, None, ""),
             (4, "http://a.org/z", "<article><p>Own &lt;text&gt;</p><p cl"), (5, "b", "plain < text")]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(
        spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert found == {1: "The & title\nFirst part two\nSecond line", 2: "", 3: "",
                     4: "Own <text>", 5: "plain < text"}


def test_url_verdicts(spark):
    urls = ["http://WWW.Example.org/es/1", "http://example.org/en/12?x", "https://example.org/en/2",
            "http://a.com/de/", "http://a.net/de/", "http://b.org", "no scheme", None]
    found = url_reputation.judge_urls(spark.createDataFrame(
        list(enumerate(urls)), "page_id bigint, url string")).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in found] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"),
        ("com/de/", "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert (found[0]["host"], found[1]["path"], found[7]["host"]) == ("www.example.org", "/en/12", "")


def test_personal_data_equals_patterns():
    """Random strings of the characters that matter, not real data."""
    rng = random.Random(1)
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    good = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
            "card": lambda m: 13 <= len(d := re.sub("[ -]", "", m)) <= 19 and pii.passes_luhn(d),
            "phone": lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15}
    for _ in range(4000):
        text = "".join(rng.choices("0123456789.@+- (a", k=rng.randrange(60)))
        spans = pii.find_spans(text)
        for kind, pattern in kinds.items():
            assert spans[kind] == [m.span() for m in re.finditer(pattern, text) if good[kind](m[0])]
