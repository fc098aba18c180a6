"""Operators on small tables built here, against brute-force versions; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import shutil
import subprocess
import sys
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from jobfeed.llm import blocks, fertility, language, licence_lookup, queries
from jobfeed.llm.bpe import WordBpe, encode_documents
from jobfeed.llm.fixity import archive_index, audit
from jobfeed.llm.interpolation import score_texts
from jobfeed.llm.language import identify
from jobfeed.llm.licence_lookup import find_licences, known_licences
from jobfeed.llm.line_dedup import drop_repeated_lines, filter_sizes, holds, line_codes, positions, repeat_filter
from jobfeed.llm.passages import drop_repeated_passages, sorted_suffixes
from jobfeed.llm.simhash import fingerprints, near_duplicates, near_links
from jobfeed.llm.winnowing import mark_contamination

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, simhash string, n_words string"
WORDS = [a + b for a in "ba ce di fo gu ha".split() for b in "n r s t l m".split()]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(4)
    shared, passage = "Read More  ", sentence(rng, 30)
    rows = [(i, "\n".join([sentence(rng, rng.randint(1, 60)), shared.upper() if i % 2 else shared, sentence(rng, 20)]))
            for i in range(60)]
    rows += [(100 + i, sentence(rng, 9) + " " + passage + " " + sentence(rng, 7)) for i in range(12)]
    rows += [(200 + i, rows[3][1]) for i in range(15)] + [(7, rows[7][1]), (7, rows[7][1])]
    odd = [None, "", " \t\n\n", "word", "\x00 \x1c", "ÀÉ é ſ İ", "123 456", "x" * 30_000, " ".join(["la"] * 20_000)]
    return rows + [(300 + i, t) for i, t in enumerate(odd)] + [(None, rows[5][1]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with repeated rows, null ids, and columns named like results."""
    rows = [(i, t, "xx" if n % 5 else None, None, 1, "old", "old") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(rows) -> dict:
    out: dict = {}
    for r in rows:
        out.setdefault(r[0], []).append(tuple(r[1:]))
    return {k: sorted(v, key=repr) for k, v in out.items()}


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_repeated_lines_go_whichever_way_they_are_sent(spark, docs, texts, limit):
    keys = [{k for line in (t or "").split("\n") if (k := line.strip(" \t\n\x0b\f\r").encode().lower())} for _, t in texts]
    count = Counter(k for own in keys for k in own)
    expected = []
    for i, t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if count[x.strip(" \t\n\x0b\f\r").encode().lower()] < 10]
        expected.append((i, t if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = drop_repeated_lines(spark, docs, 10, broadcast_bytes=limit).select("doc_id", "text", "n_lines", "n_dropped")
    assert by_id(got.collect()) == by_id(expected)


def test_first_copy_of_a_repeated_line_can_stay(spark):
    docs = spark.createDataFrame([(2, "a\nb\na"), (1, "A \nc\na"), (3, "a")], "doc_id long, text string")
    got = drop_repeated_lines(spark, docs, 2, keep_first=True)
    assert {r.doc_id: r.text for r in got.collect()} == {1: "A \nc", 2: "b", 3: ""}


def test_few_single_lines_are_suspects_however_small_the_shared_filter(spark):
    first, second = filter_sizes(64 << 20, filter_bytes=1 << 16)
    assert first == 64 * second == 1 << 25
    texts = ["\n".join([*(f"only {doc} {i}" for i in range(200)), *(f"twice {doc // 2} {i}" for i in range(4))]) for doc in range(500)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(7)
    known = repeat_filter(docs, "text", first, second)
    lines = {line.encode() for t in texts for line in t.split("\n")}
    once, twice = ([x for x in lines if x.startswith(start)] for start in (b"only", b"twice"))
    suspected = lambda keys: holds(known, positions(line_codes(keys), second)).mean()
    assert suspected(twice) == 1 and suspected(once) < 0.05


def test_documents_with_text_ids_lose_repeated_lines(spark):
    docs = spark.createDataFrame([("a", "x\ny"), ("b", "x"), ("c", "z")], "doc_id string, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(spark, docs, 2).collect()} == {"a": "y", "b": "", "c": "z"}


def test_near_duplicates_match_all_pairs(spark, docs):
    rows = near_duplicates(docs, 3, 2).collect()
    prints = {r.simhash for r in rows}
    root = {p: p for p in prints}
    for _ in prints:
        root = {p: min(root[q] for q in prints if ((p ^ q) & (2**64 - 1)).bit_count() <= 2) for p in prints}
    smallest = {r: min((x.doc_id for x in rows if root[x.simhash] == r and x.doc_id is not None), default=None)
                for r in set(root.values())}
    assert all(r.component_id == smallest[root[r.simhash]] for r in rows)
    assert len(rows) == docs.count()


def test_fingerprints_match_a_plain_count_of_bits(spark, docs, texts):
    expected = []
    for i, t in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())
        shingles = [b" ".join(words[a:a + 3]) for a in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(x, seed=42).intdigest() for x in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        expected.append((i, bits - (bits >> 63 << 64)))
    assert by_id(fingerprints(docs).select("doc_id", "simhash").collect()) == by_id(expected)


@pytest.mark.parametrize("bits, linked", [((63, 5), True), ((63, 0), True), ((63, 62), True), ((63, 62, 61), False)])
def test_the_top_bit_of_a_fingerprint_counts_like_any_other(spark, bits, linked):
    base = 0x0123_4567_89AB_CDEF
    other = base ^ sum(1 << b for b in bits)
    prints = spark.createDataFrame([(base,), (other - 2**64,)], "simhash long")
    assert near_links(prints, 2).count() == linked


def test_contamination_matches_search_in_parts(spark, docs, texts):
    rng = random.Random(9)
    items = [(1, texts[62][1]), (2, texts[8][1][:90].upper()), (3, "word"), (4, None), (5, "  "), (None, sentence(rng, 15)), (1, "123, 456")]
    table = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c if c > "\x7f" or c.isalnum() else " " for c in t or "").split(" ")
    words = lambda t: [w for w in split(t) if w]
    expected = []
    for i, t in texts:
        own, hit, found = words(t), set(), set()
        for item, text in items:
            w = words(text)
            n = min(10, len(w))
            windows = {tuple(w[a:a + n]) for a in range(len(w) - n + 1)} if n else set()
            for a in range(len(own) - n + 1 if n else 0):
                if tuple(own[a:a + n]) in windows:
                    hit |= set(range(a, a + n))
                    found.add("" if item is None else str(item))
        expected.append((i, len(own), sorted(hit), sorted(found)))
    for size in (1 << 20, 300):
        got = mark_contamination(spark, docs, table, 10, part_bytes=size).select("doc_id", "n_words", "hit_words", "items")
        assert by_id(got.collect()) == by_id(expected)


def test_repeated_passages_match_search(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(blocks, "BIN_BYTES", 3_000)
    last = 1 << 62
    first: dict = {}
    split = [(last if i is None else i, (t or "").encode().split()) for i, t in texts]
    for i, w in split:
        for a in range(len(w) - 12):
            first[tuple(w[a:a + 13])] = min(i, first.get(tuple(w[a:a + 13]), i))
    expected = []
    for (i, _), (rank, w) in zip(texts, split):
        gone = {a + k for a in range(len(w) - 12) if first[tuple(w[a:a + 13])] < rank for k in range(13)}
        expected.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    got = drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "text")
    assert by_id(got.collect()) == by_id(expected)


@pytest.mark.parametrize("codes", ["equal", "clashing"])
def test_repeats_are_told_by_words_not_by_codes(codes):
    rng = np.random.default_rng(3)
    for top in (2, 3, 70_000):
        words = rng.integers(0, top, 3_000)
        words[2_000:2_200] = words[100:300]
        at = np.arange(len(words) - 4)
        runs = [tuple(words[a:a + 5]) for a in at]
        given = np.zeros(len(at), np.uint64) if codes == "clashing" else np.array([hash(r) & 0xFFFFFFFF for r in runs], np.uint64)
        order, shared = sorted_suffixes(words, at, 5, given)
        seen: set = set()
        repeats = [a for a, run in enumerate(runs) if run in seen or seen.add(run)]
        assert np.sort(order[shared]).tolist() == repeats


def test_text_scores_are_probabilities(spark, texts, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(blocks, "BIN_BYTES", 3_000)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = score_texts(spark, docs, F.col("doc_id") % 4 != 0).collect()
    tokens = [((t or "").encode().lower().split() + [0], i) for i, t in texts]
    count = Counter(w for own, i in tokens if i is not None and i % 4 for w in own)
    total, size = sum(count.values()), len(count)
    expected = [(i, len(w), sum(count[x] > 0 for x in w), total,
                 round(sum(math.log10((count[x] + .1) / (total + .1 * (size + 1))) for x in w), 4)) for w, i in tokens]
    assert by_id((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == by_id(expected)
    assert all(r.score < 0 for r in rows)
    # All one-word continuations of one context must share a probability of at most 1.
    probes = spark.createDataFrame([(4 * i, w.decode() if w else "") for i, w in enumerate(count)], "doc_id long, text string")
    scored = score_texts(spark, docs.where("doc_id % 4 != 0").unionByName(probes), F.col("doc_id") % 4 != 0)
    end = {r.doc_id: 10 ** r.score for r in scored.where("doc_id % 4 = 0 AND n_tokens <= 2").collect()}
    assert 0 < sum(end.values()) <= 1 + 1e-9


def test_word_pairs_score_held_out_texts_better_than_single_words(spark):
    rng = random.Random(8)
    follow = {w: rng.sample(WORDS, 2) for w in WORDS}

    def chain(n: int) -> str:
        words = [rng.choice(WORDS)]
        while len(words) < n:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words)

    docs = spark.createDataFrame([(i, chain(40)) for i in range(80)], "doc_id long, text string")
    held_out = score_texts(spark, docs, F.col("doc_id") % 4 != 0).where("NOT training").collect()
    assert len(held_out) == 20 and all(r.base_score < r.score < 0 for r in held_out)


def test_bpe_matches_the_tokenizers_library(spark, docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(file), WordBpe(open(file, encoding="utf-8").read())
    rng = random.Random(1)
    letters = "abc ABC 's 'LL Σς İß \x1c\x1f\x85\xa0　 ①½३ é 中文 한글 🎉 \t\r\n <|endoftext|> _-%"
    made = ["".join(rng.choice([*letters, "<|endoftext|>"]) for _ in range(rng.randint(0, 40))) for _ in range(2_000)]
    for text in [*made, "ab" * 3_000, "a" * 500]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)
    for row in encode_documents(spark, docs, file).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(row.text or "", add_special_tokens=False).ids


def test_languages_are_told_on_held_out_documents(spark, data_root, docs):
    got = queries.predicted_languages(spark, os.path.join(data_root, "sf0.01"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    right = got.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    odd = {r.text: (r.lang_pred, r.score) for r in identify(spark, docs, F.lit(True)).collect()}
    assert all(odd[t] == ("und", 0.0) for t in (None, "", "123 456", "\x00 \x1c"))
    assert odd["word"][0] == "xx" and 0 <= odd["word"][1] <= 1
    assert {r.lang_pred for r in identify(spark, docs, F.lit(False)).collect()} == {"und"}


def test_copies_of_a_text_enter_the_language_sample_once(spark, monkeypatch):
    rng, sizes = random.Random(3), []
    learn = language.follow_the_leader
    monkeypatch.setattr(language, "follow_the_leader", lambda rows, *rest: sizes.append(len(rows)) or learn(rows, *rest))
    rows = [("xx", "one text in many copies")] * 300 + [(name, sentence(rng, 20)) for name in ("xx", "yy") for _ in range(10)]
    language.fit(spark.createDataFrame(rows, "lang string, text string").repartition(3))
    assert sizes == [21 - 21 // 5]


def test_quality_counts_and_bands(spark, data_root, docs):
    words = b"a b c a b c d".split()
    assert fertility.repeated_words(words) == 6 and fertility.repeated_words([b"a"] * 4) == 4
    assert fertility.repeated_words([]) == 0 and fertility.repeated_line_count(b"x\n\nx\n \n y\nx") == 2
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        vocabulary = f.read()
    odd = fertility.judge(spark, docs, vocabulary).collect()
    assert len(odd) == docs.count() and not any(r.kept and r.base_failed for r in odd)
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    judged = queries.vocabulary_fit(spark, os.path.join(data_root, "sf0.1")).where("NOT base_failed").join(labels, "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.6


def test_clean_texts_are_kept_beside_many_copies_and_with_a_rare_character(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, rng.randint(130, 250)), "xx") for i in range(120)]
    rows += [(1000 + i, rows[0][1], "xx") for i in range(600)] + [(500, rows[1][1] + " \u2615", "xx")]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        judged = fertility.judge(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), f.read()).collect()
    assert [r.doc_id for r in judged if not r.kept] == []
    assert [r.doc_id for r in judged if r.byte_share > 0] == [500]


def test_verdicts_do_not_flip_when_a_length_gains_a_document(spark):
    # Texts of 16 to 31 words are of another kind than the longer ones.
    rng = random.Random(5)
    short = [" ".join(rng.choice(["zq", "xj", "kv"]) + str(rng.randint(0, 9)) for _ in range(rng.randint(18, 30))) for _ in range(101)]
    rows = [(i, t, "xx") for i, t in enumerate(short)] + [(1000 + i, sentence(rng, rng.randint(33, 60)), "xx") for i in range(300)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        vocabulary = f.read()
    verdicts = []
    for n in (99, 100, 101):
        docs = spark.createDataFrame([r for r in rows if not n <= r[0] < 1000], "doc_id long, text string, lang string")
        verdicts.append({r.doc_id: r.kept for r in fertility.judge(spark, docs, vocabulary, min_words=10).collect()})
    assert all(verdicts[0][i] == later[i] for later in verdicts[1:] for i in verdicts[0])


def test_quality_counts_match_a_plain_count(spark, docs, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        judged = fertility.judge(spark, docs, f.read())
    expected = []
    for i, t in texts:
        words = re.findall("[^\x20\x09-\x0D]+", t or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {a + k for a, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in (t or "").split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)),
                         len(repeated), failed))
    got = judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert by_id(got.collect()) == by_id(expected)


def test_licences_are_found_whatever_their_layout(spark):
    known = known_licences(spark)
    text = {r.licence: r.text for r in known.collect()}
    rows = [(1, "Copyright (c) 1999 Some One\nAll rights reserved.\n\n" + text["MIT"].upper().replace("LICENSE", "LICENCE")),
            (2, text["ISC"].replace(" ", "\n * ")), (3, text["MIT"] + " Extra."), (4, None), (5, " . "), (6, "© 2001 X")]
    got = find_licences(spark.createDataFrame(rows, "doc_id long, text string"), known)
    assert {r.doc_id: r.licence for r in got.collect()} == {1: "MIT", 2: "ISC", 3: None, 4: None, 5: None, 6: None}


def test_licences_are_known_with_holders_titles_and_appendices_filled_in(spark):
    known = known_licences(spark)
    text = {r.licence: r.text for r in known.collect()}
    apache, bsd, mit = text["Apache-2.0"], text["BSD-3-Clause"], text["MIT"]
    terms = apache[:apache.index("END OF TERMS AND CONDITIONS") + 27]
    named = (bsd.replace("the University nor", "Some Firm, Inc. nor").replace("THE REGENTS AND", "THE COPYRIGHT HOLDERS AND")
             .replace("THE REGENTS OR", "THE COPYRIGHT HOLDER OR").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* "))
    rows = {"filled in": (apache.replace("[yyyy] [name of copyright owner]", "2020 Some Owner"), "Apache-2.0"),
            "terms alone": (terms, "Apache-2.0"), "more than the terms": (terms + "\nAnd more.", None),
            "authors": ("Copyright The Foo Authors\n\n" + mit, "MIT"), "title": ("The MIT License (MIT)\n\nCopyright 2001, X\n" + mit, "MIT"),
            "holder": ("BSD 3-Clause License\n\nCopyright (c) 2011, Some Firm\nAll rights reserved.\n\n" + named, "BSD-3-Clause"),
            "one line": (" ".join(named.split()), "BSD-3-Clause"), "long": (mit * 3_000, None), "two": (mit + apache, None)}
    docs = spark.createDataFrame([(name, t, "old", "old") for name, (t, _) in rows.items()] * 2,
                                 "name string, text string, canonical_sha256 string, Licence string")
    got = find_licences(docs, known).collect()
    assert len(got) == 2 * len(rows) and {r.name: r.licence for r in got} == {name: licence for name, (_, licence) in rows.items()}
    assert find_licences(known.withColumnRenamed("licence", "name"), known).where("name <> licence").count() == 0


def test_licence_texts_are_read_from_a_zip_too(tmp_path):
    package = os.path.dirname(os.path.dirname(licence_lookup.__file__))
    archive = shutil.make_archive(str(tmp_path / "library"), "zip", os.path.dirname(package), os.path.basename(package))
    code = ("from jobfeed.llm import licence_lookup as l; assert '.zip' in l.__file__; "
            "print(len(list((l.files(l.__package__) / 'licences').iterdir())))")
    found = subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYTHONPATH": archive}, cwd=tmp_path, capture_output=True, text=True)
    assert found.stdout.strip() == str(len(os.listdir(os.path.join(package, "llm", "licences")))), found.stderr


def test_whole_texts_of_common_licences_are_known(spark):
    known = known_licences(spark)
    names = {"Apache-2.0", "Artistic-1.0-Perl", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"}
    assert names <= {r.licence for r in known.collect()}
    for body in (F.upper("text"), F.regexp_replace("text", " (the|and) ", "\n  $1 ")):
        docs = known.select(F.col("licence").alias("name"), body.alias("text"))
        assert [r.name for r in find_licences(docs, known).collect() if r.licence != r.name] == []


def test_audit_finds_exactly_the_damaged_records(spark):
    rows = [(i, f"http://example.org/{i}", "x" * (i % 7 * 90_000)) for i in range(200)] + [(None, None, None), (3, None, "y")]
    index = archive_index(spark.createDataFrame(rows, "page_id long, url string, html string"), archives=3).checkpoint()
    assert audit(index, index).count() == 0
    hit = F.col("url").endswith("/17") | F.col("url").endswith("/150")
    other = index.withColumn("digest", F.when(hit, "damaged").otherwise(F.col("digest"))).where("NOT url <=> 'http://example.org/60'")
    found = audit(index, other).join(index, ["archive", "offset"]).collect()
    assert {(r.page_id, r.damage) for r in found} == {(17, "changed"), (150, "changed"), (60, "missing")}
    assert {r.damage for r in audit(other, index).collect()} == {"changed", "extra"}
    assert audit(index.limit(0), index.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents_and_columns(spark, data_root, docs):
    data_dir = os.path.join(data_root, "sf0.01")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, data_dir).columns == docs.columns
    final = corpus_pipeline.run(spark, data_dir)
    everything = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    assert 0.8 * everything.count() < final.count() < everything.count()
    assert final.where("n_tokens = 0").count() <= 1


def test_a_text_with_many_copies_reaches_the_tokens_once(spark, data_root):
    rng = random.Random(12)
    lines = [sentence(rng, 12) for _ in range(6)]
    copied = "\n".join([*lines[:3], lines[0], *lines[3:]])
    rows = [(50 + i, copied) for i in range(20)] + [(i, sentence(rng, 40)) for i in range(15)]
    docs = spark.createDataFrame([(i, t, "xx", None, 1, "", "") for i, t in rows], SCHEMA).repartition(3)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, os.path.join(data_root, "sf0.001"))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        whole = WordBpe(f.read()).encode(copied)
    assert [r.doc_id for r in docs.collect() if r.ids == whole] == [50]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [drop_repeated_lines(spark, none), near_duplicates(none), mark_contamination(spark, none, items),
               drop_repeated_passages(none), score_texts(spark, none, F.lit(True)), identify(spark, none, F.lit(True)),
               encode_documents(spark, none, file), find_licences(none, known_licences(spark))]
    assert [r.count() for r in results] == [0] * len(results)
    assert mark_contamination(spark, docs, items).where("size(hit_words) > 0").count() == 0


def test_digest_of_null_is_that_of_nothing(spark):
    row = spark.createDataFrame([(None,)], "t string").select(queries.digest("t").alias("d")).first()
    assert row.d == hashlib.sha256(b"").hexdigest()
