"""Corpus operators against brute-force versions, on small tables made up for these tests."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from dimwright.llm import (
    decontaminate,
    jobs,
    language,
    line_quality,
    line_templates,
    packing,
    secrets,
    simhash,
    token_shards,
    tokens,
    warc,
)
from dimwright.llm.components import connected_components
from dimwright.llm.token_rollup import TokenRollup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = tokens.tokenizer_path("word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, kept string"

PROSE = "the quick brown fox jumps over the lazy dog while seven small birds sing in a tall green tree near our house."
ODD = [
    None, "", " \n\t", "\n\n", "a", "İstanbul'da ΣΑΣ. x", "it's 3.14, don't", "日本語 テスト。", "🙂🙂 a🙂.",
    "<|endoftext|> a<|endoftext|>b.", "a\x00b \x1c c\x0bd", "tail\n", "\r\nline\r\nline\r\n", PROSE, PROSE, PROSE.upper(),
    "x y z " * 40_000, "\n".join(f"{PROSE} {i}" for i in range(6)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", "k") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, (None, "no id", None, None), rows[13]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_of(text):
    return tokens.encoder(TOKENIZER).tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_encoder_equals_the_tokenizer_on_whole_texts():
    coder = tokens.WordEncoder(TOKENIZER, max_words=10)
    for _ in range(2):  # the second time with known words, then after they were dropped
        ids, bounds = coder.encode(pa.array(ODD))
        for text, a, b in zip(ODD, bounds, bounds[1:], strict=False):
            assert ids[a:b].tolist() == ids_of(text)


def test_wavelet_matrix_answers_as_a_list_does():
    values = np.random.default_rng(1).integers(0, 40, 3000, dtype=np.uint32)
    matrix = token_shards.WaveletMatrix.build(values, 6)
    assert (matrix.values() == values).all()
    for i in range(0, 3000, 97):
        assert matrix[i] == values[i]
        assert matrix.count(7, i) == (values[:i] == 7).sum()
    assert [matrix.find(7, k) for k in range(matrix.count(7))] == np.flatnonzero(values == 7).tolist()
    assert matrix.count(50) == matrix.count(64) == 0
    with pytest.raises(IndexError):
        matrix.find(50, 0)


def test_token_shards_round_trip(docs, empty):
    rows = token_shards.read_token_shards(token_shards.write_token_shards(docs, TOKENIZER, 2), with_ids=True).collect()
    rows.sort(key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *sorted([*range(len(ODD)), 13])]
    start = 0
    for row in rows:
        want = [*ids_of("no id" if row.doc_id is None else ODD[row.doc_id]), 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(want), crc(want))
        assert np.frombuffer(row.token_ids, dtype="<u4").tolist() == want
        start += len(want)
    assert token_shards.read_token_shards(token_shards.write_token_shards(empty, TOKENIZER, 2)).count() == 0


def test_packing_places_every_token_once(docs, empty):
    rows = packing.pack_documents(docs, TOKENIZER, size=64).collect()
    by_sequence, by_doc = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append(r)
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    for doc_id, text in enumerate(ODD):
        want = [*ids_of(text), 0]
        for r in by_doc[doc_id]:
            assert r.ids_crc32 == crc(want[r.start : r.start + r.length])
        assert sum(r.length for r in by_doc[doc_id]) == len(want) * (2 if doc_id == 13 else 1)
    assert packing.pack_documents(empty, TOKENIZER).count() == 0


def test_best_fit_keeps_a_fixed_number_open():
    fit, draw = packing.BestFit(100, max_open=4), random.Random(2)
    filled = collections.Counter()
    for _ in range(5000):
        length = draw.randint(1, 100)
        number, offset = fit.place(length)
        assert offset == filled[number]
        filled[number] += length
        assert fit.open <= 4 and filled[number] <= 100


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(docs, empty):
    marks = {i: fingerprint(t) for i, t in enumerate(ODD[:16])} | {17: fingerprint(ODD[17])}
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    for i, mark in marks.items():
        assert rows[i].fingerprint % 2**64 == mark
    assert {rows[i].component_id for i in range(4)} == {0}
    assert rows[13].component_id == rows[14].component_id == rows[15].component_id == 13
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 2, 3, 5])
def test_bit_sliced_comparison(bits):
    draw = np.random.default_rng(bits)
    values = draw.integers(0, 2**63, 200).astype(np.uint64)
    values[50:150] = values[0] ^ (np.uint64(1) << draw.integers(0, 64, 100).astype(np.uint64))
    want = [(i, j) for i in range(200) for j in range(i + 1, 200) if (int(values[i]) ^ int(values[j])).bit_count() <= bits]
    assert sorted(zip(*(a.tolist() for a in simhash.close_pairs(values, bits)), strict=True)) == want


def test_links_survive_splitting_of_large_cells(spark):
    chain = [0]
    for bit in range(60):
        chain.append(chain[-1] | 1 << bit)
    table = spark.createDataFrame([(v,) for v in chain], "fingerprint long")
    links = simhash.fingerprint_links(table, max_bits=1, cell_rows=4)
    found = connected_components(links).collect()
    assert {r.root for r in found} == {0} and len(found) == len(chain) - 1


def test_quality_counts_equal_brute_force():
    texts = [*ODD[:16], ODD[17], "one two three four five one two three four five", "s s s s s s"]
    counts, clean = line_quality.judge(pa.array(texts, pa.string()), line_quality.LineRules())
    for i, text in enumerate(texts):
        text = text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        assert counts["n_words"][i] == len(words)
        assert counts["word_chars"][i] == sum(map(len, words))
        assert counts["n_symbols"][i] == len(re.findall(r"[#*$%&|<>]", text))
        assert counts["n_dup_lines"][i] == len(lines) - len(set(lines))
        assert counts["n_repeat_words"][i] == len(covered)


def test_quality_rules_drop_lines_and_documents(spark, docs):
    junk = "Home | News | Sport | About | Contact | Help\nTHIS IS!! ALL SHOUTED!! IN CAPITALS!! BUY NOW!!"
    rows = [(1, f"{PROSE}\nAll rights reserved.", "x"), (2, f"{PROSE[:30]}\n{junk}", "x"), (3, f"{junk}\n{PROSE} {PROSE[::-1]}", "x")]
    kept = line_quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, kept string")).collect()
    assert {r.doc_id: r.text for r in kept} == {1: PROSE, 3: f"{PROSE} {PROSE[::-1]}"}
    assert line_quality.keep_good_documents(docs).columns == docs.columns
    assert line_quality.line_quality(docs).count() == docs.count()


def test_notices_count_as_lost_text():
    notices = "\n".join(["This site uses cookies.", "Read our privacy policy.", "See the terms of use."] * 3)
    texts = [f"{notices}\nWe sell good bread.", f"{PROSE}\nAll rights reserved.", "Nine words are not enough to make a text.\nAll rights reserved."]
    counts, _ = line_quality.judge(pa.array(texts), line_quality.LineRules(max_lost=0.9))
    assert counts["kept"].tolist() == [False, True, False] and counts["lost_share"][0] > 0.8
    assert not line_quality.judge(pa.array([f"{PROSE}\n{notices}"]), line_quality.LineRules())[0]["kept"][0]


def test_recurring_lines_stay_in_one_document(spark, docs, empty):
    shared = PROSE
    rows = [(1, f"own one here\n{shared}\nok", "x"), (2, f"{shared}\nown two here\nok", "x"), (3, f"seen 14 times\n{shared}", "x")]
    rows += [(4, "seen 14 times", "x"), (5, None, "x"), (6, "", "x")]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string, lines string"))
    assert {r.doc_id: r.text for r in got.collect()} == {
        1: rows[0][1], 2: "own two here\nok", 3: "seen 14 times", 4: "", 5: None, 6: ""
    }
    left = line_templates.drop_recurring_lines(docs, drop_copied=True)
    assert left.columns == docs.columns and line_templates.drop_recurring_lines(empty).count() == 0


def test_names_in_recurring_lines_are_fields(spark):
    short, long = "This post was written by {}", "This was filed by {} under the heading of local news and letters to {} in print"
    names = ["Alice", "Bob", "Carol", "Dora", "Emil", "Fritz", "Gita", "Hans", "Ines", "Jean", "Karl", "Lena", "Mona", "Nils", "Olga", "Paul"]
    texts = [f"{short.format(a)}\nmine {a} alone\n{long.format(a, b)}" for a, b in zip(names, names[::-1], strict=True)]
    texts += ["We went home by the river", "We went home by the road"]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    want = [texts[0], *[f"mine {a} alone" for a in names[1:]], *texts[16:]]
    assert {r.doc_id: r.text for r in got.collect()} == dict(enumerate(want))


def test_sentences_with_other_facts_stay(spark):
    """Pairs of sentences that differ in a figure or a word, made up for this test."""
    pairs = [
        ("The patient was given {} mg of the drug.", "5", "500"),
        ("The village of Brill had {} inhabitants.", "1,204 in 2001", "1,338 in 2011"),
        ("The court found that the first defendant was {} of all charges brought by the state.", "guilty", "innocent"),
    ]
    texts = [frame.format(value) for frame, *values in pairs for value in values]
    rows = [(i, text) for i, text in enumerate([*texts, *texts])]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: text if i < len(texts) else "" for i, text in rows}


def test_recurring_lines_equal_a_plain_comparison(spark):
    """Lines without fields, compared one by one."""
    draw = random.Random(8)
    lines = [" ".join(draw.choices(["red", "green", "blue", "gold"], k=draw.choice([2, 3, 4]))) for _ in range(60)]
    texts = ["\n".join(draw.choices(lines, k=4)) for _ in range(40)]
    first = {}
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            first.setdefault(line, i)
    stays = lambda i, line: len(line.split()) < line_templates.MIN_WORDS or first[line] == i
    want = {i: "\n".join(line for line in text.split("\n") if stays(i, line)) for i, text in enumerate(texts)}
    corpus = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.text for r in line_templates.drop_recurring_lines(corpus).collect()} == want


def test_rows_of_figures_recur_only_as_they_are(spark):
    long = " ".join(str(i) for i in range(20))
    texts = ["12.5 13.8 99.1\nOslo 1 2 3\nseen on 2019-01-02", f"2019 45 7\nOslo 4 5 6\n{long}", f"12.5 13.8 99.1\nseen on 2019-01-02\n{long}0"]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {0: texts[0], 1: texts[1], 2: f"{long}0"}


def test_copies_with_a_short_title_leave_one_document(spark):
    draw = random.Random(6)
    lines = [" ".join(draw.choices([f"word{chr(97 + i)}" for i in range(26)], k=14)) for _ in range(12)]
    near = [*lines[:5], "quite another line stands here", *lines[6:]]
    texts = ["\n".join(["Title.", *lines]), "\n".join(["Title.", *lines]), "\n".join(["Other.", *near]), f"Title.\n{PROSE}"]
    corpus = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = corpus_pipeline.near_duplicates(spark, corpus_pipeline.line_dedup(spark, corpus, ""), "")
    assert {r.doc_id: r.text for r in left.collect()} == {0: texts[0], 3: texts[3]}


def test_edit_distance_equals_the_textbook_table():
    draw = random.Random(1)
    for _ in range(200):
        pattern = [draw.randrange(4) for _ in range(draw.randrange(1, 12))]
        text = [draw.randrange(4) for _ in range(draw.randrange(0, 20))]
        row = [0] * (len(text) + 1)
        for i, x in enumerate(pattern, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontaminate.fewest_edits(pattern, text) == (min(row), row.index(min(row)))


def test_stretches_that_lack_too_many_words_are_not_compared(monkeypatch):
    item = " ".join(f"own{i} the" for i in range(10))
    index = decontaminate.BenchmarkIndex([1], [item])
    assert [found[:2] for found in index.search(pa.array([item]))] == [(0, 0)]
    monkeypatch.setattr(decontaminate, "fewest_edits", lambda *_: pytest.fail("compared"))
    assert index.search(pa.array(["the " * 50])) == []


def test_edited_benchmark_passages_are_found(spark, docs, empty):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(15, 60)))) for i in range(60)]
    rows, changed = [], []
    for i, text in items:
        words = text.split()
        for _ in range(len(words) // 10):
            words[draw.randrange(len(words))] = "changed"
        around = draw.choices(vocabulary, k=80)
        rows.append((i, " ".join([*around[:40], *words, *around[40:]]).title(), None, None))
        changed.append((1000 + i, " ".join(around), None, None))
    benchmark = spark.createDataFrame([*items, (900, None), (901, "the the"), (902, "")], "item_id long, text string")
    corpus = spark.createDataFrame([*rows, *changed], SCHEMA)
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_passages(corpus, benchmark).collect()}
    assert len(found & {(i, i) for i, _ in items}) >= 57 and found <= {(i, i) for i, _ in items}
    assert {r.doc_id for r in decontaminate.without_passages(corpus, benchmark).collect()} >= {r[0] for r in changed}
    assert decontaminate.find_passages(docs, benchmark).count() == 0
    assert decontaminate.without_passages(docs, benchmark.where("false")).count() == docs.count()


@pytest.mark.parametrize("length", [30, 200, 500])
def test_long_items_are_found_up_to_the_allowed_edits(length):
    draw = random.Random(length)
    vocabulary = [f"w{i}" for i in range(3000)]
    items, texts = [draw.choices(vocabulary, k=length) for _ in range(40)], []
    for item in items:
        words = list(item)
        for at in draw.sample(range(length), length * 19 // 100):
            words[at] = "changed"
        texts.append(" ".join([*draw.choices(vocabulary, k=50), *words, *draw.choices(vocabulary, k=50)]))
    index = decontaminate.BenchmarkIndex(list(range(40)), [" ".join(item) for item in items])
    found = {(row, item) for row, item, *_ in index.search(pa.array(texts))}
    assert len(found) >= 38 and found <= {(i, i) for i in range(40)}


def test_short_items_and_items_without_spaces_are_found():
    # Questions made up for this test.
    items = ["What is the capital of France?", "the the", "东京是哪个国家的首都？", "日本で一番高い山の名前は何ですか。", "Paris"]
    texts = [
        "Ask: what is the capital of france", "what is the old capital of France", "所以，东京是哪个国家的首都?我不知道。",
        "では、日本で一番高い川の名前は何ですか", "in “Paris” and Paris", "the\tThe the", "the", None,
    ]
    found = decontaminate.BenchmarkIndex([*range(5)], items).search(pa.array(texts))
    assert found == [(0, 0, 0, 1, 7), (2, 2, 0, 2, 12), (3, 3, 1, 2, 18), (4, 4, 0, 1, 2), (5, 1, 0, 0, 2)]


def test_languages_of_held_out_documents(spark, data_root, docs):
    corpus = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    samples = language.language_samples(corpus.where("doc_id % 2 = 0"))
    held_out = corpus.where("doc_id % 2 = 1")
    right = language.identify_language(held_out, samples).join(held_out, "doc_id").where("lang = lang_pred").count()
    assert right >= 0.98 * held_out.count()
    odd = {r.doc_id: r for r in language.identify_language(docs, samples).collect()}
    assert {odd[i].lang_pred for i in range(4)} == {"und"}
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert {r.lang_pred for r in language.identify_language(docs, {}).collect()} == {"und"}


def test_suffix_automaton_knows_every_substring():
    text = [1, 2, 1, 1, 3, 2, 1, 2, 2]
    moves = language.suffix_automaton(text)
    known = {tuple(text[i:j]) for i in range(9) for j in range(i, 10)}

    def walk(state, path):
        yield path
        for code, after in moves[state].items():
            yield from walk(after, (*path, code))

    assert sorted(walk(0, ())) == sorted(known)


def test_archives_hold_every_page_whatever_the_split(spark):
    bodies = {1: "b" * 9, 2: None, 3: "é<p>" * 500, 4: "b" * 9, 5: "", 6: os.urandom(9000).hex(), 7: "é<p>" * 500}
    pages = spark.createDataFrame([(i, "http://a b/ü", h) for i, h in bodies.items()], "page_id long, url string, html string")
    files = warc.write_archives(pages.repartition(2))
    for split in (100, 1 << 20):
        records = {r.record_id: r for r in warc.read_archives(files, split, with_payload=True).collect()}
        assert len(records) == len(bodies)
        for i, html in bodies.items():
            body, r = (html or "").encode(), records[f"urn:page:{i}"]
            first = min(k for k, h in bodies.items() if (h or "") == (html or ""))
            assert r.payload_bytes == len(body)
            assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
            assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", f"urn:page:{first}"))
            assert r.payload == (body if first == i else b"")
    assert warc.read_archives(warc.write_archives(pages.where("false"))).count() == 0


def test_rollup_adds_up_and_ignores_repeated_batches(spark, scratch):
    columns = "doc_id long, source string, lang string, tokenizer string, tokens long"
    rollup = TokenRollup(spark, f"{scratch}/rollup")
    first = spark.createDataFrame([(1, "a", "en", "v", 10), (2, "a", "en", "v", 5), (3, "b", None, "v", 7)], columns)
    assert rollup.apply("one", first) and not rollup.apply("one", first)
    revised = spark.createDataFrame([(1, "a", "de", "v", 4)], columns)
    gone = spark.createDataFrame([(3,), (99,)], "doc_id long")
    assert rollup.apply("two", revised, gone) and not rollup.apply("two", revised, gone)
    assert sorted(tuple(r) for r in rollup.totals().collect()) == [("a", "de", "v", 1, 4), ("a", "en", "v", 1, 5)]


def test_token_totals_cover_every_row(spark, scratch):
    rows = [(1, f"{PROSE}\nAll rights reserved.", "en", "web"), (2, "too short", "de", "web"), (None, PROSE, "en", "web"), (3, None, None, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    want = collections.defaultdict(lambda: [0, 0])
    for _, text, lang, source in rows:
        want[source, lang][0] += 1
        want[source, lang][1] += len(ids_of(text))
    totals = jobs.token_totals(spark, scratch).collect()
    assert {(r.source, r.lang): [r.documents, r.tokens] for r in totals} == want


def test_rollup_keeps_tokenizers_side_by_side(spark, scratch):
    schema = "doc_id long, source string, lang string, tokenizer string, tokens long"
    rollup = TokenRollup(spark, f"{scratch}/two-tokenizers")
    rollup.apply("a", spark.createDataFrame([(1, "s", "en", "old", 5), (2, "s", "en", "old", 7)], schema))
    rollup.apply("b", spark.createDataFrame([(1, "s", "en", "new", 4), (2, "s", "en", "new", 6)], schema))
    assert sorted(tuple(r) for r in rollup.totals().collect()) == [("s", "en", "new", 2, 10), ("s", "en", "old", 2, 12)]
    rollup.apply("c", spark.createDataFrame([(1, "s", "en", "new", 3)], schema), spark.createDataFrame([(2,)], "doc_id long"))
    assert sorted(tuple(r) for r in rollup.totals().collect()) == [("s", "en", "new", 1, 3), ("s", "en", "old", 1, 5)]


def test_long_samples_and_many_languages_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(language, "ALL_CHARS", 300)
    rows = [(i, "word " * 1000, f"l{i % 3}") for i in range(9)] + [(9, None, "l0"), (10, "text", None)]
    samples = language.language_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"), chars=200)
    assert {lang: len(text) for lang, text in samples.items()} == {"l0": 100, "l1": 100, "l2": 100}


def test_candidates_are_whole_values_at_their_place(spark):
    # Every key and password here is made up for the test.
    wanted = [
        ("password=hunter2!x and more", "hunter2!x"),
        ('é {"api_key": "ab\'c9"}', "ab'c9"),
        ("see token=QWxhZGRpbjpvcGVuIHNl== now", "QWxhZGRpbjpvcGVuIHNl=="),
        ("Authorization: Bearer abc.DEF-123456789", "abc.DEF-123456789"),
        ("ü it was id=A1B2C3D4E5F6G7H8. Then", "A1B2C3D4E5F6G7H8"),
        ("(pwd: s3cr3t).", "s3cr3t"),
        ("x" * 100_000 + " key='", None),
        ("", None),
        (None, None),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(wanted)], "doc_id long, text string")
    found = {r.doc_id: r for r in secrets.candidates(docs).collect()}
    assert {i: r.secret for i, r in found.items()} == {i: secret for i, (_, secret) in enumerate(wanted) if secret}
    for i, row in found.items():
        assert wanted[i][0].encode()[row.start :].startswith(row.secret.encode())


def test_forest_tells_secrets_from_other_runs(spark, docs, empty):
    draw, rows = random.Random(4), []
    for i in range(120):  # keys, hashes and file names made up for this test
        key, other = (f"{draw.getrandbits(160):040x}" for _ in range(2))
        rows.append((i, f'set token = "{key}" and read /srv/files/{other}.bin or card {draw.randrange(10**15, 10**16)} today', key, None))
    corpus = spark.createDataFrame(rows, SCHEMA)
    labelled = secrets.candidates(corpus.where("doc_id < 60")).join(corpus.select("doc_id", "lang"), "doc_id")
    model = secrets.fit_forest(labelled.selectExpr("*", "cast(secret = lang as double) as label"))
    found = secrets.find_secrets(corpus.where("doc_id >= 60"), model).collect()
    assert {(r.doc_id, r.secret) for r in found} == {(i, key) for i, _, key, _ in rows if i >= 60}
    assert secrets.find_secrets(docs, model).columns == ["doc_id", "start", "secret", "probability"]
    assert secrets.find_secrets(docs, secrets.fit_forest(labelled.where("false").selectExpr("*", "1.0 as label"))).count() == 0


def test_files_are_read_in_many_tasks(spark, docs):
    pages = spark.createDataFrame([(i, f"{i} {PROSE}" * 5) for i in range(200)], "page_id long, html string")
    records = warc.read_archives(warc.write_archives(pages.repartition(4), "urn:page:"), split_bytes=2000)
    assert records.select(F.spark_partition_id()).distinct().count() > 4 and records.count() == 200
    shards = token_shards.write_token_shards(docs, TOKENIZER, 2)
    several = shards.union(shards).union(shards).repartition(1)  # a short list in one partition
    assert token_shards.read_token_shards(several).rdd.getNumPartitions() == 3
