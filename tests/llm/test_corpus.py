"""Corpus operators against brute force, round trips and held-out accuracy, on rows made up here."""

import base64
import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import decontamination, exact_dedup, jaccard_join, language, line_dedup, packing, pii, sampling, secrets, spans, toxicity, warc

WORDS = ["alpha", "beta", "gamma", "delta", "omega", "sigma", "kappa", "theta", "naïve", "Über"]


def made_up_text(seed, words, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated rows, nulls, empty and very long texts, and clashing columns."""
    base = [made_up_text(i, 60) for i in range(6)]
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(10 + i, t.replace(" ", " \n\t")) for i, t in enumerate(base[:3])]
    rows += [(20 + i, re.sub(r"^\S+ \S+", "changed words", t)) for i, t in enumerate(base)]
    rows += [(30, None), (31, ""), (32, " "), (33, "one two"), (34, "One  two"), (None, "no id"), (35, made_up_text(9, 40_000)), (5, base[5])]
    rows += [(40, base[0] + "\n" + base[1]), (41, "12345 --- 678")]
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "doc_id long, text string, digest string, id int, key int")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_match_grouping_by_text(spark, docs, nothing):
    odd = [(2, "copy"), (2, "unique"), (2, "copy"), (1, "copy"), (None, "copy"), (None, "this"), (None, "this"), (None, "that"), (7, "twice"), (7, "twice")]
    docs = docs.select("doc_id", "text").unionAll(spark.createDataFrame(odd, "doc_id long, text string"))
    groups = {}
    for r in docs.collect():
        groups.setdefault(re.sub(r"[ \t\n\x0b\f\r]+", " ", r["text"] or ""), []).append(r["doc_id"])
    want = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is None, i))
        want += [(i, ids[0], len(ids), n == 0, sha(text)) for n, i in enumerate(ids)]
    got = [tuple(r) for r in exact_dedup.exact_duplicates(docs, first_bytes=2, growth=3).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


def test_similar_documents_match_all_pairs(docs, nothing):
    sets = {r["doc_id"]: shingles(r["text"]) for r in docs.collect() if r["doc_id"] is not None}
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sorted(sets), 2):
            if similar(sets[a], sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    got = {r[0]: (r[1], r[2]) for r in jaccard_join.similar_documents(docs).collect()}
    assert {i: g for i, g in got.items() if i is not None} == {i: (len(s), component[i]) for i, s in sets.items()}
    assert got[None][1] is None
    assert jaccard_join.similar_documents(nothing).count() == 0


def test_repeated_lines_match_comparison_with_every_earlier_line(docs, nothing):
    rows = {r["doc_id"]: r["text"] for r in docs.collect()}
    earlier, want = [], {}
    for i in sorted(rows, key=lambda i: (i is None, i)):
        want[i] = []
        for n, line in enumerate((rows[i] or "").split("\n")):
            if tokens := shingles(line):
                if any(similar(tokens, e) for e in earlier):
                    want[i].append(n)
                earlier.append(tokens)
    assert {r[0]: r[1] for r in line_dedup.repeated_lines(docs).collect()} == want
    assert want[34] == [0]
    assert line_dedup.repeated_lines(nothing).count() == 0


def test_lines_of_a_large_group_are_compared_without_joining_them(spark, monkeypatch):
    passage = " ".join(f"common{n}" for n in range(12))
    texts = [f"{passage} " + " ".join(f"own{i}x{n}" for n in range(9)) for i in range(60)]
    texts.append(texts[40] + " end")
    met = []
    measured = line_dedup.measured
    monkeypatch.setattr(line_dedup, "measured", lambda pairs, sets: met.append(pairs.count()) or measured(pairs, sets))
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["removed"] for r in found.where("size(removed) > 0").collect()} == {60: [0]}
    assert sum(met) < 200


def test_short_lines_that_repeat_are_removed(spark):
    rows = [(1, "Home\nAbout us\n\nfirst text"), (2, "home\nAbout  us\n\nus about\nHome"), (3, "About\nus")]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0]: r[1] for r in found.collect()} == {1: [], 2: [0, 1, 4], 3: []}


@pytest.mark.parametrize("pass_bytes", [8_000_000, 100])
def test_benchmark_matches_equal_a_word_by_word_search(spark, docs, nothing, pass_bytes):
    texts = {r["doc_id"]: decontamination.words_of(r["text"]) for r in docs.collect()}
    items = [(1, " ".join(made_up_text(0, 60).split()[5:30])), (2, "ONE two"), (3, None), (4, "... !"), (5, made_up_text(77, 30)), (None, "678")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_matches(docs, bench, shard_words=500, pass_bytes=pass_bytes)
    for r in found.collect():
        words, hit, held = texts[r["doc_id"]], set(), set()
        for item, text in items:
            phrase = decontamination.words_of(text)
            n = min(10, len(phrase))
            windows = {tuple(phrase[i : i + n]) for i in range(len(phrase) - n + 1)} if n else set()
            for i in range(len(words) - n + 1 if n else 0):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    held.add(str(item))
        assert r["n_words"] == len(words) and r["items"] == sorted(held)
        assert [p for s in r["spans"] for p in range(s["start"], s["end"])] == sorted(hit)
    assert decontamination.benchmark_matches(docs, bench.limit(0)).where("size(spans) > 0").count() == 0
    assert decontamination.benchmark_matches(nothing, bench).count() == 0


def test_benchmark_passes_keep_rows_apart(spark):
    phrase = " ".join(made_up_text(50, 12).split())
    rows = [(1, phrase), (1, "clean text"), (1, "clean text"), (None, f"x {phrase}"), (None, "clean")]
    bench = spark.createDataFrame([(i, made_up_text(i, 12)) for i in (50, 51, 52)], "item_id long, text string")
    found = decontamination.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), bench, pass_bytes=100)
    got = [(r["doc_id"], r["n_words"], [tuple(s) for s in r["spans"]]) for r in found.collect()]
    size = len(decontamination.words_of(phrase))
    want = [(1, size, [(0, size)]), (1, 2, []), (1, 2, []), (None, size + 1, [(1, size + 1)]), (None, 1, [])]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_packing_keeps_every_token_and_wastes_little(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer, capacity = Tokenizer.from_file(path), 512
    rows = packing.pack(packing.document_pieces(docs, path, capacity=capacity), capacity).collect()
    for r in docs.where("doc_id is not null").collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        ids.append(packing.END_OF_DOCUMENT)
        mine = {p["piece"]: p for p in rows if p["doc_id"] == r["doc_id"]}
        for p in mine.values():
            assert p["ids_crc32"] == zlib.crc32(np.array(ids[p["start"] : p["start"] + p["length"]], "<u4").tobytes())
        assert sum(p["length"] for p in mine.values()) == len(ids)
        assert [mine[k]["start"] for k in sorted(mine)] == list(range(0, len(ids), capacity))
    filled = {}
    for r in rows:
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in filled.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *itertools.accumulate(n for _, n in parts)][:-1] and sum(n for _, n in parts) <= capacity
    assert len(filled) <= 1 + 1.05 * sum(r["length"] for r in rows) / capacity
    assert packing.pack(packing.document_pieces(nothing, path)).count() == 0


def test_words_get_the_ids_of_the_whole_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "It's ISN'T don't, Straße ÉTÉ é\u0301 word... wOrd;- a|b <b> $5.00 x=y {z} 日本語 мир\tnaïve\u00a0space\r\n ñ!!! ---"
    assert packing.WordTokenizer(path).ids(text.encode()) == np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("seed", range(4))
def test_packing_uses_hardly_more_sequences_than_plain_best_fit(seed):
    rng, capacity = random.Random(seed), 256
    lengths = [min(capacity, 1 + int(rng.expovariate(1 / 60))) for _ in range(1_500)]
    places = packing.plan_sequences(Counter(lengths), capacity)
    gaps = []
    for n in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= n]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append(min(fitting, default=capacity) - n)
    assert len({s + i for _, _, n, s, _ in places for i in range(n)}) <= 1.02 * len(gaps) + 1


def test_archives_give_back_every_page(spark, tmp_path):
    rng = random.Random(3)
    long = "".join(rng.choice("aß\r\n<>WARC/1.1 ") for _ in range(9_000))
    rows = [(1, "u", "same"), (2, None, "same"), (3, "u", None), (4, "u\r\nv", long), (5, "u", ""), (None, "u", "no id"), (7, "u", "WARC/1.1\r\n\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = str(tmp_path / "warc")
    warc.write_archives(warc.page_records(pages), folder, segment_bytes=700, file_records=5)
    whole = {r["page"]: r for r in warc.reassemble(warc.read_segments(spark, folder)).collect()}
    assert all(r["whole"] for r in whole.values())
    assert {k: bytes(r["payload"]).decode() for k, r in whole.items() if r["payload"] is not None} == {
        None if i is None else str(i): t or "" for i, _, t in rows if i not in (1, 3)
    }
    got = {r["page"]: r for r in warc.archived_pages(spark, folder).collect()}
    assert got["1"]["refers_to"] == "2" and got["1"]["payload_bytes"] == 4 and got["3"]["refers_to"] == "5"
    cut = warc.read_segments(spark, folder).where("number is null or number != 2")
    assert [r["page"] for r in warc.reassemble(cut).where("not whole").collect()] == ["4"]


def test_pages_with_repeated_or_missing_ids_stay_apart(spark, tmp_path):
    long = [made_up_text(i, 300) for i in range(4)]
    rows = [(None, long[0]), (None, long[1]), ("9 ", long[2]), ("9 ", long[3]), (None, "short"), (None, "short"), ("1", long[2])]
    folder = str(tmp_path / "warc")
    warc.write_archives(warc.page_records(spark.createDataFrame(rows, "page_id string, html string")), folder, segment_bytes=700)
    size, digest = (lambda t: len(t.encode())), lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    want = [(i, size(t), digest(t), "revisit" if i == "1" else "response", "9 " if i == "1" else None) for i, t in rows]
    got = warc.archived_pages(spark, folder).select("page", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_language_is_told_on_texts_kept_back(spark):
    rng = random.Random(5)
    parts = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ung", "ein", "ach", "tz"]}
    text = lambda lang, n: " ".join("".join(rng.choice(parts[lang]) for _ in range(3)) for _ in range(n))
    model = language.learn({k: [text(k, 60) for _ in range(5)] for k in parts})
    rows = [(i, text("aa" if i % 2 else "bb", 12)) for i in range(40)] + [(50, None), (51, ""), (52, "12 !?"), (None, text("aa", 900))]
    found = {r[0]: (r[1], r[2]) for r in language.identify_language(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert all(found[i][0] == ("aa" if i % 2 else "bb") for i in range(40)) and found[None][0] == "aa"
    assert all(found[i] == ("und", 0.0) for i in (50, 51, 52)) and all(0 <= s <= 1 for _, s in found.values())


def test_languages_of_many_letters_are_told_apart(spark):
    # Made-up languages: letters drawn from parts of the Chinese and Korean blocks, and from a rare script.
    rng = random.Random(11)
    first = {"aa": 0x4E00, "bb": 0x7000, "cc": 0xAC00, "dd": 0x20000}
    text = lambda lang, n: " ".join("".join(chr(first[lang] + rng.randrange(300)) for _ in range(3)) for _ in range(n))
    rows = [(i, text(lang, 40 * (1 + k)), lang) for k, lang in enumerate(first) for i in range(10 * k, 10 * k + 10)]
    rows.append((99, "nur lange Texte " * 400, "ee"))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(language.labelled_sample(table))
    asked = [(i, text(lang, 12), lang) for i, lang in enumerate([*first] * 10)] + [(99, "lange Texte", "ee")]
    found = language.identify_language(spark.createDataFrame(asked, table.schema), model).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: lang for i, _, lang in asked}


def test_severity_rises_with_abuse(spark):
    rng = random.Random(6)
    bad = ["vile", "rotten", "foul"]  # made-up abuse
    rows = []
    for i in range(400):
        words = made_up_text(i, 30, 5).split()
        rows.append((i, " ".join(words + rng.sample(bad, 1 + i % 3) if i % 4 == 0 else words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(table.select("doc_id", "text").where("doc_id < 300"), table.select("doc_id", "toxic"))
    found = {r["doc_id"]: r for r in toxicity.severity(table.unionAll(spark.createDataFrame([(None, None, None)], table.schema)), model).collect()}
    assert sum(found[i]["toxic"] == (i % 4 == 0) for i in range(300, 400)) >= 97 and not found[None]["toxic"]


def test_secrets_and_personal_data_by_rule_and_by_model(spark):
    # Credentials and personal data made up for this test.
    rng = random.Random(8)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(24))
    texts = [f"{made_up_text(i, 12, 9)} password = {key()} then +1 (555) 010-{1000 + i} or mail{i}@example.com and 10.0.0.{i}" for i in range(150)]
    x, y = secrets.labelled_findings(texts)
    model = secrets.fit(x, y)
    assert np.mean((model.chances(x) >= model.threshold) == y) > 0.95
    odd = [(1, "é TOKEN: 'abcdefghijkl' AKIAABCDEFGHIJKLMN " + "ab" * 8), (2, None), (3, ""), (4, "token=short")]
    found = secrets.find_secrets(spark.createDataFrame(odd, "doc_id long, text string"), model)
    rows = {r["doc_id"]: r for r in spans.summary(found, secrets.KINDS).collect()}
    assert rows[1]["spans"].startswith("assign:2:22,access:24:42,hex:43:59") and rows[4]["spans"] == "" and rows[2]["base_sha256"] == sha("")

    wx, wy = pii.labelled_windows(texts)
    tagger = pii.fit(wx[:400], wy[:400])
    assert np.mean(tagger.decode(wx[400:]) == wy[400:]) > 0.95
    odd = [(1, "a@b.c@d.e 1.2.3.4.5.6.7.8 256.1.1.1 4111 1111 1111 1111 +12 345 678 901"), (2, None), (3, "@ @x " + "9" * 50_000)]
    found = pii.find_personal_data(spark.createDataFrame(odd, "doc_id long, text string"), tagger)
    rows = {r["doc_id"]: r for r in spans.summary(found, pii.KINDS).collect()}
    assert [rows[1][f"n_{k}"] for k in pii.KINDS] == [1, 2, 0, 1] and rows[3]["n_card"] == 0


def test_secrets_are_learned_from_every_text(spark):
    # Credentials made up for this test.
    rng = random.Random(5)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(24))
    texts = [" ".join(f"{made_up_text(20 * i + j, 15)} undistinguished password={key()}" for j in range(160)) for i in range(4)]
    assert min(map(len, texts)) > 20_000
    table = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "no-secret-here", None])], "doc_id long, text string")
    model, again = secrets.learn(table), secrets.learn(table.repartition(5))
    assert np.allclose(model.packed(), again.packed()) and model.threshold == pytest.approx(again.threshold)
    x, y = secrets.labelled_findings(texts)
    assert np.mean((model.chances(x) >= model.threshold) == y) > 0.9
    assert secrets.learn(table.limit(0)).threshold > 1


def test_every_long_token_is_judged_as_a_whole():
    # Credentials made up for this test.
    tokens = ["abcdefghijkl", "Qx7-Qx7-Qx7-Q", "k.l.m.n.o.p.q", "Zz9+" * 40 + "=="]
    text = "pwd=" + " auth:".join(tokens) + ". short"
    always = secrets.SecretModel(np.zeros((secrets.WIDTH, 25, secrets.FILTERS)), np.zeros(secrets.FILTERS), np.zeros(2 * secrets.FILTERS + 1), threshold=0.0)
    [(_, found)] = secrets._find([text], always)
    assert [text[a:b] for _, a, b in found] == tokens
    _, a, b = found[-1]
    plain = np.array(secrets.encoded(text, a, b))
    for place in (a - 5, a + 2, a + 90, b - 4, b + 5):
        assert (np.array(secrets.encoded(text[:place] + "@" + text[place + 1 :], a, b)) != plain).any()


def test_threshold_finds_the_demanded_share():
    rng = np.random.default_rng(2)
    x, y = rng.integers(0, 24, (2_000, secrets.WINDOW)).astype(np.uint8), rng.random(2_000) < 0.2
    model = secrets.fit(x, y, epochs=1)
    assert np.mean(model.chances(x[y]) >= model.threshold) > 0.9


def test_spans_apart_match_comparing_all():
    rng = random.Random(3)
    for _ in range(200):
        found, others = ([("x", a, a + rng.randint(1, 9)) for a in rng.choices(range(60), k=n)] for n in (6, rng.randrange(5)))
        assert spans.apart(found, others) == [f for f in found if not any(f[1] < o[2] and o[1] < f[2] for o in others)]


def test_tag_runs_match_grouping():
    tags = np.random.default_rng(4).integers(0, 3, 200).astype(np.int8)
    runs, at = [], 0
    for tag, group in itertools.groupby(tags.tolist()):
        n = len(list(group))
        runs += [(tag, at, at + n)] * (tag > 0)
        at += n
    assert pii._runs(tags) == runs and pii._runs(tags[:0]) == []


def test_sample_does_not_depend_on_partitions(docs, nothing):
    def drawn(table, rows):
        return sampling.sample_texts(table, rows, F.length("text") > 0)

    every = drawn(docs, 1_000)
    assert sorted(every) == sorted(r["text"] for r in docs.collect() if r["text"] and len(r["text"]) <= 20_000)
    assert drawn(docs, 5) == drawn(docs.repartition(7), 5) == every[:5]
    assert drawn(nothing, 5) == []


def made_up_contacts(rng):
    """A sentence with personal data made up for this test."""
    card = f"4{rng.randrange(10**14):014}"
    card += next(d for d in "0123456789" if pii.luhn(card + d))
    data = (f"{rng.choice(WORDS[:8])}{rng.randrange(99)}@mail.example.com", f"10.{rng.randrange(256)}.0.{rng.randrange(256)}", card, f"+1 555 {rng.randrange(1000):03} {rng.randrange(10**4):04}")
    return rng.choice(data)


def test_network_finds_personal_data_that_no_rule_knows():
    rng = random.Random(4)
    texts = [f"{made_up_text(i, 15, 9)}, {made_up_contacts(rng)}, {made_up_text(i + 900, 15, 9)}" for i in range(600)]
    model = pii.fit(*pii.labelled_windows(texts[:450]))
    found = 0
    for text in texts[450:]:
        [(kind, a, b)] = pii.by_rule(text)
        other = pii.written_otherwise(kind, text[a:b], rng)
        [(_, added)] = pii._find([text[:a] + other + text[b:]], model)
        found += any(start <= a + 2 and end >= a + len(other) - 5 for _, start, end in added)
    assert found >= 0.8 * 150
    clean = [made_up_text(i, 300, 9) for i in range(2_000, 2_050)]
    assert sum(len(added) for _, added in pii._find(clean, model)) <= 2
    assert pii._find(["", "é"], model) == [([], []), ([], [])]


def test_quick_decoding_gives_the_likeliest_tags():
    rng = np.random.default_rng(6)
    shapes = ((2, pii.CLASSES, 4 * pii.HIDDEN), (2, pii.HIDDEN, 4 * pii.HIDDEN), (2 * pii.HIDDEN + 1, pii.TAGS), (pii.TAGS, pii.TAGS))
    model = pii.TagModel(*(rng.normal(0, 0.7, s) for s in shapes))
    model.tags[-1, 0] += 1.5
    x = rng.integers(0, pii.CLASSES, (300, 5)).astype(np.uint8)
    scores, _, _ = model.scores(x)
    paths = np.array(list(itertools.product(range(pii.TAGS), repeat=5)))
    total = sum(scores[t][:, paths[:, t]] for t in range(5)) + sum(model.moves[paths[:, t], paths[:, t + 1]] for t in range(4))
    best = paths[total.argmax(axis=1)]
    assert (best == 0).all(axis=1).any() and best.any()
    assert (model.decode(x) == best).all()


def test_rules_equal_their_plain_patterns():
    # Random strings of the characters that matter, made up for this test.
    rng = random.Random(11)
    size = lambda m: sum(map(str.isdigit, m[0]))
    plain = [
        (pii, "email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (pii, "ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (pii, "card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= size(m) <= 19 and pii.luhn(re.sub("[ -]", "", m[0]))),
        (pii, "phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= size(m) <= 15),
        (secrets, "assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
        (secrets, "access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
        (secrets, "hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
    ]
    parts = ["a@b", ".c", "@", ".", "1.2.3.4", "255", "256.", "4111 1111 1111 1111", "-", " ", "+1", "(555)", "0101", "7", "é", "\n", "AKIA", "ABCDEFGH", "token", "=", ": ", "'", "deadbeef", "API_KEY"]
    for _ in range(3_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 25)))
        for module, kind, pattern, fits in plain:
            want = [m.span() for m in re.finditer(pattern, text) if fits(m)]
            assert [(a, b) for k, a, b in module.by_rule(text) if k == kind] == want, (kind, text)
