"""The text operators against brute force, round trips and odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from voltwell.llm import decontaminate, exact_dedup, kneser_ney, language, licenses, packing, repeats, set_join, toxicity, warc
from voltwell.llm.components import connected_components
from voltwell.llm.words import UNSPACED, word_hashes

SCHEMA = "doc_id long, text string, lang string, id long, key string, text_key string, file string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Random texts, near copies, copies, nulls, empty texts, repeated rows and repeated ids."""
    rng = random.Random(3)
    rows = [(i, sentence(rng, rng.randint(1, 160))) for i in range(60)]
    base = sentence(rng, 200).split()
    for i in range(60, 90):
        words = list(base)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(200)] = "changed" + str(rng.randrange(9))
        rows.append((i, " ".join(words)))
    passage = sentence(rng, 55)
    rows += [(90 + i, f"{sentence(rng, 20)} {passage} {sentence(rng, 30)}") for i in range(4)]
    rows += [(100, rows[5][1]), (101, rows[5][1]), (102, None), (103, ""), (104, " \n "), (105, "..."), (7, rows[7][1]), (8, "other text here"), (None, "no id"), (None, None)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame([(i, t, "xx", 1, "k", "t", "f") for i, t in corpus], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_hashes_tell_words_and_texts_apart():
    texts = ["Ab c,ab", None, "", "é ab", "c"]
    hashes, starts = word_hashes(pa.array(texts))
    assert starts.tolist() == [0, 3, 3, 3, 5, 6]
    assert hashes[0] == hashes[2] == hashes[4] and hashes[1] == hashes[5] and len(set(hashes.tolist())) == 3
    assert len(word_hashes(pa.array(["a,b c"]), UNSPACED)[0]) == 2
    long = "x" * 3_000_000 + " y " + "z " * 1_500_000
    assert len(set(word_hashes(pa.array([long, "z y"]))[0].tolist())) == 3


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(i, i + 1) for i in range(300, 340)]
    root = {}
    find = lambda x: x if root.setdefault(x, x) == x else find(root[x])
    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: find(x) for a, b in links for x in (a, b) if a != b}


def test_near_duplicates_match_all_pairs(docs, corpus):
    sets = [frozenset(s.tolist()) for s in set_join.shingle_sets(pa.array([t for _, t in corpus]))]
    alike = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    want = Counter((i, sum(alike(s, o) and corpus[k][0] is not None for k, o in enumerate(sets) if k != n) if i is not None else 0)
                   for n, ((i, _), s) in enumerate(zip(corpus, sets, strict=True)))
    rows = set_join.near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["n_links"]) for r in rows) == want
    assert len({r["class_id"] for r in rows if r["doc_id"] in range(60, 90)}) == 1
    kept = set_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id between 60 and 89").count() == 1 and kept.where("doc_id is null").count() == 2


def test_exact_duplicates(docs, corpus):
    norm = lambda t: " ".join((t or "").replace("\n", " ").split(" ")) if (t or "").strip() else (" " if t else "")
    groups = defaultdict(list)
    for i, t in corpus:
        groups[norm(t)].append(i)
    rows = exact_dedup.exact_duplicates(docs).collect()
    want = Counter((i, min((x for x in groups[norm(t)] if x is not None), default=None), len(groups[norm(t)]), hashlib.sha256(norm(t).encode()).hexdigest()) for i, t in corpus)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in rows) == want
    assert sum(r["kept"] for r in rows) == len(groups)
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_packing_is_whole_and_tight(docs, corpus, spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    words = packing.WordIds(path)
    odd = ["don't STOP's 12ab ''s", "İstanbul ΑΣ ΣΑΣ. x", "a<|endoftext|>b <|x|>", "éte ﬁn ①② ñ", "tab\tx\x0by\x1cz\x85q", "日本語 한국어 क्षि", "a\x00b \x7f", ""]
    for text in [*odd, *(t or "" for _, t in corpus)]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    long = spark.createDataFrame([(500, "ab " * 5000)], "doc_id long, text string")
    rows = packing.pack(docs.select("doc_id", "text").union(long)).collect()
    assert [r["length"] for r in sorted(rows, key=lambda r: r["piece"]) if r["doc_id"] == 500][:2] == [2048, 2048]
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY


@pytest.mark.parametrize("seed", range(5))
def test_packed_runs_equal_best_fit_piece_by_piece(seed):
    rng = random.Random(seed)
    sizes = sorted((rng.randint(1, 50) for _ in range(400)), reverse=True)
    bins = []
    for s in sizes:
        fit = min((i for i, free in enumerate(bins) if free >= s), key=lambda i: bins[i], default=None)
        if fit is None:
            bins.append(50 - s)
        else:
            bins[fit] -= s
    counts, free = Counter(sizes), defaultdict(lambda: 50)
    runs = sorted(packing.best_fit(counts, 50))
    for i, (length, first, sequence, offset, each) in enumerate(runs):
        upto = runs[i + 1][1] if i + 1 < len(runs) and runs[i + 1][0] == length else counts[length]
        for k in range(upto - first):
            free[sequence + k // each] -= length
    assert sorted(free.values()) == sorted(bins)


def test_archives_round_trip_in_small_ranges(spark, tmp_path):
    rng = random.Random(2)
    html = [sentence(rng, rng.randint(0, 900)) for _ in range(40)] + [None, "", "é" * 60, "short", "short"]
    pages = [(i, f"http://x/{i}\r\nX: y", h) for i, h in enumerate(html)] + [(100 + i, None, html[i]) for i in range(5)] + [(None, "u", html[3])]
    written = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    rows = warc.read_archives(written, 997).collect()
    assert len(rows) == len(pages)
    text = {i: h or "" for i, _, h in pages}
    for r in rows:
        own = text[r["page_id"]].encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(own), hashlib.sha256(own).hexdigest())
        again = r["page_id"] is not None and r["page_id"] >= 100 and len(own) >= 100
        assert (r["record_type"], r["refers_to"]) == (("revisit", r["page_id"] - 100) if again else ("response", None))
        assert again or r["html"].encode() == own


def test_archives_of_other_programs(spark, tmp_path):
    html = "<p>caf\u00e9</p>".encode("latin-1")
    sha1 = base64.b32encode(hashlib.sha1(html).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=ISO-8859-1\r\n"
    chunks = b"%x\r\n%s\r\n0\r\n\r\n" % (len(html), html)
    message = "application/http; msgtype="
    records = [  # made up for the test
        ("warcinfo", "application/warc-fields", "", b"software: other\r\n"),
        ("request", f"{message}request", "WARC-Target-URI: http://x/\r\n", b"GET / HTTP/1.1\r\nHost: x\r\n\r\n"),
        ("response", f"{message}response", f"WARC-Target-URI: http://x/\r\nWARC-Payload-Digest: sha1:{sha1}\r\n", http + b"\r\n" + html),
        ("response", f"{message}response", f"warc-target-uri:http://y/\r\nWARC-Payload-Digest: sha1:{sha1}\r\n", http + b"Transfer-Encoding: chunked\r\n\r\n" + chunks),
        ("revisit", f"{message}response", f"WARC-Target-URI: http://z/\r\nWARC-Payload-Digest: sha1:{sha1}\r\n", http + b"\r\n"),
    ]
    data = b"".join(gzip.compress(f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Type: {content}\r\n{more}Content-Length: {len(block)}\r\n\r\n".encode()
                                  + block + b"\r\n\r\n") for kind, content, more, block in records)
    (tmp_path / "other.warc.gz").write_bytes(data)
    archive = spark.createDataFrame([(f"file://{tmp_path}/other.warc.gz", len(data))], "file string, size long")
    rows = {(r["record_type"], r["url"]): r for r in warc.read_archives(archive).collect()}
    assert set(rows) == {("warcinfo", None), ("request", "http://x/"), ("response", "http://x/"), ("response", "http://y/"), ("revisit", "http://z/")}
    for url in ("http://x/", "http://y/"):
        r = rows["response", url]
        assert (r["page_id"], r["payload_bytes"], r["payload_digest"], r["html"]) == (None, len(html), f"sha1:{sha1}", "<p>café</p>")
    assert rows["revisit", "http://z/"]["payload_bytes"] is None and rows["request", "http://x/"]["html"] is None


def test_a_magic_number_inside_a_record_is_no_record():
    inner = warc._record(1, "u", "d", b"x" * 200, "0", None)
    data = b"\x1f\x8b\x08 noise" + inner + inner
    assert [sum(1 for _ in warc.members(io.BytesIO(data), a, b)) for a, b in ((0, 5), (5, 40), (0, len(data)))] == [0, 1, 2]


@pytest.fixture
def nested(tmp_path):
    """Five records, of which the third holds an archive as it is."""
    pack = lambda i, body: warc._record(i, "u", "d", body, hashlib.sha256(body).hexdigest(), None)
    inner = b"".join(pack(100 + i, b"x%d" % i * 300) for i in range(40))
    head = warc._record(3, "u", "d", inner, hashlib.sha256(inner).hexdigest(), None)
    plain = zlib.compressobj(0, zlib.DEFLATED, 31)
    outer = plain.compress(gzip.decompress(head)) + plain.flush()
    assert inner[:200] in outer
    return tmp_path / "nested.warc.gz", [pack(1, b"a" * 500), pack(2, b"b" * 500), outer, pack(4, b"d" * 500), pack(5, b"")]


def listed(spark, path, data):
    path.write_bytes(data)
    return spark.createDataFrame([(f"file://{path}", len(data))], "file string, size long")


@pytest.mark.parametrize("step", [300, 2000, 1 << 20])
def test_archives_inside_a_record_are_part_of_it(spark, nested, step):
    path, records = nested
    archive = listed(spark, path, b"".join(records))
    assert sorted(r["page_id"] for r in warc.read_archives(archive, step).collect()) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("step", [300, 1 << 20])
@pytest.mark.parametrize("place", [2, 12, 150, -3])
def test_a_damaged_record_stops_the_job(spark, nested, step, place):
    path, records = nested
    bad = bytearray(records[1])
    bad[place] ^= 0x55
    archive = listed(spark, path, records[0] + bytes(bad) + b"".join(records[2:]))
    with pytest.raises(Exception, match="no sound record at byte"):
        warc.read_archives(archive, step).collect()


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(40))
    rows = [(i, make("aeioutn" if i % 2 else "bdgklrz"), "v" if i % 2 else "c") for i in range(80)]
    docs = spark.createDataFrame([*rows, (90, None, None), (91, "12 !", "v")], "doc_id long, text string, lang string")
    known = language.profiles(docs.where("doc_id < 60"))
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, known).collect()}
    assert all(got[i] == lang for i, _, lang in rows) and got[90] == got[91] == "und"
    assert language.in_known_language(docs, known).count() == 80


def test_texts_in_languages_without_a_profile_go(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text", "lang")
    foreign = [  # Polish, Finnish and Turkish: the opening of the Universal Declaration of Human Rights
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem i powinni postępować wobec innych w duchu braterstwa.",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.",
        "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler ve birbirlerine karşı kardeşlik zihniyeti ile hareket etmelidirler.",
    ]
    short = [(-10, "Thank you", "en"), (-11, "The end of the story.", "en")]
    both = docs.union(spark.createDataFrame([*((-1 - i, t, None) for i, t in enumerate(foreign)), *short], "doc_id long, text string, lang string"))
    kept = language.in_known_language(both, language.profiles(docs))
    assert {r["doc_id"] for r in kept.where("doc_id < 0").collect()} == {-10, -11}
    assert kept.where("doc_id >= 0").count() == docs.where("doc_id >= 0 and text rlike '[a-zA-Z]'").count()


def test_model_counts_and_probabilities(spark, docs, corpus):
    model = kneser_ney.train(docs)
    words = [(t or "").split() + ["</s>"] for _, t in corpus]
    counts = Counter(w for own in words for w in own)
    total = sum(counts.values())
    want = sorted(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own) for own in words)
    assert [r["base_score"] for r in kneser_ney.score(docs, model).orderBy("base_score").collect()] == pytest.approx(want)
    # The probabilities of all words that may follow a context, and of a new one, sum to 1.
    every, _ = word_hashes(pa.array([" ".join(w for w in counts if w != "</s>")]), UNSPACED)
    every = np.concatenate([every, [kneser_ney.END, np.uint64(12345)]]).astype(np.uint64)
    for context in every[:3]:
        both = np.stack([np.full(len(every), context), every], axis=1).ravel()
        logs = model.logs(both, np.arange(0, len(both) + 1, 2))[2][1::2]
        assert (10**logs).sum() == pytest.approx(1, abs=1e-3)


def test_license_phrases_and_templates(spark):
    texts = ["x Under the MIT  License. Under the\nMIT license", "Apache License, Version 2.0",
             "You can redistribute this and or\n// modify it under the terms of\n// the GNU General Public License", "under the license of mit", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert (rows[0]["n_base"], rows[0]["first_word"], rows[0]["last_word"], rows[0]["n_words"], rows[0]["base_labels"]) == (2, 1, 5, 9, "mit")
    assert rows[1]["base_labels"] == "apache-2" and rows[2]["labels"] == "gpl" and rows[2]["base_labels"] == ""
    assert rows[3]["labels"] == "" and rows[4]["n_words"] == 0 and rows[4]["first_word"] is None


def test_every_license_notice_has_its_place(spark):
    notice = "Redistribution and use in source and binary forms, with or without modification, are permitted."
    n = len(licenses.words_of(notice))
    texts = [f"{notice} " * 5, f"one two {notice} three {notice.replace('binary ', '')} Under the MIT license", "none"]
    scanned = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = sorted(tuple(r)[:4] for r in licenses.license_blocks(scanned).collect())
    assert [r[:3] for r in rows] == [*((0, "bsd", i * n) for i in range(5)), (1, "bsd", 2), (1, "bsd", n + 3), (1, "mit", 2 * n + 2)]
    assert [r[3] for r in rows] == [*(i * n + n - 1 for i in range(5)), n + 1, 2 * n + 1, 2 * n + 5]


def test_template_search_equals_all_stretches():
    rng = random.Random(6)
    for _ in range(200):
        t = licenses.Template("a b c d e f g h i j", "x", {b"a": 9, b"b": 5})
        words = [rng.choice("abcdefghijklmnop").encode() for _ in range(rng.randint(0, 60))]
        best = max((len(t.words.intersection(words[i : i + t.reach])) for i in range(len(words) or 1)), default=0)
        assert (t.best(words) >= t.least) == (best >= t.least)


def test_repeated_passages_match_all_windows(docs, corpus):
    seen = defaultdict(set)
    split = [(i, t, (t or "").split()) for i, t in corpus]
    for i, t, words in split:
        for k in range(len(words) - 49):
            seen[tuple(words[k : k + 50])].add((i, t))
    want = set()
    for i, _, words in split:
        at = [k for k in range(len(words) - 49) if len(seen[tuple(words[k : k + 50])]) > 1]
        for k in at:
            if k - 1 not in at:
                last = next(x for x in range(k, len(words)) if x + 1 not in at)
                want.add((i, k, last + 49))
    got = {(r["doc_id"], r["first_word"], r["last_word"]) for r in repeats.repeated_passages(docs).collect()}
    assert got == want and {90, 91, 92, 93} <= {i for i, _, _ in got}


def test_neighbours_are_compared_across_parts_and_batches(spark):
    rng, settings = random.Random(9), {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for runs in (2, 12, 60):  # very frequent ones fill several of the eight parts
            rows = [(rng.randrange(runs), rng.choice((1, 1, 1, 2, 3, rng.randrange(99))), rng.randrange(9), n) for n in range(90)]
            texts = defaultdict(set)
            for gram, key, _, _ in rows:
                texts[gram].add(key)
            rows += [(900, 5, at, 0) for at in range(20)]  # only in one text
            got = {tuple(r) for r in repeats.matching(spark.createDataFrame(rows, "gram long, key long, at int, tie int")).collect()}
            assert got == {(key, at) for gram, key, at, _ in rows if len(texts[gram]) > 1}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_toxic_terms_are_learned_and_misspellings_met(spark):
    rng = random.Random(8)
    rows = [(i, f"{sentence(rng, 20)} {'grobnik' if i % 4 == 0 else sentence(rng, 1)} {sentence(rng, 20)}") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int")
    docs = spark.createDataFrame([*rows, (300, "you gro8nik and grobnk"), (301, 'he wrote "grobnik" there'), (302, None)], "doc_id long, text string")
    terms, shares = toxicity.learn(docs, labels)
    assert "grobnik$" in terms
    got = {r["doc_id"]: r for r in toxicity.score(docs, terms, shares).collect()}
    assert all((got[i]["score"] >= 0.7) == (i % 4 == 0) for i in range(160, 200))
    assert [got[i]["kind"] for i in (300, 301, 302)] == [3, 1, 0]


def test_insults_after_a_set_word_are_learned_and_copies_are_not(spark):
    rng = random.Random(12)
    copied = "plenty " + sentence(rng, 12) + " passage"
    rows = [(i, f"{sentence(rng, 20)} you zorkwit {sentence(rng, 20)} {copied}") for i in range(60)] + [(i, sentence(rng, 40)) for i in range(60, 120)]
    labels = spark.createDataFrame([(i, int(i < 60)) for i, _ in rows], "doc_id long, toxic int")
    terms, _ = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    assert any(t.startswith("zork") for t in terms) and not any(t.startswith(("plen", "pass")) for t in terms)


def test_quotations_of_any_length():
    lexicon = toxicity.Lexicon(["moron$"])
    long = "word " * 40
    quoted = [f'He said "{long}moron {long}end" to me.', f"„{long}moron {long}end“, he said.", f"« {long}moron {long}»", 'A 5" pipe, and "a moron".', 'Er sagte „moron" dazu.']
    abuse = ['The "first" moron and "second" word', "“One” moron “two”", 'An "open end, moron']
    assert [toxicity.document_kind(lexicon, t) for t in quoted] == [1] * 5
    assert [toxicity.document_kind(lexicon, t) for t in abuse] == [4] * 3


def test_lexicon_accepts_exactly_one_edit():
    rng = random.Random(9)
    terms = ["abcabc", "bcade", "cabba"]

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        return row[-1]

    lexicon = toxicity.Lexicon([f"{t}$" for t in terms])
    words = ["".join(rng.choice("abcde") for _ in range(rng.randint(3, 7))) for _ in range(3000)] + terms
    assert all(lexicon.kind(w) == max(0, 2 - min(distance(w, t) for t in terms)) for w in words)


def test_benchmark_passages_copied_and_paraphrased(spark, docs):
    rng = random.Random(10)
    items = [(i, f"{sentence(rng, 30)}. The answer is {sentence(rng, 4)}.") for i in range(30)] + [(40, None), (41, "too short")]
    changed = items[1][1].split()
    changed[3:25:4] = [sentence(rng, 1) for _ in changed[3:25:4]]
    planted = [(200, f"{sentence(rng, 90)} {items[0][1].upper()} {sentence(rng, 50)}"), (201, f"{sentence(rng, 33)} {' '.join(changed)}")]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_leaks(table, benchmark).collect()}
    assert got == {(200, 0), (201, 1)}
    assert decontaminate.without_leaks(table, benchmark).count() == table.count() - 2


def test_short_benchmark_passages_among_rare_words(spark):
    common = [f"common{i}" for i in range(8)]
    item = " ".join(common)
    rare = lambda i: " ".join(f"rare{i}x{j}" for j in range(70))
    texts = [(i, f"{' '.join(reversed(common))} {rare(i)}") for i in range(50)] + [(100, f"{rare(100)} {item} {rare(101)}")]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontaminate.benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["overlap"]) for r in found] == [(100, 1, 1.0)]


def test_empty_tables_give_empty_results(spark, nothing):
    benchmark = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        set_join.near_duplicates(nothing), exact_dedup.exact_duplicates(nothing), packing.pack(nothing), repeats.repeated_passages(nothing),
        licenses.scan_licenses(nothing), language.identify(nothing, language.profiles(nothing)), kneser_ney.score(nothing, kneser_ney.train(nothing)),
        toxicity.score(nothing, *toxicity.learn(nothing, labels)), decontaminate.benchmark_leaks(nothing, benchmark),
        decontaminate.benchmark_leaks(nothing, benchmark.where("item_id = 0")),
        warc.read_archives(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), warc.archive_folder(spark))),
    ]
    assert [df.count() for df in results] == [0] * len(results)
