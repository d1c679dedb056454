"""Corpus operators against brute force, on small made-up rows with nulls, empty and repeated texts."""

import gzip
import hashlib
import io
import math
import os
import random
import re
import zipfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from enrolkit.llm import archives, backoff, encoding, id_files, language, line_rules, near_copies, packing, passages, search, suffixes
from enrolkit.llm.files import new_folder

SCHEMA = "doc_id long, text string, lang string, source string, row string, key string, doc string"


def made_up(n=60, seed=1):
    """Random texts in two invented vocabularies, with copies, near copies, shared passages and odd rows."""
    pick = random.Random(seed)
    words = {lang: ["".join(pick.choice(letters) for _ in range(pick.randrange(2, 8))) for _ in range(300)] for lang, letters in (("xa", "abcdeé"), ("xb", "mnopqß"))}
    passage = " ".join(pick.choice(words["xa"]) for _ in range(20))
    rows = []
    for i in range(n):
        lang = "xa" if i % 2 else "xb"
        text = [pick.choice(words[lang]) for _ in range(pick.randrange(1, 120))]
        if i % 5 == 0:
            text[len(text) // 2 : len(text) // 2] = [passage]
        rows.append((i, " ".join(text) + "\n" + pick.choice(["a b c", "end"]), lang, f"s{i % 3}"))
    long = rows[3][1] + " " + " ".join(pick.choice(words["xa"]) for _ in range(200))
    rows += [(100, long, "xa", "s0"), (101, long.replace(" ", "  ", 1), "xa", "s1"), (102, long + " more", None, None), (103, None, "xa", "s1"), (104, "", None, "s1"), (105, "?! 12", "xb", "s2"), (106, "same same " * 40, "xa", "s2")]
    return [(*r, "clash", "clash", "clash") for r in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_languages_are_told_apart(docs, empty):
    found = {r.doc_id: r for r in language.identify(docs, language.learn_profiles(docs.where("doc_id % 4 < 2"))).collect()}
    assert all(found[i].lang_pred == ("xa" if i % 2 else "xb") for i in range(60) if i % 5)
    assert {found[i].lang_pred for i in (103, 104, 105)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language.identify(docs, language.learn_profiles(empty)).collect()} == {"und"}
    assert language.identify(empty, language.learn_profiles(docs)).count() == 0


def test_only_documents_in_no_known_language_go(spark):
    rows = [(i, "plain words of a text", "en") for i in range(9)] + [(10, "some plain words", None), (11, "привет мир", None), (12, "12 ?!", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == dict.fromkeys([*range(9), 10], "en")
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, unlabelled, "").collect()} == {*range(9), 10, 11}


def test_repeated_words_are_those_of_repeated_windows():
    pick = random.Random(3)
    for _ in range(300):
        words = [pick.choice([b"a", b"b", b"c"]) for _ in range(pick.randrange(0, 30))]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert line_rules.repeated_words(words) == len(covered)


def test_lines_common_to_a_host_go_and_depleted_documents_too(spark, empty):
    own = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(8)]
    notice = "All  RIGHTS reserved by the owner of this page of the host"
    rows = [(i, f"{own[i]}\n{notice if i % 2 else notice.lower()}", "h") for i in range(6)]
    rows += [(6, f"{notice}\nw", "h"), (7, f"{own[7]}\n{notice}", "other"), (8, None, None)] + [(9, own[6], "h")] * 9
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("row", F.lit(1))
    kept = {r.doc_id: r.text for r in line_rules.clean(docs, max_docs=5).collect()}
    assert kept == {i: own[i] for i in range(6)} | {7: rows[7][1], 9: own[6]}
    found = {r.doc_id: r for r in line_rules.quality(docs, max_docs=5).collect()}
    assert found[6].kept is False and found[6].base_failed is False and found[8].base_failed is True
    assert line_rules.clean(empty).count() == line_rules.quality(empty).count() == 0


def test_common_lines_are_judged_by_their_share_of_the_host(spark):
    """A made-up notice in a tenth of a small host's documents goes; a short line in a fiftieth of a large one's stays."""
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(20)), *x) for i, x in enumerate([("small", 10, "a notice")] * 400 + [("large", 50, "yes.")] * 6000)]
    docs = spark.createDataFrame([(i, f"{text}\n{line}" if i % every == 0 else text, host) for i, text, host, every, line in rows], "doc_id long, text string, source string")
    removed = {r.doc_id for r in line_rules.quality(docs).collect() if r.n_lines_removed}
    assert removed == set(range(0, 400, 10))


def test_near_copies_are_not_boilerplate(spark):
    """200 made-up near copies of a text of several lines survive; a notice in them and in all other documents goes."""
    lines, notice = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(8)], "all rights reserved by the owner of this page"
    copies = [[x.replace(f"w{k}x{i % 30}", f"v{i}") if k == i % 8 else x for k, x in enumerate(lines)] for i in range(200)]
    others = [[" ".join(f"o{i}x{j}" for j in range(30))] for i in range(150)]
    docs = spark.createDataFrame([(i, "\n".join([*x, notice]), "h") for i, x in enumerate(copies + others)], "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in line_rules.clean(docs).collect()} == {i: "\n".join(x) for i, x in enumerate(copies + others)}
    assert all(r.kept and r.n_lines_removed == 1 for r in line_rules.quality(docs).collect())


def test_near_copies_that_share_few_lines_count_as_one(spark):
    """100 made-up near copies have only two of ten lines in common word for word; they keep both."""
    lines = [" ".join(f"w{i}x{j}" for j in range(100)) for i in range(10)]
    copies = [[x if k < 2 else x.replace(f"w{k}x50", f"v{i}") for k, x in enumerate(lines)] for i in range(100)]
    others = [[" ".join(f"o{i}x{j}" for j in range(30))] for i in range(60)]
    docs = spark.createDataFrame([(i, "\n".join(x), "h") for i, x in enumerate(copies + others)], "doc_id long, text string, source string")
    assert all(r.kept and r.n_lines_removed == 0 for r in line_rules.quality(docs).collect())


def test_near_copies_count_once_in_the_size_of_their_host(spark):
    """A made-up notice in all 60 ordinary documents goes, though 1,500 near copies of another text are in the host."""
    lines, notice = [" ".join(f"w{i}x{j}e" for j in range(20)) for i in range(8)], "all rights reserved by the owner of this page"
    copies = [[x.replace(f"w{k}x{i % 20}e", f"v{i}") if k == i % 8 else x for k, x in enumerate(lines)] for i in range(1500)]
    others = [[" ".join(f"o{i}x{j}" for j in range(30)), notice] for i in range(60)]
    docs = spark.createDataFrame([(i, "\n".join(x), "h") for i, x in enumerate(copies + others)], "doc_id long, text string, source string")
    assert {r.doc_id for r in line_rules.quality(docs).collect() if r.n_lines_removed} == set(range(1500, 1560))


def test_document_statistics_match_their_definition(docs, rows):
    want = {}
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) for r in line_rules.quality(docs).collect()} == want


def test_near_copies_form_groups(spark, docs, empty):
    found = {r.doc_id: r.group_id for r in near_copies.near_duplicates(docs).collect()}
    assert found[100] == found[101] == found[102] == 100
    assert [found[i] for i in (103, 104)] == [103, 104]
    assert sum(1 for k, v in found.items() if k != v) == 2
    assert near_copies.keep_first(docs).columns == docs.columns
    assert near_copies.near_duplicates(empty).count() == 0


def test_no_link_is_lost_in_a_large_group(spark, monkeypatch):
    """Made-up variants of one text, most of them just below or above the asked similarity to each other."""
    pick = random.Random(8)
    text, variants = [f"w{i}" for i in range(300)], []
    for i in range(400):
        words = list(text)
        for at in pick.sample(range(300), pick.randrange(3, 6)):
            words[at] = f"v{i}x{at}"
        variants.append(" ".join(words))
    codes, root = [near_copies.codes_of(x) for x in variants], list(range(400))
    for i in range(400):
        for j in range(i):
            if root[i] != root[j] and near_copies.similar(codes[i], codes[j], near_copies.SIMILARITY):
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    docs = spark.createDataFrame(list(enumerate(variants)), "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in near_copies.near_duplicates(docs).collect()} == dict(enumerate(root))
    monkeypatch.setattr(near_copies, "BLOCK_CHARS", 50_000)
    monkeypatch.setattr(near_copies, "PART_CHARS", 200_000)
    assert {r.doc_id: r.group_id for r in near_copies.near_duplicates(docs).collect()} == dict(enumerate(root))


def test_alignment_counts_edits():
    pick = random.Random(5)
    for _ in range(300):
        a, b = ([pick.randrange(4) for _ in range(pick.randrange(12))] for _ in range(2))
        common = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                common[i + 1][j + 1] = common[i][j] + 1 if x == y else max(common[i][j + 1], common[i + 1][j])
        edits = len(a) + len(b) - 2 * common[-1][-1]
        assert near_copies.edits_within(a, b, 24) == edits
        assert near_copies.edits_within(a, b, edits - 1) is None if edits else True


def test_suffixes_are_sorted_with_their_shared_lengths(monkeypatch):
    pick = random.Random(6)
    for block in (5, 64, 1 << 20):
        monkeypatch.setattr(suffixes, "BLOCK", block)
        for _ in range(20):
            strings = [bytes(pick.choice(b"abc") for _ in range(pick.randrange(12))) for _ in range(pick.randrange(1, 15))]
            lengths = np.array([len(x) for x in strings])
            files = suffixes.sorted_suffixes(np.frombuffer(b"".join(strings), np.uint8), np.cumsum(lengths), lengths)
            want = sorted((s[len(s) - n :], i, n) for i, s in enumerate(strings) for n in range(len(s) + 1))
            got = [(c >> 8, c & 255, s, b) for _, (b, s, c) in ((0, x) for _, cols in files.blocks("symbol", "shared", "suffix") for x in zip(*(c.tolist() for c in cols), strict=True))]
            assert [(i, n) for i, n, *_ in got] == [(i, n) for _, i, n in want]
            shared = [0] + [len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(want, want[1:], strict=False)]
            assert [s for *_, s, _ in got] == shared


def test_passages_of_earlier_documents_are_removed(spark, rows, docs, empty):
    extra = [(None, rows[5][1]), (5, rows[5][1]), (7, rows[100 - 40][1])]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    texts = sorted(((i if i is not None else -1, t or "") for i, t in [(r[0], r[1]) for r in rows] + extra), key=lambda x: x[0])
    first, want = {}, []
    for i, text in texts:
        data = text.encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p : p + 50], i)
    for i, text in texts:
        data, gone = text.encode(), set()
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < i:
                gone |= set(range(p, p + 50))
        left = bytes(c for p, c in enumerate(data) if p not in gone)
        want.append((i, len(data), len(gone), sum(p - 1 not in gone for p in gone), hashlib.sha256(left).hexdigest()))
    found = [(-1 if r[0] is None else r[0], *r[1:]) for r in passages.repeated_bytes(both).collect()]
    assert sorted(found) == sorted(want)
    assert any(x[2] for x in want)
    assert passages.without_repeats(docs).columns == docs.columns
    assert passages.repeated_bytes(empty).count() == 0


def test_packing_places_every_token_once(docs, rows, empty):
    path = tokenizer("byte_bpe_50k.json")
    encoder = packing.encoder(path)
    for shares in (None, {"s0": 3.0, "s1": 1.0}):
        pieces = packing.pack(docs, path, shares=shares, sequence=64, window=256).collect()
        by_doc, by_sequence = {}, {}
        for p in pieces:
            by_doc.setdefault(p.doc_id, []).append((p.start, p.ids))
            by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
        for r in rows:
            assert b"".join(x for _, x in sorted(by_doc[r[0]])) == encoder.encode([r[1] or ""])[0] + bytes(4)
        assert all(sum(n for _, n in x) == 64 for k, x in by_sequence.items() if k != max(by_sequence))
        assert all(a + n == b for x in by_sequence.values() for (a, n), (b, _) in zip(sorted(x), sorted(x)[1:], strict=False))
    assert packing.pack(empty, path).count() == 0


def test_small_sources_keep_their_proportions(spark, monkeypatch):
    """Made-up documents of one large and eleven small sources, one of them null, with a single large queue."""
    monkeypatch.setattr(packing, "MAX_QUEUES", 1)
    monkeypatch.setattr(packing, "CELL", 1000)
    names = ["big"] * 400 + [None if s == 10 else f"s{s}" for s in range(11) for _ in range(40)]
    docs = spark.createDataFrame([(i, "one two three four five six seven eight nine", s) for i, s in enumerate(names)], "doc_id long, text string, source string").coalesce(1)

    def served(shares, windows):
        pieces = packing.pack(docs, tokenizer("byte_bpe_50k.json"), shares=shares, sequence=64, window=256).collect()
        places = [p.sequence_id * 64 + p.offset + k for p in pieces for k in range(p.length)]
        assert sorted(places) == list(range(len(places)))
        early = Counter()
        for p in pieces:
            early[names[p.doc_id]] += p.length * (p.sequence_id < 4 * windows)
        return early, len(places) / len(names)

    early, size = served(None, 16)
    assert all(abs(early[s] / size - 40 * 16 * 256 / size / len(names)) < 3 for s in set(names) - {"big"})
    early, _ = served({"s7": 1.0, "big": 1.0}, 1)
    assert abs(early["s7"] - early["big"]) <= 2 and not early["s1"]


def test_windows_hold_the_target_proportions():
    sizes = {"a": 70_000, "b": 29_000, "c": 999, "d": 1}
    plan, served = packing.turns(sizes, None, 1000), {}
    for queue, found in plan.items():
        for turn in found:
            for _, n, place in turn.runs(0, sizes[queue], 1000):
                served[queue, place // 1000] = served.get((queue, place // 1000), 0) + n
    assert {q: sum(n for (x, _), n in served.items() if x == q) for q in sizes} == sizes
    assert all(abs(served["a", w] - 700) <= 2 and abs(served["b", w] - 290) <= 2 for w in range(1, 99))


@pytest.mark.parametrize("kind", ["byte", "bit"])
def test_id_files_return_what_was_written(spark, docs, rows, empty, kind):
    path = tokenizer("word_bpe_49k.json")
    files = id_files.write_ids(docs, path, 1, new_folder(spark, "ids-test"), kind)
    start, encoder = 0, packing.encoder(path)
    found = {r.doc_id: r for r in id_files.read_ids(files).collect()}
    for r in sorted(rows):
        ids = encoder.encode([r[1] or ""])[0] + (1).to_bytes(4, "little")
        assert (found[r[0]].start, found[r[0]].n_tokens, found[r[0]].ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert id_files.read_ids(id_files.write_ids(empty, path, 1, new_folder(spark, "ids-test"))).count() == 0


def test_blocks_of_an_id_file_can_be_read_alone():
    for kind in ("byte", "bit"):
        out, ids = pa.BufferOutputStream(), np.arange(1000, dtype="<u4") * 77
        writer = id_files.Writer(out, kind, block=64)
        for part in np.split(ids, [0, 10, 500, 501]):
            writer.add(None, part.tobytes())
        writer.finish()
        reader = id_files.Reader(pa.BufferReader(out.getvalue()))
        assert (reader.read_block(3) == ids[192:256]).all()
        assert [n for _, n, parts in reader.documents() if sum(map(len, parts)) == n] == [0, 10, 490, 1, 499]


def test_archives_return_pages_and_revisits(spark):
    rows = [(1, "http://a/é x", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 9000), (None, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in archives.read_archives(archives.write_archives(pages, new_folder(spark, "archives-test"))).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in found.items()} == {
        1: ("revisit", 2, 4), 2: ("response", None, 4), 3: ("revisit", 4, 0), 4: ("response", None, 0), 5: ("response", None, 18000), None: ("response", None, 4)
    }
    assert found[5].payload.decode() == "é" * 9000 and found[1].payload_digest == found[2].payload_digest
    # repeated rows, and columns named like those used inside
    twice = pages.union(pages).withColumns({c: F.lit("clash") for c in ("key", "row", "digest", "holder", "refers_to")})
    packages = archives.write_archives(twice, new_folder(spark, "archives-test"))
    kinds = Counter((r.page_id, r.record_type, r.refers_to) for r in archives.read_archives(packages).collect())
    assert kinds == {(k, r.record_type, r.refers_to): 2 for k, r in found.items()}
    headers = []
    for r in packages.collect():
        with open(r.path.removeprefix("file://"), "rb") as file:
            headers += [archives.parse(x)[0] for x in archives.records(pa.PythonFile(file))]
    names = {h["WARC-Record-ID"]: h["WARC-Type"] for h in headers}
    assert len(names) == len(headers) == 12
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", h["WARC-Date"]) for h in headers)
    assert {names[h["WARC-Refers-To"]] for h in headers if "WARC-Refers-To" in h} == {"response"}
    assert archives.read_archives(archives.write_archives(pages.limit(0), new_folder(spark, "archives-test"))).count() == 0


def test_members_are_found_in_large_file_directories(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
        package.writestr("stored", gzip.compress(b"text") * 3)
    file = pa.BufferReader(out.getvalue())
    (name, (at, size)), *others = archives.members(file).items()
    assert name == "stored" and not others and gzip.decompress(file.read_at(size, at)) == b"text" * 3


def test_encoded_texts_decode_to_their_tokens(docs, rows):
    found = {r.doc_id: r for r in encoding.encode_texts(docs, tokenizer("word_bpe_49k.json")).collect()}
    library = packing.encoder(tokenizer("word_bpe_49k.json")).tokenizer
    for r in rows:
        ids = library.encode(r[1] or "", add_special_tokens=False).ids
        assert found[r[0]].ids == ids and found[r[0]].decoded == library.decode(ids, skip_special_tokens=False)


def test_backoff_scores_equal_a_plain_count(docs, rows, empty):
    texts = {r[0]: (r[1] or "").lower().split() for r in rows}
    own = {i: Counter(tuple(w[j - n : j]) for n in (1, 2, 3) for j in range(n, len(w) + 1)) for i, w in texts.items()}
    total, n_words = sum(own.values(), Counter()), sum(map(len, texts.values()))
    found = {r.doc_id: r for r in backoff.score(docs).collect()}
    for i, words in texts.items():
        want = 0.0
        for j in range(1, len(words) + 1):
            for back, n in enumerate(range(min(3, j), 0, -1)):
                gram = tuple(words[j - n : j])
                count = total[gram] - own[i][gram]
                if n == 1 or count:
                    context = total[gram[:-1]] - own[i][gram[:-1]] if n > 1 else n_words - len(words)
                    want += back * math.log(0.4) + math.log(max(count, 0.5) / context)
                    break
        assert found[i].log_score == pytest.approx(want)
    assert backoff.score(empty).count() == 0


def test_search_equals_scoring_every_document(docs, rows, empty):
    texts = {r[0]: (r[1] or "").lower().split() for r in rows}
    n, mean = len(texts), sum(map(len, texts.values())) / len(texts)
    df = Counter(w for x in texts.values() for w in set(x))
    found = search.top_k(docs, docs.where("doc_id % 10 = 3"), k=5).collect()
    for query in {r[0] for r in rows if r[0] % 10 == 3}:
        scores = []
        for i, words in texts.items():
            tf = Counter(words)
            value = sum(math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * tf[t] * 2.2 / (tf[t] + 1.2 * (0.25 + 0.75 * len(words) / mean)) for t in set(texts[query]) if tf[t])
            scores += [(-value, i)] if value else []
        got = sorted((r["rank"], r.doc_id, r.score) for r in found if r.query_id == query)
        assert [s for *_, s in got] == pytest.approx([-s for s, _ in sorted(scores)[:5]], abs=1e-3)
    assert search.top_k(empty, docs).count() == search.top_k(docs, empty).count() == 0
