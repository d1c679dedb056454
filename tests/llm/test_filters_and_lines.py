"""Filter audit, common lines and fill-in-the-middle texts against brute force, on made-up rows with odd ones."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrolkit.llm import common_lines, filter_audit, infilling

# Columns that the operators don't use carry names that they might use inside.
SCHEMA = "doc_id long, text string, lang string, failed string, n string, part string, line string, output string"


def made_up():
    pick = random.Random(5)
    shared = ["Terms of use", "  terms OF use\t", "Ünder Ärzten", "home | about", "x"]
    rows = []
    for i in range(80):
        lines = []
        for _ in range(pick.randrange(1, 9)):
            words = ["".join(pick.choice("abcdeA$é") for _ in range(pick.randrange(1, 7))) for _ in range(pick.choice([2, 9, 60]))]
            lines.append(pick.choice([" ".join(words), pick.choice(shared), "", "same " * 90]))
        rows.append((i, "\n".join(lines), pick.choice(["xa", "xb", None, ""])))
    rows += [(100 + i, rows[3][1], "xa") for i in range(20)]  # copies
    rows += [(200, None, "xa"), (201, "", None), (202, "", "xb"), (202, "", "xb"), (None, rows[3][1], "xa"), (None, "no id", None), (203, "a\r\nb\r\n", "xa")]
    rows += [(204, "<P> marks", "xa"), (205, "one " * 30_000 + "\nx" * 5_000, "xb"), (206, "𝄞" * 300 + "\u0085", "xb")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, *["clash"] * 5) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def failures(rows):
    """(part, id, letters of the failed filters) of every row."""
    out = []
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        failed += "C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        earlier = any((t or "") == text and j is not None and (i is None or j < i) for j, t, _ in rows)
        out.append((lang or "", i, failed + "E" * earlier))
    return out


def test_filter_audit_matches_every_order_run_in_turn(spark, docs, rows, empty):
    marks = {i: (i % 3 == 0, i % 5 == 0) for i, _, _ in rows if i is not None and i % 2}
    labels = [(i, int(good), int(toxic), "clash") for i, (good, toxic) in marks.items()] + [(1, 1, None, "clash"), (None, 1, 1, "clash"), (999, 1, 1, "clash")]
    marks[1] = (True, marks[1][1])
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int, part string")
    want = {}
    failed = failures(rows)
    for part in {p for p, _, _ in failed}:
        own = [(i, f) for p, i, f in failed if p == part]
        shares = Counter()
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shares[name] += len(gone)
                known = [marks.get(i, (False, False)) for i in gone]
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == name for _, f in own), sum(g for g, _ in known), sum(t for _, t in known)
                ]
        for (p, order, step), figures in want.items():
            if p == part:
                figures.append(shares[order[step - 1]])
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in filter_audit.audit(docs, labels).collect()}
    assert got == want
    assert filter_audit.audit(empty, labels).count() == 0
    assert filter_audit.audit(docs, labels.limit(0)).where("good_lost + toxic_lost > 0").count() == 0


def lines_left(rows, min_docs, min_chars):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    found = defaultdict(int)
    for _, text, _ in rows:
        for line in {key(x) for x in (text or "").split("\n")}:
            found[line] += 1
    out = []
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if found[key(x)] < min_docs or len(key(x)) < min_chars]
        out.append((i, len(lines), len(lines) - len(left), "\n".join(left)))
    return Counter(out)


@pytest.mark.parametrize("min_docs,min_chars", [(10, 1), (2, 5)])
def test_common_lines_go_everywhere(docs, rows, min_docs, min_chars):
    got = common_lines.drop_common_lines(docs, min_docs=min_docs, min_chars=min_chars).collect()
    assert Counter(map(tuple, got)) == lines_left(rows, min_docs, min_chars)


def test_common_lines_of_an_empty_table(spark, empty):
    assert common_lines.drop_common_lines(empty).count() == 0
    assert spark.sql("SHOW TABLES").where("tableName like 'line_run_%'").count() == 0


def test_line_index_counts_all_batches(spark):
    index = common_lines.LineIndex(spark, 3)
    batches = [[1, 2, 3], [1, 2, 4], [1, 5, 5], [1, 2, 6], [6, 7, 1], [7, 7, 8], [9]]
    for batch in batches:
        index.add(spark.createDataFrame([(x,) for x in batch], "line long"))
    assert len(index.runs()) == 3
    assert {r.line for r in index.common().collect()} == {1, 2, 7}
    index.remove()
    assert index.runs() == []


def test_rank_index_is_exact():
    pick = np.random.default_rng(2)
    for size, step in itertools.product([1, 2, 700, 20_000], [2, 12, 400, 50_000]):
        offsets = np.cumsum(pick.integers(0, step, size))
        index = infilling.RankIndex(offsets)
        assert (index.offsets(np.arange(size)) == offsets).all()
    assert len(infilling.RankIndex(np.arange(0, 900_000, 7)).starts) == 1


def test_infilling_matches_the_plain_rule_and_restores(docs, rows, empty):
    want = []
    for i, text, _ in rows:
        text = text or ""
        tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want.append((i, len(tokens), "plain", text, None, None, text))
        elif h[3] % 100 < 20:
            want.append((i, len(tokens), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle), text))
        else:
            want.append((i, len(tokens), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle), text))
    found = infilling.fill_in_middle(docs)
    assert Counter(map(tuple, found.withColumn("text", infilling.restored()).collect())) == Counter(want)
    assert {w[2] for w in want} == {"plain", "spm", "psm"}
    assert infilling.fill_in_middle(empty).count() == 0


def test_marks_that_cuts_could_form_are_restored(spark):
    texts = ["<P<S<M" * 5, "S><P" * 9, "<" * 40, ">P<S" * 11]
    docs = spark.createDataFrame([(i, texts[i % len(texts)]) for i in range(400)], "doc_id long, text string")
    found = infilling.fill_in_middle(docs, plain_pct=0, suffix_first_pct=50).withColumn("back", infilling.restored()).join(docs, "doc_id")
    assert found.where(F.col("back") != F.col("text")).count() == 0
