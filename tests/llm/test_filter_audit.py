import re
from collections import Counter
from itertools import permutations

from simprep.llm.filter_audit import COUNTS, TEXT_FILTERS, audit_orders, text_failures

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_failures(documents):
    """``{position: failed filters}``, one document at a time."""
    texts = [t or "" for _, t, _ in documents]
    failed = []
    for (name, _, _), text in zip(documents, texts, strict=True):
        words = WORD.findall(text)
        tests = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(t == text and other[0] < name for other, t in zip(documents, texts, strict=True)),
        }
        failed.append({f for f, fails in tests.items() if fails})
    return failed


def plain_audit(documents, labels):
    failed, marks = plain_failures(documents), {i: (q, t) for i, q, t in labels}
    rows = {}
    for part in {lang or "" for _, _, lang in documents}:
        inside = [(documents[i][0], failed[i]) for i in range(len(documents)) if (documents[i][2] or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            there = inside
            for step, name in enumerate(order, 1):
                removed = [d for d in there if name in d[1]]
                there = [d for d in there if name not in d[1]]
                fails = sum(name in f for _, f in inside)
                shapley[name] += len(removed)
                rows[part, "".join(order), step] = [
                    len(there),
                    len(removed),
                    fails - len(removed),
                    sum(f == {name} for _, f in inside),
                    sum(marks.get(d, (0, 0))[0] == 1 for d, _ in removed),
                    sum(marks.get(d, (0, 0))[1] == 1 for d, _ in removed),
                ]
        for (p, order, step), counts in rows.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return {key: tuple(counts) for key, counts in rows.items()}


def found(documents, labels):
    rows = audit_orders(text_failures(documents, labels), TEXT_FILTERS).collect()
    return {(r.part, r.filter_order, r.step): tuple(r[c] for c in (*COUNTS, "shapley")) for r in rows}


def test_counts_equal_plain_filters(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/odd/labels.parquet").dropna(subset=["doc_id"]).dropDuplicates(["doc_id"])
    rows = docs.dropna(subset=["doc_id"]).dropDuplicates(["doc_id"])
    plain = [(r.doc_id, r.text, r.lang) for r in rows.collect()]
    marks = [(r.doc_id, r.quality, r.toxic) for r in labels.collect()]
    got = found(rows, labels)
    assert got == plain_audit(plain, marks)
    assert len(got) == 600 * len({key[0] for key in got})


def test_copies_count_across_parts_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(120))
    rows = [(5, text, "en"), (2, text, "de"), (2, text, "de"), (7, text, "en"), (None, text, None), (9, text + " $", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(5, 1, None), (5, 0, 1), (7, None, None)], "doc_id long, quality int, toxic int")
    got = found(docs, labels)
    assert got["en", "EABCD", 1] == (0, 2, 0, 2, 1, 1, 240)
    assert got["de", "EABCD", 1] == (2, 0, 0, 0, 0, 0, 0)
    assert got["", "EDABC", 1] == (1, 1, 0, 1, 0, 0, 120)
    assert got["", "EDABC", 2] == (0, 1, 0, 1, 0, 0, 120)


def test_large_counts_stay_in_their_fields(spark):
    many = 1 << 61
    rows = [("en", 0, False, False, many), ("en", 1, True, True, many), ("en", 3, False, False, 1)]
    failures = spark.createDataFrame(rows, "part string, failed int, good boolean, toxic boolean, n long")
    got = {(r.filter_order, r.step): r for r in audit_orders(failures, "AB").collect()}
    assert got["AB", 1][3:9] == (many, many + 1, 0, many, many, many)
    assert got["AB", 2][3:9] == (many, 0, 1, 0, 0, 0)
    assert got["BA", 1][3:9] == (2 * many, 1, 0, 0, 0, 0)
    assert got["BA", 2].shapley == 2 * many + 1


def test_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = found(odd_documents, labels)
    assert {key[0] for key in got} == {"", "en", "de", "es", "fr"}
    assert found(odd_documents.limit(0), labels) == {}
    assert found(odd_documents, labels.limit(0)).keys() == got.keys()
