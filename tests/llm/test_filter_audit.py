"""What filters remove in every order equals removing them one after another."""

import re
from collections import Counter, defaultdict
from itertools import permutations

from centrum.llm import filter_audit, queries


def apply_in_all_orders(docs, labels):
    """Rows of (part, order, step, ...) by applying each order to the documents."""
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    parts = defaultdict(list)
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": doc_id is not None and first[text] < doc_id}
        parts[lang or ""].append((doc_id, "".join(f for f in "ABCDE" if fails[f])))
    rows = []
    for part, members in parts.items():
        mine, shapley = [], Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                removed = [m for m in left if name in m[1]]
                left = [m for m in left if name not in m[1]]
                failing = sum(name in f for _, f in members)
                shapley[name] += len(removed)
                mine.append(("".join(order), step, len(left), len(removed), failing - len(removed),
                             sum(f == name for _, f in members), sum(i in good for i, _ in removed),
                             sum(i in toxic for i, _ in removed)))
        rows += [(part, *r, shapley[r[0][r[1] - 1]]) for r in mine]
    return sorted(rows)


COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
           "toxic_lost", "shapley"]


def test_small_and_odd_rows(spark):
    many = " ".join(f"w{i}" for i in range(200))
    docs = [(1, many, "en"), (2, many, "en"), (3, many, None), (4, many + " $", ""), (5, None, "en"),
            (6, "", "fr"), (7, many + "\x0b\r\n" + many, "fr"), (8, many.replace("w", "W"), "fr"),
            (9, "the " * 201, "en"), (10, "é" * 96 + "ABC D", "en"), (11, "é" * 96 + "ABC", "en"),
            (None, many, "en"), (2, many, "en"), (12, " \t" + many.replace(" ", "\x0c ") + "\x0b", "en"),
            (13, "x\x1cy " * 100, "en"), (14, "word " * 30_000 + "|", "en")]
    labels = [(1, 1, 0), (2, 1, 1), (5, None, 1), (7, 0, None), (9, 1, 0), (99, 1, 1)]
    # The clashing names are extra columns that the operator must not mistake for its own.
    table = spark.createDataFrame([(*d, "x", 1) for d in docs],
                                  "doc_id long, text string, lang string, hash string, bits int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit(table, marks)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == apply_in_all_orders(docs, labels)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(docs, labels).collect() == []
    one = spark.createDataFrame([(1, "a", "en")], docs.schema)
    assert filter_audit.audit(one, labels).count() == 600


def test_documents_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang").collect()
    labels = spark.read.parquet(f"{small}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    got = queries.filter_interactions(spark, small)
    assert [t for _, t in got.dtypes] == ["string", "string", "int"] + ["bigint"] * 7
    assert sorted(map(tuple, got.collect())) == apply_in_all_orders(docs, labels)
