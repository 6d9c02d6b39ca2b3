"""The audit of filters against running them in every order, on documents made up for the tests."""

import random
import re
from itertools import permutations

from keyflow.llm.filter_audit import audit_filters, failure_cells

DOCS = "doc_id long, text string, lang string, good boolean, mask int"


def by_running(docs, labels):
    good, toxic = ({doc for doc, *flags in labels if flags[at] == 1 and doc is not None} for at in (0, 1))
    rows = []
    for doc, text, lang, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": doc is not None and any(other is not None and other < doc and (own or "") == text for other, own, *_ in docs)}
        rows.append((lang or "", doc, {name for name, fail in fails.items() if fail}))
    out = {}
    for part in {lang for lang, *_ in rows}:
        own, removals = [row for row in rows if row[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [row for row in left if name in row[2]]
                left = [row for row in left if name not in row[2]]
                removals[name] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in row[2] for row in own) - len(removed), sum(row[2] == {name} for row in own),
                    sum(row[1] in good for row in removed), sum(row[1] in toxic for row in removed)]
        for (lang, order, step), found in out.items():
            if lang == part:
                found.append(removals[order[step - 1]])
    return out


def test_audit_matches_running_the_filters(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "É" * 20 + "ABC"]
    for _ in range(60):
        text = " ".join(rng.choices(words[:rng.choice([60, 400])], k=rng.choice([30, 99, 100, 150])))
        texts.append(rng.choice([text, text.upper(), text + " #", "\t" + text + "\r\n"]))
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", "", None]), True, 3) for i in range(250)]
    docs += [(None, texts[5], "en", True, 3), (None, texts[5], "en", True, 3), docs[7], docs[0], (7, texts[9], "fr", True, 3)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 250, 2)] + [(4, 1, 1), (None, 1, 1), (9999, 1, 1)]
    cells = failure_cells(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {tuple(row)[:3]: list(row)[3:] for row in audit_filters(cells).collect()} == by_running(docs, labels)


def test_no_documents_give_no_rows(spark):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert audit_filters(failure_cells(spark.createDataFrame([], DOCS), labels)).count() == 0
    one = audit_filters(failure_cells(spark.createDataFrame([(1, None, None, True, 1)], DOCS), labels.limit(0)))
    assert one.count() == 600 and one.where("part = '' and removed <= 1 and good_lost = 0").count() == 600
