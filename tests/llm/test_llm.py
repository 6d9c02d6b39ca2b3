"""Operators on documents and vectors against brute force, on small rows made up for the tests."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from keyflow.llm.class_model import class_scores
from keyflow.llm.components import merge_labels
from keyflow.llm.mixing import mix, rake
from keyflow.llm.near_vectors import near_vectors
from keyflow.llm.packing import pack_sequences, plan_sequences
from keyflow.llm.quality import quality_scores
from keyflow.llm.repeats import remove_repeats
from keyflow.llm.sharding import interleave_shards
from keyflow.llm.simhash import near_copies
from keyflow.llm.token_files import pack_numbers, read_token_files, unpack_numbers, write_token_files
from keyflow.llm.token_ids import Encoder, tokenizer_path
from keyflow.llm.top_k import top_k
from keyflow.session import run_folder

RANDOM = random.Random(5)
WORDS = ["river", "hill", "Été", "日本", "run", "the", "of", "stone", "it's", "12"]


def prose(n):
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


PASSAGE = prose(40)
# Null, empty and blank texts, odd spaces, a long text, copies, near copies and a shared passage.
TEXTS = [None, "", "  \n\t ", "a  b\r\n c\x1c d\xa0e", "x" * 3000, prose(2500), PASSAGE, PASSAGE, PASSAGE + " more",
         *(prose(RANDOM.randrange(1, 40)) + PASSAGE[RANDOM.randrange(90):] + prose(9) for _ in range(30))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 7 == 0 else "en", f"s{i % 3}" if i % 5 else None, i, "extra", -1)
            for i, text in enumerate(TEXTS)]
    rows += [rows[6], rows[3]]  # repeated rows
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, ids string, part int").repartition(3)


def ids_of(text, end):
    return Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids + [end]


def test_numbers_round_trip():
    numbers = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 3, 4], np.uint32)
    for count in range(len(numbers) + 1):
        control, data = pack_numbers(numbers[:count])
        assert unpack_numbers(control, data, count).tolist() == numbers[:count].tolist()


def test_encoder_gives_the_ids_of_whole_texts():
    rng = random.Random(5)
    parts = ["a", "The", "é", "²", "Ⅷ", "'", "'s", " ", "  ", "\n", "\x1c", "\x85", "\u2003", ".", "-", "_", "{", "~", "7", "漢", "\u0301",
             "<|endoftext|>", "Ġ", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(5000)]
    plain = Tokenizer.from_file(tokenizer_path())
    plain.encode_special_tokens = True
    want = [np.array(found.ids, "<u4").tobytes() for found in plain.encode_batch(texts, add_special_tokens=False)]
    for kept in (10, 500_000):
        assert list(Encoder(tokenizer_path(), kept).encode(texts)) == want


def test_token_files_hold_all_ids_in_order(spark, docs):
    path = run_folder(spark, "test-token-files")
    write_token_files(docs, path, tokenizer_path(), block_tokens=500)
    start = 0
    rows = read_token_files(spark, path).orderBy("start").collect()
    assert [row.doc_id for row in rows] == sorted([*range(len(TEXTS)), 6, 3])
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == start and ids == ids_of(TEXTS[row.doc_id], 0)
        start += len(ids)


def test_packing_holds_each_piece_once(docs):
    pieces = pack_sequences(docs, tokenizer_path(), capacity=64).toPandas()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    ends = pieces.offset + pieces.length
    assert (ends.groupby(pieces.sequence_id).shift(1).fillna(0) == pieces.offset).all() and ends.max() <= 64
    for doc_id, own in pieces[~pieces.doc_id.isin([3, 6])].sort_values("piece").groupby("doc_id"):
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids_of(TEXTS[doc_id], 2)
        assert (own.length.iloc[1:] == 64).all()


def test_plan_places_every_length():
    counts = {length: RANDOM.randrange(50) for length in range(1, 101)}
    used = Counter()
    for length, first, end, sequence, _ in plan_sequences(counts, 100):
        for at in range(end - first):
            used[sequence + at] += length
    assert sum(used.values()) == sum(k * n for k, n in counts.items()) and max(used.values()) <= 100
    assert len(used) <= 1.05 * sum(used.values()) / 100


def test_shards_are_even_and_mixed(docs):
    got = interleave_shards(docs, 4).toPandas()
    sizes = got.groupby("shard").size()
    assert len(got) == len(TEXTS) + 2 and sizes.max() - sizes.min() <= 1
    assert all(sorted(own) == list(range(len(own))) for _, own in got.groupby("shard").slot)
    mixture = got.groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (mixture.max(axis=1) - mixture.min(axis=1)).max() <= 2


def vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    rows = [(i, (base[i % 40] + 0.1 * rng.normal(size=8)).tolist(), int(i % 40 % 2)) for i in range(400)]
    rows += [(400, None, 1), (401, [float("nan")] * 8, 1), (402, [0.0] * 8, 1), (403, rows[0][1], 0),
             (404, rows[0][1], None), (405, [1.0, 2.0], 1), (406, [None] * 8, 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), pd.DataFrame(rows, columns=["i", "v", "l"])


def test_top_k_matches_brute_force(spark):
    df, rows = vectors(spark)
    usable = rows[[v is not None and len(v) == 8 and None not in v and bool(np.isfinite(v).all()) for v in rows.v]]
    ids, m = usable.i.to_numpy(), np.floor(np.stack(usable.v).astype(np.float32).astype(float) * 256)
    want = []
    for at in np.flatnonzero(ids % 50 == 0):
        scores = m @ m[at]
        best = [j for j in np.lexsort((ids, -scores)) if j != at][:5]
        want += [(ids[at], rank + 1, ids[j], int(scores[j])) for rank, j in enumerate(best)]
    got = top_k(df.where("vec_id % 50 = 0"), df, 5, query_rows=3, vector_rows=20, fan_in=2)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_near_vectors_match_brute_force(spark):
    df, rows = vectors(spark)
    got = near_vectors(df, leaf_rows=20, trees=6, spill=0.2).toPandas().set_index("vec_id")
    assert len(got) == len(rows)
    for label in (0, 1):
        own = rows[[l == label and v is not None and len(v) == 8 and None not in v and bool(np.isfinite(v).all()) and any(v)
                    for v, l in zip(rows.v, rows.l)]]
        unit = np.stack(own.v).astype(np.float32).astype(float)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        near = unit @ unit.T >= 0.93
        np.fill_diagonal(near, False)
        ids = own.i.to_numpy()
        assert (got.loc[ids].n_links.to_numpy() == near.sum(axis=1)).mean() > 0.99
        groups = merge_labels(np.arange(len(ids)), *np.nonzero(near))
        assert (got.loc[ids].component_id.to_numpy() == ids[groups]).all()
    assert (got.loc[[400, 401, 402, 404, 405, 406]].n_links == 0).all()


def test_near_copies_match_brute_force(docs):
    def one(text):
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(part, 42) for part in parts]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = np.array([one(text) for text in TEXTS], np.uint64)
    groups = merge_labels(np.arange(len(prints)), *np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4))
    rows = near_copies(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert row.fingerprint % (1 << 64) == int(prints[row.doc_id]) and row.component_id == groups[row.doc_id]


@pytest.mark.parametrize("length, anchor_bytes", [(60, 4 << 20), (60, 750), (35, 4 << 20)])
def test_repeats_match_brute_force(docs, length, anchor_bytes):
    texts = [(text or "").encode() for text in TEXTS]
    seen = Counter(text[i:i + length] for text in [*texts, texts[6], texts[3]] for i in range(len(text) - length + 1))
    for row in remove_repeats(docs, length, task_bytes=3000, anchor_bytes=anchor_bytes).collect():
        text = texts[row.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        assert bytes(row.kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert sum(span.end - span.start for span in row.removed) == gone.sum()


def test_class_model_beats_counts_on_held_out_texts(spark):
    # Made-up grammar: each word predicts the kind of the next.
    def line(n):
        return " ".join(RANDOM.choice(("red", "blue", "old")) + " " + RANDOM.choice(("fox", "owl", "elk")) for _ in range(n))
    df = spark.createDataFrame([(i, line(30)) for i in range(300)] + [(300, None), (None, "red")], "doc_id long, text string")
    got = class_scores(df, classes=4, block_bytes=5000).toPandas()
    held = got[got.held_out]
    assert len(got) == 302 and 20 < len(held) < 80
    assert held.score.sum() > 0.8 * held.base_score.sum() and (got.score < 0).all()


def test_class_model_counts_equal_brute_force(spark, docs):
    got = class_scores(docs, vocabulary=5, classes=3, block_bytes=2000).toPandas()
    rows = [(i, re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())) for i, text in enumerate(TEXTS)]
    rows += [rows[6], rows[3]]
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    seen = Counter(word for i, found in rows if not held[i] for word in [*found, None])  # None: the end of a text
    n = sum(seen.values())
    want = sorted((i, held[i], len(found) + 1, sum(seen[word] > 0 for word in [*found, None]), n, sum(
        math.log10((seen[word] + 1) / (n + len(seen) + 1)) for word in [*found, None])) for i, found in rows)
    got = got.sort_values("doc_id")
    assert [tuple(row) for row in got[["doc_id", "held_out", "n_tokens", "n_known", "train_tokens"]].values] == [row[:5] for row in want]
    assert np.allclose(got.base_score, [row[5] for row in want])
    all_known = got.n_known == got.n_tokens
    assert (got.spelled_score[all_known] == got.score[all_known]).all() and (got.spelled_score < got.score)[~all_known].all()
    empty = class_scores(docs.limit(0))
    assert empty.count() == 0 and "spelled_score" in empty.columns


def test_class_model_probabilities_sum_to_one(spark):
    # Made-up texts; one word each to score after the start, so that their ends can be left out of the sum.
    learn = [(i, " ".join(RANDOM.choice("abcdefgh") for _ in range(9)) + (f" only{i}" if i % 3 == 0 else "")) for i in range(60)]
    held = [i for i in range(1000, 2000) if zlib.crc32(str(i).encode()) % 7 == 2]
    learn = [row for row in learn if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    known = sorted({word for _, text in learn for word in text.split()})
    # P(word) P(end | word) over all words, the unseen one and no word at all is at most 1, as longer texts have the rest.
    rows = learn + list(zip(held, [*known, "unseen", ""]))
    got = class_scores(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary=4, classes=2, block_bytes=300).toPandas()
    short = 10 ** got.score[got.doc_id >= 1000]
    assert len(short) == len(known) + 2 and 0 < short.sum() < 1


def test_words_outside_the_vocabulary_get_classes_by_their_neighbours(spark):
    # Made-up grammar: colours and animals alternate; 30 of each are too rare for the vocabulary of four words.
    colours, animals = (["red", "blue"] * 20 + [f"c{i}" for i in range(30)], ["fox", "owl"] * 20 + [f"a{i}" for i in range(30)])
    rows = [(i, " ".join(RANDOM.choice(colours) + " " + RANDOM.choice(animals) for _ in range(30))) for i in range(100)]
    rows += [(1000, "c1 a2 c3 a4 c5 a6 c7 a8"), (1001, "c1 c3 a2 a4 a6 a8 c5 c7")]
    got = class_scores(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary=4, classes=2, block_bytes=5000)
    score = {row.doc_id: row.score for row in got.collect()}
    assert score[1000] > score[1001] + 1


def test_raking_meets_all_targets():
    cells = np.random.default_rng(1).random((3, 4)) + 0.1
    fitted = rake(cells, [np.array([0.5, 0.3, 0.2]), np.full(4, 0.25)])
    assert np.allclose(fitted.sum(axis=1), [0.5, 0.3, 0.2]) and np.allclose(fitted.sum(axis=0), 0.25)


def test_mixture_has_target_shares(docs):
    got = mix(docs, ["source", "lang"], targets={"source": {"s0": 0.4, "s1": 0.3, "s2": 0.2, None: 0.1}}).toPandas()
    assert len(got) == len(TEXTS) + 2 and got.probability.between(0, 1).all()
    share = (got.tokens * got.probability).groupby(got.source.fillna("none")).sum()
    assert np.allclose(share / share.sum(), [0.1, 0.4, 0.3, 0.2])


def test_mixture_reaches_the_shares_of_small_values_among_many(spark):
    rows = [(i, "a b c d", f"s{i % 80}") for i in range(1600)] + [(1600, "a b", "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix(docs, ["source"], targets={"source": {"small": 0.01}}).toPandas()
    share = (got.tokens * got.probability).groupby(got.source).sum()
    assert np.isclose(share["small"] / share.sum(), 0.01) and np.allclose(share.drop("small") / share.sum(), 0.99 / 80)


def test_rare_combinations_do_not_thin_out_the_rest(spark):
    rows = [(i, "a b c d", f"s{i % 3}", f"l{i % 2}") for i in range(3000)]
    rare = [(3000, "a b", "new", "l0"), (3001, "a", "s0", "l9")]
    for extra in ([], rare):
        docs = spark.createDataFrame(rows + extra, "doc_id long, text string, source string, lang string")
        got = mix(docs, ["source", "lang"], keep=0.6).toPandas()
        assert np.isclose((got.tokens * got.probability).sum() / got.tokens.sum(), 0.6)
        assert (got.probability[got.doc_id >= 3000] == 1).all()


def test_quality_on_held_out_labels(spark):
    # Made-up junk: shouted words with marks.
    rows = [(i, prose(30).upper().replace(" ", "!! ") if i % 3 == 0 else prose(30), "en", "s") for i in range(600)]
    df = spark.createDataFrame([*rows, (600, None, None, None)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int")
    got = quality_scores(df, labels).toPandas()
    held = got[got.doc_id.between(300, 599)]
    assert len(got) == 601 and (held.accepted == (held.doc_id % 3 > 0)).mean() > 0.95
    assert quality_scores(df, labels.limit(0)).where("accepted").count() == 601


def test_pipeline_stages_keep_columns_and_take_empty_tables(spark, docs, root):
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    for name, apply in corpus_pipeline.STAGES[1:]:
        got = apply(spark, docs.select(columns), root)
        assert name == "packing" or got.columns == columns
        assert got.count() > 0 and apply(spark, docs.select(columns).limit(0), root).count() == 0


def test_pipeline_keeps_different_texts_under_one_id_or_none(spark, root):
    shared = prose(150)
    texts = [(None, prose(60)), (None, prose(70)), (7, prose(80)), (7, prose(90)), (None, "one " + shared), (7, "two " + shared)]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in [*texts, texts[2]]],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    one = corpus_pipeline.keep_one_copy(spark, docs.where("not text like 'two %'"), root)
    assert sorted(row.text for row in one.collect()) == sorted(text for _, text in texts[:5])
    cut = corpus_pipeline.cut_repeats(spark, docs.dropDuplicates(["text"]), root)
    assert {text for _, text in texts[:4]} < {row.text for row in cut.collect()}


def test_a_passage_at_the_edge_of_very_many_texts(spark):
    texts = [f"{i} {prose(3)} {PASSAGE} {prose(3)} {i}" for i in range(1500)] + [prose(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    texts = [text.encode() for text in texts]
    seen = Counter(text[i:i + 100] for text in texts for i in range(len(text) - 99))
    for row in remove_repeats(docs, 100, anchor_bytes=5000).collect():
        text, gone = texts[row.doc_id], set()
        for i in range(len(text) - 99):
            if seen[text[i:i + 100]] > 1:
                gone.update(range(i, i + 100))
        assert bytes(row.kept) == bytes(c for i, c in enumerate(text) if i not in gone)


def test_runs_of_a_very_common_passage_are_not_shuffled_to_one_task(spark):
    line = prose(6)[:30]
    texts = [line * 3000, *(prose(60) for _ in range(20))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = remove_repeats(docs, 60)._jdf.queryExecution()
        assert plan.toRdd().count() == len(texts)
        nodes, shuffled = [plan.executedPlan()], []
        while nodes:
            node = nodes.pop()
            nodes += [node.children().apply(i) for i in range(node.children().size())]
            if node.nodeName() == "Exchange":
                shuffled.append(node.metrics().apply("shuffleRecordsWritten").value())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert shuffled and max(shuffled) < 1000
