"""The corpus operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from posflow.llm import (
    byte_pairs,
    decontamination,
    language_id,
    license_scan,
    metric_tree,
    near_dedup,
    token_counts,
    toxicity,
    window_dedup,
)
from posflow.workspace import exists

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANDOM = np.random.default_rng(2)


def prose(n: int, alphabet: str = "abcdefgh") -> str:
    return " ".join("".join(RANDOM.choice(list(alphabet), RANDOM.integers(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, repeats within a text, and odd texts."""
    base, passage = prose(80), prose(30)
    near = base.split()
    near[40] = "changed"
    found = [base, base.upper(), " ".join(near), base, prose(20) + passage + prose(20), "x " + passage]
    found += [None, "", " \n\t", "one two", "one  two", "a" * 700, "é¥ " * 90, (prose(12) + "\n") * 9, prose(3000)]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("score", F.lit("clash"))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_near_duplicates(docs, texts, empty):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for key, text in texts.items():
        words = WORD.findall((text or "").translate(lower))
        sets[key] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {key: key for key in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_dedup.near_duplicates(docs).collect()
    assert {tuple(r) for r in found} == {(k, len(sets[k]), group[k], group[k] == k) for k in texts}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_sketches_keep_pairs_at_the_limit():
    from posflow.llm.near_dedup import SAMPLES, SKETCH_BITS, _most_different

    # Sets at exactly 0.75: each sample differs with a chance of a quarter, and two differing ones are two random bits.
    differing = RANDOM.binomial(SAMPLES, 0.25, 100_000)
    odd = [(np.bincount(RANDOM.integers(0, SKETCH_BITS, 2 * n), minlength=SKETCH_BITS) & 1).sum() for n in differing]
    assert max(odd) <= _most_different(0.75) < 110


def test_token_ids_and_texts(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary, tokenizer = byte_pairs.read_vocabulary(path), Tokenizer.from_file(path)
    odd = docs.union(docs.limit(1).select(F.lit(99), F.lit("a<|endoftext|> \u3000 don't \U0001f600"), "score"))
    for row in byte_pairs.decode(byte_pairs.encode(odd, vocabulary), vocabulary).collect():
        text = texts.get(row.doc_id, "a<|endoftext|> \u3000 don't \U0001f600") or ""
        assert row.ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert row.text == text
    assert byte_pairs.encode(empty, vocabulary).count() == 0


def without_repeated_bytes(texts: dict[int, str | None]) -> dict[int, tuple]:
    seen, expected = set(), {}
    for key, text in texts.items():
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        expected[key] = (len(data), int(gone.sum()), int((np.diff([0, *gone.astype(int)]) == 1).sum()), kept)
    return expected


def test_repeated_windows(docs, texts, empty):
    seen, expected = {}, {}
    for key, text in texts.items():
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k : k + 13]), key) < key:
                gone[k : k + 13] = [True] * 13
        expected[key] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    found = window_dedup.remove_repeated_windows(docs.union(docs.limit(1).select(F.lit(None), "text", "score")))
    rows = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert rows.pop(None)[1] == 0
    assert rows == expected
    assert window_dedup.remove_repeated_windows(empty).count() == 0


def test_vector_search(spark):
    vectors = RANDOM.normal(size=(700, 8)).round(1).tolist()
    vectors[5], vectors[6] = None, [float("nan")] * 8
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = metric_tree.search_vectors(rows, F.col("vec_id") % 50 == 0, k=5, block_rows=300, query_rows=9).collect()
    usable = {k: np.floor(1024 * np.float32(v).astype(float)).astype(int) for k, v in enumerate(vectors) if k not in (5, 6)}
    expected = set()
    for query in range(0, 700, 50):
        best = sorted((-int(v @ usable[query]), k) for k, v in usable.items() if k != query)[:5]
        expected |= {(query, rank, k, -score) for rank, (score, k) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected
    assert metric_tree.search_vectors(rows.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_languages(spark, empty):
    rows = [(k, prose(60, "aeioust" if k % 2 else "krzwycd"), "south" if k % 2 else "north") for k in range(40)]
    learned = language_id.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(0, prose(60, "krzwycd")), (1, prose(60, "aeioust")), (2, None), (3, "12 - 3"), (4, "")]
    found = language_id.identify(spark.createDataFrame(new, "doc_id long, text string"), learned).collect()
    assert [r.lang_pred for r in found] == ["north", "south", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)
    assert language_id.identify(empty, learned).count() == 0


def test_toxicity(spark, empty):
    rows = [(k, f"{prose(20)} {'vexbad' if k % 3 == 0 else 'fine'} {prose(20)}", int(k % 3 == 0)) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    classifier = toxicity.learn(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    scored = toxicity.score(docs, classifier)
    held_out = scored.where("row.doc_id >= 400").select(F.avg((F.col("row.toxic") == F.col("predicted")).cast("int")))
    assert held_out.first()[0] > 0.95
    assert toxicity.score(empty, classifier).count() == 0


def test_a_language_with_few_labels_keeps_the_common_threshold():
    import pyarrow as pa

    toxic = RANDOM.random(400) < 0.3
    few = np.arange(400) < 25
    texts = pa.array([f"{prose(12, 'krzwyc' if few[k] else 'aeious')} {'vexbad' if toxic[k] else 'fine'} {prose(9)}" for k in range(400)])
    names = np.where(few, "north", "south").astype(object)
    common = toxicity.fit(texts, toxic.astype(int), np.full(400, None), steps=40)
    by_language = toxicity.fit(texts, toxic.astype(int), names, steps=40)
    assert len(by_language[2]) == 2
    assert by_language[2][0] == common[2][0]


def test_document_tokens_over_blocks(spark):
    ids = np.array([5, 6, 9, 9, 7, 9, 8, 8, 8, 8, 8, 9, 1, 2], dtype="<u2").tobytes()
    blocks = [("a", k, bytearray(ids[k * 6 : k * 6 + 6])) for k in range(5)] + [("b", 0, None), ("c", 0, bytearray(b"\x09\x00"))]
    rows = spark.createDataFrame(blocks, "file string, block long, content binary")
    found = {tuple(r) for r in token_counts.count_document_tokens(rows, 9).collect()}
    assert found == {("a", 0, 2), ("a", 1, 0), ("a", 2, 1), ("a", 3, 5), ("a", 4, 2), ("c", 0, 0)}


def test_token_files_are_read_in_ranges(spark, tmp_path):
    ids = np.array([5, 6, 9, 9, 7, 9, 8, 8, 8, 8, 8, 9, 1, 2], dtype="<u2")
    ids.tofile(tmp_path / "a b.bin")
    with open(tmp_path / "large.bin", "wb") as file:  # over 2 GB, nearly all of it a hole that reads as id 0
        file.seek((1 << 31) + 10)
        file.write(b"\x09\x00")
    (tmp_path / "empty.bin").touch()
    small = token_counts.read_token_files(spark, str(tmp_path / "a b.bin"), block_bytes=6)
    assert [r.n_tokens for r in token_counts.count_document_tokens(small, 9).orderBy("document").collect()] == [2, 0, 1, 5, 2]
    found = token_counts.count_document_tokens(token_counts.read_token_files(spark, str(tmp_path)), 9)
    assert [r.n_tokens for r in found.where("file like '%large.bin'").collect()] == [(1 << 30) + 5]
    assert found.count() == 6


def test_licence_notices(spark, empty):
    text = "x\nreleased under THE mit license\nLicensed under the Apache License, Version 2.0!\nthe license of it"
    rows = spark.createDataFrame([(1, text), (1, text), (2, None), (3, "")], "doc_id long, text string")
    found = license_scan.find_notices(rows).select("doc_id", "line", "license").collect()
    assert sorted(map(tuple, found)) == [(1, 1, "MIT")] * 2 + [(1, 2, "Apache-2.0")] * 2
    assert license_scan.find_notices(empty).count() == 0


def test_licence_texts_and_headers_are_found(spark):
    texts = [(key, text) for key, text in license_scan.known_templates() if len(text) > 600]
    rows = [(f"{key} text", f"one two\n{text}\nthree four") for key, text in texts]
    # A made-up owner, and a header broken over lines.
    rows.append(("MIT line", "Copyright (c) 2020 Jane Doe. Released under the MIT License."))
    rows.append(("MIT short", "Licensed under the MIT License."))
    header = dict(license_scan.HEADERS)["GPL-3.0"]
    rows.append(("GPL-3.0 header", "# " + header.replace(" and/or", "\n# and/or").replace(" as published", "\n# as published")))
    found = license_scan.find_notices(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(texts) == 15
    assert sorted((r.doc_id, r.license) for r in found) == sorted((key, key.split()[0]) for key, _ in rows)


def test_rearranged_benchmark_items_are_found(spark, docs, empty):
    first, second, other = prose(12), prose(14), prose(30)
    benchmark = spark.createDataFrame([(7, f"{first}. {second}."), (8, other), (9, None), (10, "too short")], "item_id long, text string")
    rows = spark.createDataFrame(
        [(1, f"{prose(30)} {second.upper()}, {prose(9)} {first} {prose(5)}"), (2, first), (3, None), (4, other)],
        "doc_id long, text string",
    )
    assert {tuple(r)[:2] for r in decontamination.find_leaks(rows, benchmark).collect()} == {(1, 7), (4, 8)}
    assert decontamination.find_leaks(docs, benchmark).count() == decontamination.find_leaks(empty, benchmark).count() == 0


def test_short_and_unspaced_benchmark_items_are_found(spark):
    # Made-up questions and texts.
    items = [(1, "Name the red planet"), (2, "name the RED planet!"), (3, "Tokyo"), (4, "月の裏側には何がありますか。"), (5, "..."), (6, "𠀀𠀁")]
    texts = [
        (1, "Please name the red, planet. Name the red planet"),
        (2, "name the planet red"),
        (3, "from Tokyo"),
        (4, "Tokyos"),
        (5, f"昨日、友達に「月の裏側には何がありますか」と聞いた。{prose(9)}"),
        (6, "月の石と裏側と何かがあります"),
        (7, "planet"),
        (8, "x𠀀𠀁y"),
        (9, "name the red"),
        (10, "planet name the"),
        (11, "月"),
        (12, ""),
    ]
    found = decontamination.find_leaks(
        spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 1, 1.0, 4), (1, 2, 1.0, 4), (3, 3, 1.0, 1), (5, 4, 1.0, 13), (8, 6, 1.0, 2),
    ]
