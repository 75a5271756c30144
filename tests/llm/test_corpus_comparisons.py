"""Source audit, token alignment and similarity join against brute-force versions on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from posflow.llm import jaccard_join, source_divergence, token_alignment
from posflow.llm.byte_pairs import Vocabulary, read_vocabulary

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD_TEXTS = [None, "", " ", "a<|endoftext|>b <s> x", "x▁y ok", "  two  spaces \n\té </s> ", "日本語 テキスト\U0001f600 " * 9]
ODD_TEXTS += ["ＡＢ a\xa0b \x1c c　 d", "a" * 3000, "the the the", "the the the", " lead", "\x00a \x85 b"]


@pytest.fixture(scope="module")
def dice():
    return random.Random(5)


def expected_audit(rows, least: int, top: int) -> set[tuple]:
    documents, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text.translate(LOWER))
        sources[lang].add(source)
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
    found = set()
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        whole = sum((counts[lang, x] for x in names), Counter())

        def shares(own, kept=kept):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 2) // (total + 2 * len(kept)) for t in kept}

        distance = lambda p, q: (p - q) ** 2 // (p + q)
        usual, by_source = shares(whole), {x: shares(counts[lang, x]) for x in names}
        for x, own in by_source.items():
            pairs = [(-sum(distance(own[t], by_source[y][t]) for t in kept), y) for y in names if y != x]
            more = [(-distance(own[t], usual[t]), t) for t in kept if counts[lang, x][t] and own[t] > usual[t]]
            for part, items in (("pair", pairs), ("term", sorted(more)[:top])):
                found |= {(lang, x, part, item, -value, rank) for rank, (value, item) in enumerate(sorted(items), 1)}
    return found


def test_source_audit(spark, dice):
    words = [f"{a}{b}" for a in "abcdeF" for b in ("x", "Yy", "é", "ÀÉ", "z")]
    rows = []
    for k in range(120):
        some = dice.sample(words, 12) + (["only"] if k % 7 == 0 else [])
        rows.append((dice.choice(["en", "en", "fr", None]), dice.choice(["s1", "s1", "s2", "s3", None]), "3 ".join(some)))
    rows += [("few", "s1", "too few documents"), ("few", "s2", None), ("en", "empty", ""), *rows[:3]]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 AS n", "'x' AS term")
    found = [tuple(r) for r in source_divergence.audit_sources(docs, min_documents=6, top_terms=4).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected_audit(rows, 6, 4)
    assert source_divergence.audit_sources(docs.limit(0)).count() == 0


def expected_alignment(texts, byte_bpe: str, pieces: bytes) -> Counter:
    a_side, b_side = Tokenizer.from_str(byte_bpe), SentencePieceProcessor(model_proto=pieces)
    a_side.encode_special_tokens = True
    known = Vocabulary(byte_bpe).bytes

    def piece(k: int) -> bytes:
        name = b_side.id_to_piece(k)
        return bytes.fromhex(name[3:5]) if re.fullmatch("<0x..>", name) else name.replace("▁", " ").encode()

    aligned, documents = [], Counter()
    for text in texts:
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes, b_bytes = [known[x] for x in a], [piece(x) for x in b]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {f" {text}".encode()}:
            aligned.append(None)
            continue
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        groups, low = [], 0
        for high in sorted({*a_ends} & {*b_ends}):
            inside = lambda ids, ends, low=low, high=high: [x for x, end in zip(ids, ends, strict=True) if low < end <= high]
            groups.append((inside(a, a_ends), inside(b, b_ends)))
            low = high
        links = [(x, y) for left, right in groups for x in left for y in right]
        aligned.append((len(a), len(b), groups, links))
        documents.update(set(links))
    best = Counter()
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    found = Counter()
    for own in aligned:
        if own is None:
            found[0, 0, 0, 0, 0, 0, ""] += 1
            continue
        n_a, n_b, groups, links = own
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        top, total = sum(documents[x] == best[x[0]] for x in links), sum(documents[x] for x in links)
        found[n_a, n_b, len(groups), len(links), top, total, hashlib.sha256(written.encode()).hexdigest()] += 1
    return found


def test_token_alignment(spark, dice, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 4000)  # more than one block
    syllables = ["ba", "Re", "tion", "12", "qu", "é", "ing", "zx", "-", "'s"]
    texts = ODD_TEXTS + [" ".join("".join(dice.choices(syllables, k=3)) for _ in range(60)) for _ in range(90)]
    folder = os.environ["TOKENIZER_DIR"]
    byte_bpe = read_vocabulary(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    rows = [(None if k == 20 else k // 2, text, "clash") for k, text in enumerate(texts)]  # null and repeated ids
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").coalesce(2)
    found = token_alignment.align_tokens(docs, byte_bpe, pieces)
    assert Counter(tuple(r)[1:] for r in found.collect()) == expected_alignment(texts, byte_bpe, pieces)
    assert sorted((r[0] is None, r[0] or 0) for r in found.collect()) == sorted((r[0] is None, r[0] or 0) for r in rows)
    assert token_alignment.align_tokens(docs.limit(0), byte_bpe, pieces).count() == 0


def test_merging_runs_on_disk_changes_nothing(monkeypatch):
    import numpy as np
    import pyarrow as pa

    numbers = np.random.default_rng(4)
    rows = []
    for block in range(30):
        pairs = np.unique(numbers.integers(0, 6, 40) << 32 | numbers.integers(0, 9, 40))
        rows.append((block, pairs, numbers.integers(1, 5, len(pairs))))
    batch = pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows]), pa.array([0] * len(rows)), pa.array([token_alignment._pack_run(*r[1:]) for r in rows])],
        names=["block", "part", "run"],
    )
    answers = lambda: [b.column(2).to_pylist() for b in token_alignment._count(iter([batch]))]
    in_memory = answers()
    monkeypatch.setattr(token_alignment, "IN_MEMORY", 50)
    monkeypatch.setattr(token_alignment, "RUN_ROWS", 7)
    assert answers() == in_memory


def expected_groups(texts: list[str | None]) -> set[tuple]:
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    group, holders = list(range(len(sets))), defaultdict(list)
    for k, own in enumerate(sets):
        for other, shared in Counter(x for element in own for x in holders[element]).items():
            if 100 * shared >= 85 * (len(own) + len(sets[other]) - shared):
                low, high = sorted((group[k], group[other]))
                group = [low if x == high else x for x in group]
        for element in own:
            holders[element].append(k)
    return {(k, len(own), group[k]) for k, own in enumerate(sets)}


def test_similar_texts_of_all_sizes(spark, dice, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET_CHUNK", 5)  # buckets are dealt out in chunks
    words = [f"w{k}" for k in range(3000)]
    texts = ODD_TEXTS + ["one", "One", "one two three", "one two"]
    for size in (5, 7, 9, 10, 14, 25, 40, 90, 400):
        for _ in range(4):
            base = dice.choices(words, k=size)
            for _ in range(7):
                changed = list(base)
                for _ in range(dice.randint(0, 1 + size // 60)):
                    at = dice.randrange(len(changed))
                    changed[at : at + dice.randint(0, 1)] = [dice.choice(words)]
                texts.append(" ".join(changed))
    dice.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS bucket", "1 AS n")
    expected = expected_groups(texts)
    assert len({group for _, _, group in expected}) < len(texts) - 100
    assert {tuple(r) for r in jaccard_join.join_similar(docs).collect()} == expected
    assert jaccard_join.join_similar(docs.limit(0)).count() == 0


def test_texts_just_similar_enough_are_linked(spark):
    # 17 of 20 sequences shared: exactly 85 %. With one word less it is 16 of 19.
    rows = [(1, " ".join(f"a{k}" for k in range(23))), (2, " ".join(f"a{k}" for k in range(20)))]
    rows += [(3, " ".join(f"b{k}" for k in range(22))), (4, " ".join(f"b{k}" for k in range(19))), (None, rows[0][1])]
    found = jaccard_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(1, 20, 1), (2, 17, 1), (3, 19, 3), (4, 16, 4), (None, 20, None)}


def test_signatures_leave_the_disk_before_sets_are_written(spark, monkeypatch):
    def shuffled() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for k in range(files.size()) if (name := files.apply(k).getName()).startswith("shuffle_")}

    stored, before, left = jaccard_join._stored, shuffled(), []

    def watched(rows):
        until = time.monotonic() + 20  # files are deleted in the background
        while not left and shuffled() - before and time.monotonic() < until:
            time.sleep(0.1)
        left.append(shuffled() - before)
        return stored(rows)

    monkeypatch.setattr(jaccard_join, "_stored", watched)
    rows = [(k, f"a b c d e f g h {k % 3}") for k in range(9)]
    assert jaccard_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).count() == 9
    assert left[0] == set()


def test_bitmaps_of_different_widths_never_differ_more_than_their_sets():
    elements = np.random.default_rng(3).integers(1, 2**63, 1100, dtype=np.uint64)
    sets = [elements[:1000], elements[40:], elements[:0], elements[:30]]
    bounds = np.append(0, np.cumsum([len(x) for x in sets]))
    bitmaps = [np.frombuffer(x, np.uint8) for x in jaccard_join._bitmaps(np.concatenate(sets), bounds)[1].to_pylist()]
    assert [8 * len(x) for x in bitmaps] == [1024, 2048, 512, 512]
    for left, one in zip(sets, bitmaps, strict=True):
        for right, other in zip(sets, bitmaps, strict=True):
            assert jaccard_join._differing(one, other) <= len(np.setxor1d(left, right))
    assert jaccard_join._differing(bitmaps[0], bitmaps[1]) > 100
