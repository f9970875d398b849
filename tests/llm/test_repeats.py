import hashlib
import random

import numpy as np
import pytest

from letralake.llm import jobs, substring_dedup
from letralake.llm.line_dedup import remove_widespread_lines
from letralake.llm.substring_dedup import gear_hashes, remove_passages, repeated_passages, text_runs, text_stretches
from tests.llm.rows import SCHEMA, documents, odd_documents, prose


def by_hand(texts, n=100):
    """Characters of each text that stand in ``n`` in a row of an earlier one."""
    seen, found = set(), []
    for text in texts:
        own = [text[i:i + n] for i in range(len(text) - n + 1)]
        found.append({i + k for i, part in enumerate(own) if part in seen for k in range(n)})
        seen.update(own)
    return found


@pytest.mark.parametrize("group_runs", [2, 1000])
def test_every_shared_character_is_found(spark, monkeypatch, group_runs):
    monkeypatch.setattr(substring_dedup, "GROUP_RUNS", group_runs)
    rng = random.Random(4)
    base = [prose(150, i) for i in range(6)] + ["\u65e5é" * 80 + prose(60, 7), "-" * 300 + prose(30, 8)]
    texts = list(base)
    for i in range(150):  # pieces around the least length, of several texts, side by side
        parts = [prose(rng.randint(0, 20), 100 + i)]
        for _ in range(rng.randint(1, 5)):
            source = rng.choice(base)
            at = rng.randrange(len(source) - 130)
            parts += [source[at:at + rng.choice((40, 60, 99, 100, 101, 130))], rng.choice(("", "", "|"))]
        texts.append("".join(parts) + prose(rng.randint(0, 20), 300 + i))
    found = [set() for _ in texts]
    for r in repeated_passages(documents(spark, texts)).collect():
        assert r["n_chars"] >= 100 and r["first_doc_id"] < r["doc_id"]
        found[r["doc_id"]].update(range(r["start"], r["start"] + r["n_chars"]))
    assert found == by_hand(texts)
    # Every stretch is in one run, also where long texts are cut in slices.
    text = base[0] * 3
    stretches = text_stretches(text, [(0, len(text))], 100)
    monkeypatch.setattr(substring_dedup, "SLICE", 170)
    _, _, starts, stops = text_runs(text)
    assert [i for a, b in zip(starts, stops) for i in range(a, b - 99)] == list(range(len(text) - 99))
    assert all((a == b).all() for a, b in zip(stretches, text_stretches(text, [(0, 300), (150, len(text))], 100)))


def test_gear_hash_rolls():
    gears = gear_hashes(np.arange(300, dtype=np.uint32), 1)
    rolled, by_roll = 0, []
    for g in gears.tolist():
        rolled = ((rolled << 2) + g) % 2 ** 64
        by_roll.append(rolled)
    assert gear_hashes(np.arange(300, dtype=np.uint32), 32).tolist() == by_roll[31:]


def test_passages_are_found_and_removed(spark):
    passage = prose(60, 900)
    texts = [prose(80, i) + " " + (passage if i % 3 == 0 else "") + " " + prose(50, 100 + i) for i in range(30)]
    docs = documents(spark, texts)
    found = repeated_passages(docs)
    assert {(r["doc_id"], r["first_doc_id"]) for r in found.collect()} == {(i, 0) for i in range(3, 30, 3)}
    cut = {r["doc_id"]: r["text"] for r in remove_passages(docs, found).collect()}
    for i, t in enumerate(texts):
        assert (cut[i] == t) == (i == 0 or i % 3 > 0)
        assert cut[i].startswith(prose(80, i)[:-30]) and cut[i].endswith(prose(50, 100 + i)[30:])


def test_documents_without_or_with_the_same_id(spark):
    passage, texts = prose(40, 1), [prose(30, i) for i in range(10, 14)]
    rows = [(None, texts[0] + passage), (None, passage + texts[1]), (None, texts[2]), (7, texts[3] + "|" + texts[2]),
            (7, texts[3] + "/" + prose(30, 20))]
    docs = spark.createDataFrame([(i, t, "en", "s0", 1) for i, t in rows], SCHEMA)
    left = "\n".join(r["text"] for r in remove_passages(docs, repeated_passages(docs)).collect())
    assert all(left.count(t[5:-5]) == 1 for t in (passage, *texts))


def test_job_removes_what_it_lists(spark, scratch):
    passage, texts = prose(40, 9), [prose(30, i) for i in range(3)]
    docs = documents(spark, [texts[0] + passage, texts[1] + "|" + passage + "|" + texts[0], texts[2]])
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = jobs.repeated_passages(spark, scratch).collect()
    assert {(r["doc_id"], r["n_removed"]) for r in rows} == {(1, len(passage) + len(texts[0]))}
    left = hashlib.sha256((texts[1] + "||").encode()).hexdigest()
    assert len(rows) == 2 and {r["left_sha256"] for r in rows} == {left}


def test_phrases_of_several_documents_are_no_passage(spark):
    phrases = [prose(12, i)[:60] for i in range(6)]
    docs = documents(spark, [prose(20, 10 + i) + p + prose(20, 20 + i) for i, p in enumerate(phrases)] + ["".join(phrases)])
    assert repeated_passages(docs).count() == 0


def test_lines_of_many_sites_are_removed(spark):
    rows = [(i, f"Shared by all \n{prose(9, i)}\n\nShared by few", "en", f"s{i % 12}" if i < 24 else "s0", 1)
            for i in range(40)]
    rows = [(i, t if i % 12 < 9 else t.replace("few", str(i)), a, s, n) for i, t, a, s, n in rows]
    cleaned = remove_widespread_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    for r in cleaned:
        assert r["text"] == rows[r["doc_id"]][1].split("\n", 1)[1] and r["lines_removed"] == 1


def test_odd_rows_and_empty_tables(spark):
    odd = odd_documents(spark)
    assert {(r["doc_id"], r["first_doc_id"]) for r in repeated_passages(odd).collect()} == {(None, 5)}
    assert repeated_passages(odd.limit(0)).count() == 0
    cleaned = remove_widespread_lines(odd)
    assert sorted(map(str, (r["text"] for r in cleaned.collect()))) == sorted(map(str, (r["text"] for r in odd.collect())))
    assert remove_widespread_lines(odd.limit(0)).count() == 0


def test_short_phrases_of_many_texts_send_no_stretches(spark, monkeypatch):
    written = {}

    def stored(rows, name):
        written[name] = as_before(rows, name)
        return written[name]

    as_before = substring_dedup.stored
    monkeypatch.setattr(substring_dedup, "stored", stored)
    monkeypatch.setattr(substring_dedup, "GROUP_RUNS", 5)
    phrase = prose(20, 1)[:70]
    texts = [prose(20, 10 + i) + phrase + prose(20, 50 + i) for i in range(30)]
    found = repeated_passages(documents(spark, [*texts, texts[0][20:200] + prose(20, 99)]))
    assert [(r["doc_id"], r["first_doc_id"]) for r in found.collect()] == [(30, 0)]
    assert written["finer-runs"].count() > 0 and written["stretches"].count() == 0
