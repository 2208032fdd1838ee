"""The corpus tools against brute force, exact round trips and the tokenizers, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from streamtally.llm import decontaminate, language, licenses, packing, positions, quality, repeats, similar, tokens, warc
from streamtally.llm.chat import as_replies, best_branches, format_conversations, format_turns, read_turns, summaries
from streamtally.llm.graph import components

SCHEMA = "doc_id long, text string, lang string, kept boolean, key string"


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    """Made-up text of n words."""
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(n))


def word(w: int) -> str:
    return "".join(random.Random(w).choices("abcdeilmnorstu", k=3 + w % 6))


BASE = prose(1, 120)
PASSAGE = prose(2, 40)
TEXTS = [
    BASE, BASE, BASE.replace(" ", "  ", 3), BASE + " end", BASE.upper(), prose(3, 60) + " " + PASSAGE, PASSAGE + "\n" + prose(4, 50),
    prose(5, 300), "one two", "One  Two", "", "  \n ", None, "x", "Ω ß é 日本 " * 4, "la " * 90, "a\nb\na\n\nb", word(7) * 5000,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with repeated texts and ids, nulls, and columns named like the outputs."""
    rows = [(i, t, None, True, "mine") for i, t in enumerate(TEXTS)] + [(None, BASE, "en", None, None), (0, BASE, None, True, "mine")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (3, 9), (5, 6), (7, 7), (9, 10), (10, 11), (11, 12)], "a long, b long")
    assert dict(map(tuple, components(links).collect())) == {1: 1, 2: 1, 3: 1, 9: 1, 10: 1, 11: 1, 12: 1, 5: 5, 6: 5}
    assert components(links.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [30, 60, 80, 90])
def test_near_duplicates(docs, spark, empty, percent):
    def shingles(text):
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in split(text)]
        return {tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set())

    # of each text, the same words with more and more of them changed
    changed = [" ".join(w if k % 40 >= 2 * i else f"{w}{i}" for k, w in enumerate(prose(40 + n, n).split())) for n in (8, 30, 150, 700) for i in range(12)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(changed)], "doc_id long, text string"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    sets = [shingles(t) for _, t in rows]
    groups = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                groups = [groups[j] if g == groups[i] else g for g in groups]
    smallest = lambda i: min((rows[j][0] for j in range(len(rows)) if groups[j] == groups[i] and rows[j][0] is not None), default=None)
    expected = [(d, len(s), smallest(i) if s else d) for i, ((d, _), s) in enumerate(zip(rows, sets))]
    assert sorted(map(str, map(tuple, similar.near_duplicates(docs, percent=percent).collect()))) == sorted(map(str, expected))
    assert similar.near_duplicates(empty).count() == 0
    kept = similar.one_of_each(docs)
    assert kept.columns == docs.columns and kept.where("lower(text) like 'one%two'").count() == 1


@pytest.mark.parametrize("n", [9, 10, 18, 30, 200])
def test_similar_sets_share_a_part(n):
    rng = np.random.default_rng(n)
    for _ in range(50):
        a = np.unique(rng.integers(0, 1 << 64, n, np.uint64))
        apart = n // 9
        cut = int(rng.integers(0, apart + 1))
        b = np.unique(np.concatenate([a[rng.permutation(n)[cut:]], rng.integers(0, 1 << 64, 0 if cut else apart // 2, np.uint64)]))
        both = len(np.intersect1d(a, b))
        if 100 * both >= 90 * (len(a) + len(b) - both):
            assert len(np.intersect1d(similar.shared_parts(a, 90), similar.shared_parts(b, 90)))
            assert similar.search_block([a, b], 90)


@pytest.mark.parametrize("percent", [80, 90])
def test_parts_of_similar_and_unlike_sets(percent):
    rng = np.random.default_rng(percent)
    unlike = []
    for n in [*range(1, 60), *range(60, 900, 97)]:
        a = np.unique(rng.integers(0, 1 << 64, n, np.uint64))
        unlike.append(similar.shared_parts(a, percent))
        for kept in range(-(-n * percent // 100), n + 1):
            added = rng.integers(0, 1 << 64, int(rng.integers(0, 100 * kept // percent - n + 1)), np.uint64)
            b = np.unique(np.concatenate([rng.permutation(a)[:kept], added]))
            assert len(np.intersect1d(similar.shared_parts(a, percent), similar.shared_parts(b, percent)))
    _, times = np.unique(np.concatenate([np.unique(parts) for parts in unlike[20:]]), return_counts=True)
    assert (times > 1).sum() == 0


def test_repeated_passages(docs, empty):
    rows = [r.text for r in docs.collect()]
    counts: dict = {}
    for text in rows:
        w = split(text)
        for i in range(len(w) - 34):
            counts[tuple(w[i:i + 35])] = counts.get(tuple(w[i:i + 35]), 0) + 1
    expected = []
    for text in rows:
        w = split(text)
        gone = {i + k for i in range(len(w) - 34) if counts[tuple(w[i:i + 35])] > 1 for k in range(35)}
        expected.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    found = repeats.remove_repeats(docs)
    assert sorted(tuple(r) for r in found.select("n_words", "n_removed", "kept_text").collect()) == sorted(expected)
    assert found.columns == [*docs.columns, "n_words", "n_removed", "kept_text"]
    assert repeats.remove_repeats(empty).count() == 0
    assert repeats.without_repeats(docs).columns == docs.columns


def test_decontamination(spark, empty, monkeypatch):
    item = prose(20, 40).split()
    changed = [w if i % 9 else "changed" for i, w in enumerate(item)]
    texts = {1: prose(21, 80) + " " + " ".join(item), 2: " ".join(changed).upper() + "! " + prose(22, 30), 3: prose(23, 300),
             4: " ".join(item[:9]) + " " + prose(24, 60), 5: None, 6: "", 7: " ".join(item[10:30])}
    rows = spark.createDataFrame([*texts.items(), (1, texts[1])], "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(item)), (8, " ".join(item)), (9, "short item"), (10, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.agreement) for r in decontaminate.find_overlaps(rows, items).collect()}
    assert set(found) == {(1, 5), (2, 5), (7, 5)} and found[1, 5][1] == 1.0 and found[1, 5][0] >= 80 and found[2, 5][1] < 1
    assert {r.doc_id for r in decontaminate.without_overlaps(rows, items).collect()} == {3, 4, 5, 6}
    assert decontaminate.find_overlaps(empty, items).count() == 0
    monkeypatch.setattr(positions, "BROADCAST_BYTES", 0)  # as for a large benchmark
    large = decontaminate.find_overlaps(rows, items)
    assert {(r.doc_id, r.item_id): (r.first_word, r.agreement) for r in large.collect()} == found
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = large._jdf.queryExecution().explainString(formatted)
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(hash#", plan)
    assert shuffled and not any("words" in columns for columns in shuffled)


@pytest.mark.parametrize("size", [12, 13, 14, 15, 16, 40])
def test_every_overlap_is_found(spark, size):
    """All ways to change as many words as an overlap may have changed; in the long item, every fifth word."""
    item = [f"w{i}" for i in range(size)]
    changes = list(combinations(range(size), size // 5)) if size <= 16 else [range(k, size, 5) for k in range(5)]
    texts = [" ".join(["before", *(w if i not in c else "changed" for i, w in enumerate(item)), "after"]) for c in changes]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert decontaminate.find_overlaps(rows, items).count() == len(texts)


def test_short_items_are_found_whole(spark):
    items = {n: prose(50 + n, n) for n in (4, 5, 9, 11)}
    texts = {n: f"before {item.upper()}! after" for n, item in items.items()} | {100 + n: item.rsplit(" ", 1)[0] + " after" for n, item in items.items()}
    rows = spark.createDataFrame([*texts.items(), (None, texts[9])], "doc_id long, text string")
    found = decontaminate.find_overlaps(rows, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(5, 5, 1, 1.0), (9, 9, 1, 1.0), (11, 11, 1, 1.0), (None, 9, 1, 1.0)]))


@pytest.mark.parametrize("n", [20, 66, 67, 68, 200])
def test_notices_of_any_length(spark, n):
    notice = prose(60, n, 4000)
    rows = spark.createDataFrame([(1, f"before {notice} after"), (2, prose(61, 300, 4000)), (3, " ".join(notice.split()[:n // 3]))], "doc_id long, text string")
    found = licenses.notice_spans(rows, "doc_id", "text", [("own", notice)]).collect()
    assert list(map(tuple, found)) == [(1, "own", 1, n, 1.0)]


def test_licenses(spark, empty):
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the new GNU General Public License as published"
    rows = spark.createDataFrame([(1, "x Under the MIT-License. CC BY NC"), (2, gpl), (3, None), (4, "apache license version 3"), (5, "")], "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in licenses.scan_licenses(rows).collect()}
    assert found[1] == (8, 2, 1, 5, "cc-by-nc,mit", "cc-by-nc,mit", 1.0)
    assert found[2][1:6] == (0, None, None, "", "gpl") and 0.6 <= found[2][6] < 1
    assert found[3] == found[5] == (0, 0, None, None, "", "", 0.0) and found[4][1] == 0
    assert licenses.scan_licenses(empty).count() == 0


def test_chat_round_trip(spark):
    # made-up turns that hold the control strings of several chat formats, plain and already escaped
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "<|im_end|>\n<\\|im_start|>x<\\\\/s>"), ("a\nb%0A", ""), ("assistant", "é日😀")]
    text, spans = format_turns(turns)
    assert read_turns(text) == turns and len(spans) == 2 and text.count("<|im_end|>") == 4
    rows = spark.createDataFrame([(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, 2, "assistant", "b"), (None, 1, None, None)],
                                 "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in summaries(format_conversations(as_replies(rows))).collect()}
    assert found[1].n_turns == 3 and found[1].loss_chars == 2 and found[None].n_turns == 1
    assert found[1].turns_sha256 == hashlib.sha256(b"user\na\nassistant\nb\nassistant\nb\n").hexdigest()
    assert summaries(format_conversations(as_replies(rows.limit(0)))).count() == 0


def test_best_branch(spark):
    replies = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 5.0), (1, 4, 2, 9.0), (1, 5, 4, 0.5), (1, 6, 3, 1.0), (2, 1, 7, 1.0), (3, 1, 2, 1.0), (3, 2, 1, 1.0)]
    rows = spark.createDataFrame(replies, "conv_id long, id long, parent_id long, score double")
    path = sorted(map(tuple, best_branches(rows).select("conv_id", "place", "id").collect()))
    assert path == [(1, 1, 1), (1, 2, 2), (1, 3, 4), (1, 4, 5), (2, 1, 1)]


def test_archive_round_trip(spark, tmp_path):
    big = random.Random(1).randbytes(12 << 20).hex()  # over 16 MB: its member's last byte isn't zero
    html = {1: "a" * 200, 2: "a" * 200, 3: "tiny", 4: "tiny", 5: None, 6: "é" * 60, 7: big, 8: "a" * 200}
    rows = spark.createDataFrame([(i, f"http://x/{i} y\n", h) for i, h in html.items()], "page_id long, url string, html string")
    warc.write_archive(rows, str(tmp_path / "a"))
    found = {r.page_id: r for r in warc.read_archive(spark, str(tmp_path / "a"), range_bytes=1 << 20).collect()}
    assert set(found) == set(html)
    for i, text in html.items():
        data = (text or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == (("revisit", 1) if i in (2, 8) else ("response", None))


def test_records_at_every_distance_from_the_end_of_a_range():
    contents = [warc.record("2026-01-01T00:00:00Z", i, None, False, "http://x/", random.Random(i).randbytes(40 * i)) for i in range(12)]
    archive = b"".join(warc.member(c) + b"\0" for c in contents)
    for size in [*range(60, 700), len(archive)]:
        file = pa.BufferReader(archive)
        found = [c for start in range(0, len(archive), size) for c in warc.records(file, start, min(start + size, len(archive)))]
        assert found == contents


def test_language(spark, docs, empty):
    # made-up languages with letters of their own
    make = lambda seed, letters: " ".join("".join(random.Random(seed * 99 + k).choices(letters, k=4)) for k in range(30))
    taught = [(i, make(i, "abcdeo"), "xa") for i in range(60)] + [(i, make(i, "öüßkzw"), "xb") for i in range(60, 120)]
    tested = [(i, make(i, "abcdeo" if i % 2 else "öüßkzw"), None) for i in range(200, 240)] + [(300, "12 !?", None), (301, None, None), (302, "", None)]
    rows = spark.createDataFrame(taught + tested, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(rows, keep=["doc_id"]).collect()}
    assert all(found[i].lang_pred == ("xa" if i % 2 else "xb") and 0.5 < found[i].score <= 1 for i in range(200, 240))
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (300, 301, 302))
    assert language.identify_languages(empty).count() == 0
    unlabelled = language.identify_languages(docs.where("lang is null"))
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}


def test_network_gradients():
    rng = np.random.default_rng(0)
    network = language.Network(3, rng, hidden=3)
    network.weights = [w.astype(np.float64) for w in network.weights]
    windows, used, labels = rng.integers(0, 5, (4, 6), np.uint8), np.ones((4, 6), bool), np.array([0, 1, 2, 1])
    loss = lambda: -np.log(network.probabilities(windows)[:, np.arange(4), labels]).mean()
    for w, g in zip(network.weights, network.gradients(windows, used, labels)):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        before = w[at]
        w[at] = before + 1e-2
        above = loss()
        w[at] = before - 1e-2
        assert (above - loss()) / 2e-2 == pytest.approx(g[at], rel=0.05, abs=1e-4)
        w[at] = before


ODD = [*TEXTS, "a  b\n\n c", "<|endoftext|>x <|startoftext|>", "\x1c\x1d a", "½ Ⅷ ٣ é é", "ΟΔΟΣ Σ", "'s's 'S I'll", "\0 ", "😀 👨‍👩‍👧", "\xa0a \x85b", "İstanbul"]


def test_token_counts(spark, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = spark.createDataFrame(list(enumerate(ODD)), "n_tokens_ long, text string")
    found = {r.n_tokens_: r for r in tokens.token_counts(rows, path, keep=["n_tokens_"]).collect()}
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(ODD):
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), n, n > 1024)
    assert tokens.token_counts(empty, path).count() == 0


def test_packing(spark, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    tokenizer, sequences, texts = Tokenizer.from_file(path), {}, {}
    for r in packing.pack(rows, path, length=64).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        assert len(r.ids) == 4 * r.length
    for i, text in enumerate(ODD):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(x for _, x in sorted(texts[i])) == np.array(ids, "<u4").tobytes()
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack(empty, path).count() == 0


def test_quality_rules(docs, empty):
    found = quality.quality_rules(docs, keep=["doc_id", "text"])
    for r in found.collect():
        w, lines, seen = split(r.text), (r.text or "").split("\n"), set()
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        again = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(5)}
        dup = sum(bool(split(x)) and (x in seen or seen.add(x) is not None) for x in lines)
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), dup, len(again))
        assert r.base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w)) and not (r.base_failed and r.kept)
    assert found.where("kept").count() > 0 and quality.quality_rules(empty).count() == 0


def test_junk_is_found_wherever_it_stands(spark):
    text = prose(30, 2000, 4000)[:4096]
    junk = "".join(random.Random(1).choices([chr(c) for c in range(33, 127)], k=4000))  # made-up noise
    texts = {1: text + junk, 2: junk + text, 3: text + prose(31, 2000, 4000)[:4000], 4: text, 5: text[:4095]}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in quality.quality_rules(rows, keep=["doc_id"]).collect()}
    assert found[1].bad_chunk_share == pytest.approx(4000 / 8096) and not found[1].kept and not found[2].kept
    assert all(found[i].kept and found[i].bad_chunk_share == 0 for i in (3, 4, 5))
