"""Removal of repeated runs against a plain search through all runs of twenty words."""

import random

import pytest

from edgeloom.llm import common, repeats


def plain(rows):
    seen, found = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - 19):
            run = tuple(words[k : k + 20])
            if run in seen:
                gone.update(range(k, k + 20))
            seen.add(run)
        found.append((doc_id, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return found


@pytest.mark.parametrize("group_bytes", [300, 8 << 20])
def test_repeats_equal_a_plain_search(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(repeats, "PART_BYTES", 2 * group_bytes)
    pick = random.Random(3)
    words = lambda n: " ".join(f"w{pick.randrange(4000)}" for _ in range(n))
    shared = [words(n) for n in (19, 20, 21, 35, 60)]
    texts = [" ".join(words(pick.randrange(30)) + pick.choice([" ", "\n\t"]) + pick.choice(shared) for _ in range(pick.randrange(5))) for _ in range(80)]
    texts += ["again " * 50, "again " * 19, "again " * 20, "a b " * 30, None, "", " \n", texts[5], texts[5].upper(), "é ü " * 25]
    rows = list(enumerate(texts))
    pick.shuffle(rows)
    rows += [(3, texts[3]), (3, "another text"), (None, texts[9]), (None, texts[9]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as grp", "'x' as kept")
    found = repeats.without_repeats(docs).collect()
    assert sorted(map(repr, [(r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in found])) == sorted(map(repr, plain(rows)))
    assert all(sum(p["end"] - p["start"] for p in r["repeats"]) == r["n_removed"] and all(p["end"] - p["start"] >= 20 for p in r["repeats"]) for r in found)


@pytest.mark.parametrize("size", [1, 7, 64, 1 << 19])
def test_words_are_hashed_alike_wherever_slices_end(monkeypatch, size):
    texts = [b"", b" ", b"one two", b"two\n\tone ", b"x" * 300, "é ü é".encode(), b" x" + b"x" * 299, b"a"]
    expected = [t.split() for t in texts]
    monkeypatch.setattr(common, "SLICE_BYTES", size)
    counts, hashes = common.hashed_texts(texts)
    words = [w for t in expected for w in t]
    assert counts.tolist() == [len(t) for t in expected] and len(hashes) == len(words)
    assert len({(w, h) for w, h in zip(words, hashes.tolist(), strict=True)}) == len(set(words)) == len(set(hashes.tolist()))
    assert common.hashed_texts([])[0].tolist() == []


def test_odd_rows_and_no_rows(documents, nothing):
    for docs in (documents, nothing):
        assert repeats.without_repeats(docs).count() == docs.count()
