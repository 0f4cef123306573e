"""Alignment of two tokenizers against a plain loop over tokens and their byte ranges."""

import hashlib
import os
from collections import Counter

import pytest

from edgeloom.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# made-up texts with signs that the two tokenizers cut in different ways
TEXTS = [None, "", " ", "plain words here", "plain words there", "naïve 漢字 🙂🙂 end", "holds a ▁ sign", "<|endoftext|> <s> </s>", "a\n\n  b\t\tc 12345", "x" * 500, "plain words here"]


def plain(texts):
    """The expected rows, by comparing every byte of both encodings."""
    from tokenizers import Tokenizer

    both = alignment.two_tokenizers(*FILES)
    library = Tokenizer.from_file(FILES[0])
    library.encode_special_tokens = True
    found = []
    for text in texts:
        a = library.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = both.b.encode(text) if text else []
        cut = [[vocabulary[i].as_py() for i in ids] for vocabulary, ids in ((both.bytes_a, a), (both.bytes_b, b))]
        if not text or any(b"".join(c) != b" " + text.encode() for c in cut):
            found.append((0, 0, "", []))
            continue
        owners = [[k for k, piece in enumerate(c) for _ in piece] for c in cut]
        links = sorted(set(zip(*owners, strict=True)))
        groups, left, right = [], [], []
        for k, (i, j) in enumerate(zip(*owners, strict=True)):
            left, right = left + [i] * (i not in left), right + [j] * (j not in right)
            if k + 1 == len(owners[0]) or (owners[0][k + 1] != i and owners[1][k + 1] != j):
                groups.append(",".join(str(a[x]) for x in left) + "|" + ",".join(str(b[x]) for x in right))
                left, right = [], []
        found.append((len(a), len(b), ";".join(groups), [(a[i], b[j]) for i, j in links]))
    counts = Counter(pair for row in found for pair in set(row[3]))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    return [(n_a, n_b, text.count(";") + 1 if text else 0, len(links), hashlib.sha256(text.encode()).hexdigest() if text else "", sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links))
            for n_a, n_b, text, links in found]


@pytest.mark.parametrize("common", [1, 20, 100_000])
def test_links_and_counts_equal_a_plain_loop(spark, monkeypatch, common):
    monkeypatch.setattr(alignment, "AT_ONCE", 60)
    docs = spark.createDataFrame([(None if i == 3 else i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string").repartition(3)
    found = alignment.aligned(docs, *FILES)
    rows = alignment.with_pair_counts(found, alignment.pair_counts(found), common).collect()
    assert sorted(tuple(r)[1:] for r in rows) == sorted(plain(TEXTS))
    assert {r["doc_id"] for r in rows} == {None, *range(11)} - {3}


def test_odd_rows_and_no_rows(documents, nothing):
    for docs in (documents, nothing):
        found = alignment.aligned(docs, *FILES)
        assert alignment.with_pair_counts(found, alignment.pair_counts(found)).count() == docs.count()
