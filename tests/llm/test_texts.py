"""Packing, pieces, shards, pages and rules against plain calculations on small texts."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgeloom.llm import packing, pages, pieces, rules, sharding

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_files = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
ODD = ["", " ", "  a  b\n\n c's 12x \t\r\n", "<s> <|endoftext|>", "a<|endoftext|>b", "x\x00 漢字 é 🙂 ▁x ﬁ m². ²", "a" * 300, " " * 50]


@needs_files
def test_packing_loses_no_token_and_fills_sequences(documents, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    assert all(packing.token_ids(t, path).tolist() == library.encode(t, add_special_tokens=False).ids for t in ODD)
    rows = packing.pack(documents, path, 64).collect()
    texts = [r["text"] or "" for r in documents.collect()]
    assert sum(r["length"] for r in rows) == sum(len(library.encode(t, add_special_tokens=False).ids) + 1 for t in texts)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by_sequence.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(x[1] for x in parts[:k]) for k in range(len(parts))]
        assert sum(p[1] for p in parts) <= 64
    assert next(r for r in rows if r["doc_id"] == 5)["ids_crc32"] == zlib.crc32(b"\0" * 4)
    assert packing.pack(nothing, path).count() == 0


def test_pieces_fit_bins_exactly():
    lengths = [7] * 20 + [5] * 20 + [3] * 20
    assert max(b for b, _ in packing.sum_of_squares(lengths, 10)) + 1 == sum(lengths) // 10
    assert packing.cut(10, 4) == [(0, 2), (2, 4), (6, 4)] and packing.cut(8, 4) == [(0, 4), (4, 4)] and packing.cut(3, 4) == [(0, 3)]


def test_every_piece_goes_where_the_sum_of_squares_is_least():
    pick = np.random.default_rng(4)
    for _ in range(200):
        lengths = pick.integers(1, 11, 25).tolist()
        gaps = []
        for size, (home, offset) in zip(lengths, packing.sum_of_squares(lengths, 10), strict=True):
            total = lambda gaps: sum(gaps.count(g) ** 2 for g in set(gaps) - {0})
            choices = [total(gaps[:k] + [g - size] + gaps[k + 1 :]) for k, g in enumerate(gaps) if g >= size] + [total([*gaps, 10 - size])]
            gaps += [10] * (home == len(gaps))
            assert gaps[home] == 10 - offset
            gaps[home] -= size
            assert total(gaps) == min(choices)


@needs_files
def test_pieces_equal_the_library(documents, nothing):
    import sentencepiece

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), pieces.piece_table(path)
    texts = ODD + [r["text"] or "" for r in documents.collect()]
    for t in texts:
        ids = library.encode(t)
        assert own.ids_of(t) == ids and own.decode(ids) == library.decode(ids)
    assert pieces.encode_pieces(documents, path).count() == documents.count()
    assert pieces.encode_pieces(nothing, path).count() == 0


def test_shards_differ_by_one_row_and_hold_the_mixture(spark, documents, nothing):
    rows = spark.range(1003).select("id", F.when(F.col("id") % 3 == 0, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"))
    placed = sharding.interleave(rows, 7, order=["id"]).collect()
    for shard in range(7):
        own = [r for r in placed if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own))) and len(own) in (143, 144)
        assert 45 <= sum(r["source"] == "big" for r in own) <= 51
    assert sharding.interleave(documents.drop("shard"), 3, order=["doc_id", "text"]).count() == documents.count()
    assert sharding.interleave(nothing.drop("shard"), 3, order=["doc_id", "text"]).count() == 0


def test_articles_without_what_surrounds_them(spark):
    # made-up pages of two hosts, one of them without an article element
    shell = "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav>menu</nav><div class='cookie-notice'>Accept</div>{}<footer>end</footer>"
    body = "<article><h1>Title {0}</h1><p><b>First &amp; {0}<br><p>second\n  line {0}<div class='comments'>no</div></article>"
    other = "<div id='main'><p>Text {0} is long enough</p><form>name</form><p>x &lt; y</p></div><aside>more</aside>"
    rows = [(i, f"http://a.example/{i}", shell.format(body.format(i))) for i in range(30)] + [(100 + i, f"http://b.example/{i}", shell.format(other.format(i))) for i in range(5)]
    rows += [(200, None, None), (201, "http://a.example/x", ""), (202, "c.example", "plain < text <b>bold</b><!-- open")]
    found = {r["page_id"]: r["text"] for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\nFirst & 3\nsecond line 3"
    assert found[102] == "Text 2 is long enough\nx < y"
    assert found[200] == found[201] == "" and found[202] == "plain < text bold"


@pytest.mark.parametrize("page", [
    "<body class='home has-sidebar'><p>{}</p><div class='sidebar'>more</div></body>",
    "<body><article class='post comments-open'><p>{}</p></article><div class='comments'>more</div></body>",
    "<body><form action='/'><div><p>{}</p></div><div class='ad'>more</div></form></body>",
    "<body><article data-title='The hidden city'><p>{}</p></article><div hidden>more</div></body>",
])
def test_names_and_forms_never_drop_the_article(spark, page):
    text = "A made-up article that is longer than all around it"
    assert pages.main_text(spark.createDataFrame([(1, "http://a.example/", page.format(text))], "page_id long, url string, html string")).first()["text"] == text


def test_fixed_text_is_told_by_the_pages_that_show_it(spark):
    # made-up pages of one host: text twice a page, a box on every third page, a repeated article, and odd pages
    box = "<div class='box'>Made with care</div>"
    page = "<html><body><div><p>Read on</p><p>{}</p>{}<p>Read on</p></div></body></html>"
    texts = {i: "The same article again" if i % 4 == 0 else f"Article number {i}" for i in range(24)}
    rows = [(i, page.format(t, box if i % 3 == 0 else "")) for i, t in texts.items()] + [(100, None), (101, ""), (102, "plain"), (103, "<table><tr><td>Built otherwise</table>")]
    found = {r["page_id"]: r["text"] for r in pages.main_text(spark.createDataFrame([(i, "http://a.example/", p) for i, p in rows], "page_id long, url string, html string")).collect()}
    assert found == texts | {100: "", 101: "", 102: "plain", 103: "Built otherwise"}


@pytest.mark.parametrize(("page", "text"), [
    ("<p data-x=it's>First words.</p><p>It isn't long > short</p>", "First words.\nIt isn't long > short"),
    ('<p title="5" tall">First words</p>', "First words"),
    ("<p title='a>b' lang=en>First</p><p title = \"c>d\">words</p><a href=/x/>here</a>", "First\nwords\nhere"),
    ('<p title="never closed>First words</p>', "First words"),
])
def test_quotes_open_a_value_only_after_an_equals_sign(page, text):
    assert pages.article(page, [], set()) == text


def test_repeated_articles_and_rare_fixed_text(spark):
    # made-up pages of one host: several crawls of an article in an element of its own name, and a small section with a note
    page = "<html><body><div id='{}'><p>{}</p><p>Seen {} times</p></div>{}</body></html>"
    note = "<div class='box'>Part of a small section</div>"
    rows = [(i, page.format("story-flood", "A made-up article about a flood that came at night", i, "")) for i in range(8)]
    rows += [(i, page.format("story", f"Another article, number {i}, which is just as long as that", i, note if i < 16 else "")) for i in range(8, 120)]
    found = {r["page_id"]: r["text"] for r in pages.main_text(spark.createDataFrame([(i, "http://a.example/", p) for i, p in rows], "page_id long, url string, html string")).collect()}
    assert found[3] == "A made-up article about a flood that came at night\nSeen 3 times"
    assert found[9] == "Another article, number 9, which is just as long as that\nSeen 9 times"


def test_all_trusted_documents_count(spark, tmp_path):
    n = 40_000
    spark.range(n).selectExpr("id as doc_id", "concat('word', id) as text").write.parquet(str(tmp_path / "documents.parquet"))
    spark.range(0, n, 1, 4).selectExpr("id as doc_id", "1 as quality").write.parquet(str(tmp_path / "labels.parquet"))
    raw = np.bincount([rules.features(f"word{i}")[0] for i in range(n)], minlength=rules.BUCKETS)
    share = (raw + 1) / (raw + 1).sum()
    expected = np.log((raw + rules.BUCKETS * share) / (n + rules.BUCKETS) / share)
    rows = rules.quality_rules_query(spark, str(tmp_path)).select("doc_id", "log_ratio").collect()
    assert len(rows) == n and all(abs(r["log_ratio"] - expected[rules.features(f"word{r['doc_id']}")[0]]) < 1e-4 for r in rows)


def test_rules_count_words_lines_and_repeats(documents, nothing):
    assert rules.repeated_words(b"a b c x a b c".split()) == 6 and rules.repeated_words(b"a a a a".split()) == 4 and rules.repeated_words([b"a"]) == 0
    assert rules.repeated_lines("a\n\n\nb\na\na ") == 1
    rows = rules.with_rules(documents.select("doc_id", "text"), np.zeros(rules.BUCKETS)).collect()
    assert len(rows) == documents.count() and {r["n_words"] for r in rows if r["doc_id"] in (4, 5, 9)} == {0}
    assert rules.with_rules(nothing.select("doc_id", "text"), np.zeros(rules.BUCKETS)).count() == 0
