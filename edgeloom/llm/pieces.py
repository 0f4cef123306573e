"""Subword encoding with a byte-pair vocabulary of pieces, in time linear in the text.

The encoding of every prefix of a word ends in exactly one token, and the rest
of it is the encoding of a shorter prefix. So the table of last tokens is
filled from left to right: an automaton finds all pieces that end at a place,
and the one that may follow the last token before it is kept. Two tokens may
stand side by side if merging their joint text gives just these two.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from edgeloom.llm.common import Memo, map_batches, table

SPACE = "▁"
#: Kinds of pieces in a model file.
NORMAL, BYTE = 1, 6
#: Superscript digits are signs here, since pieces join them to punctuation.
LETTER, SIGN = "[^\\W_¹²³]", f"(?:[^\\w{SPACE}\n]|[_¹²³])"
#: Ways to split a text into words, finest first: (what a piece across two words would hold, a word).
SPLITS = [
    (f"[^{SPACE}]{SPACE}|[^\n]\n|\n[^\n]|{LETTER}{SIGN}|{SIGN}{LETTER}", f"\n|{SPACE}*{LETTER}+|{SPACE}*{SIGN}+|{SPACE}+"),
    (f"[^{SPACE}]{SPACE}|[^\n]\n|\n[^\n]", f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+"),
    ("(?!)", "(?s).+"),
]


class PieceTable:
    """Encodes and decodes text with the vocabulary of a model file.

    ``pieces`` are (text, score, kind) in the order of their ids. Characters
    that no piece holds become the ids of their UTF-8 bytes. A text is encoded
    word by word where no piece reaches over a word's start.
    """

    def __init__(self, pieces: list[tuple[str, float, int]]):
        self.text = [p[0] for p in pieces]
        self.score = {p[0]: p[1] for p in pieces if p[2] == NORMAL}
        self.ids = {p[0]: i for i, p in enumerate(pieces) if p[2] == NORMAL}
        self.byte_ids = {int(p[0][3:5], 16): i for i, p in enumerate(pieces) if p[2] == BYTE}
        self.bytes = {i: b for b, i in self.byte_ids.items()}
        self.matches = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.matches.add_word(piece, (i, len(piece)))
        self.matches.make_automaton()
        self.words = re.compile(next(split for crossing, split in SPLITS if not any(re.search(crossing, p) for p in self.ids)))
        self.adjacent = Memo(lambda pair: self.merged(self.text[pair[0]] + self.text[pair[1]]) == [self.text[pair[0]], self.text[pair[1]]], 1_000_000)
        self.whole = Memo(lambda i: self.merged(self.text[i]) == [self.text[i]])
        self.encoded = Memo(self.encode_word, 500_000)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by the rule itself: join the best pair, leftmost first, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda k: (self.score.get(parts[k] + parts[k + 1], -1e300), -k))
            if parts[best] + parts[best + 1] not in self.score:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def last_tokens(self, word: str) -> list[tuple[int, int]]:
        """For each end of a prefix, its last token and that token's length; id -1 is a character without a piece."""
        last = [(-1, 1)] * len(word)
        done = -1
        for end, (i, length) in self.matches.iter(word):
            if end == done:
                continue
            start = end - length + 1
            before = last[start - 1][0] if start else -1
            if self.adjacent[before, i] if before >= 0 else self.whole[i]:
                last[end] = (i, length)
                done = end
        return last

    def encode_word(self, word: str) -> tuple[int, str, str]:
        """The number of ids, the ids joined by commas, and the decoded text of a word."""
        last, end, ids = self.last_tokens(word), len(word) - 1, []
        while end >= 0:
            i, length = last[end]
            ids += [i] if i >= 0 else [self.byte_ids[b] for b in reversed(word[end].encode())]
            end -= length
        ids.reverse()
        return len(ids), ",".join(map(str, ids)), self.surface(ids)

    def surface(self, ids: list[int]) -> str:
        """The text of ids; runs of byte ids are decoded together."""
        out, raw = [], bytearray()
        for i in ids:
            if i in self.bytes:
                raw.append(self.bytes[i])
                continue
            if raw:
                out.append(raw.decode(errors="replace"))
                raw.clear()
            out.append(self.text[i].replace(SPACE, " "))
        return "".join(out) + raw.decode(errors="replace")

    def encode(self, text: str | None) -> list[tuple[int, str, str]]:
        """The words of a text as ``encode_word`` gives them. A space is set before the text; an empty text has no ids."""
        if not text:
            return []
        return [self.encoded[w] for w in self.words.findall(SPACE + text.replace(" ", SPACE))]

    def ids_of(self, text: str | None) -> list[int]:
        return [int(i) for _, ids, _ in self.encode(text) for i in ids.split(",")]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space set before it."""
        text = self.surface(ids)
        return text[1:] if ids and self.text[ids[0]].startswith(SPACE) else text


@lru_cache(maxsize=2)
def piece_table(path: str) -> PieceTable:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    kind = lambda i: BYTE if model.is_byte(i) else 0 if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else NORMAL
    return PieceTable([(model.id_to_piece(i), model.get_score(i), kind(i)) for i in range(model.get_piece_size())])


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """For each row its number of ids, and SHA-256 digests of the ids joined by commas and of the decoded text.

    A null text counts as empty: no ids, and the digests of an empty string.
    Repeated rows stay; columns other than ``doc_id`` and ``text`` are ignored.
    """

    def digests(columns: dict) -> Iterator[tuple]:
        pieces = piece_table(model)
        for doc_id, text in zip(columns["doc_id"], columns["text"], strict=True):
            words = pieces.encode(text)
            decoded = "".join([w[2] for w in words])[1:]
            yield (doc_id, sum([w[0] for w in words]), hashlib.sha256(",".join([w[1] for w in words]).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())

    kind = dict(docs.dtypes)["doc_id"]
    return map_batches(docs.select("doc_id", "text"), f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string", digests, 200)


def encoded_documents_query(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's pieces and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_pieces(table(spark, tables_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
