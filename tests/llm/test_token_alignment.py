"""Aligned tokens against a plain merge of both tokenizers' output, on made-up texts."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from aqflow.llm import token_alignment
from aqflow.llm.tables import written

TEXTS = ["The quick brown fox.", "the quick  brown\tfox\r\n", "Élan vital — 北京 🙂🙂", "a", " ", None, "",
         "<|endoftext|> and </s> are text here", "x" * 3000, "nul \x00 byte", "ﬁ ligature é",
         "one two three " * 400, "The quick brown fox.", "▁ underscore", "12345 67,8.9"]


def plain(texts):
    """Groups and links of each text, one token after another."""
    folder = os.environ["TOKENIZER_DIR"]
    bytewise = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_VOCABULARY))
    bytewise.encode_special_tokens = True
    piecewise = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder, token_alignment.PIECE_VOCABULARY))
    letters, found = token_alignment.byte_letters(), []
    for text in texts:
        whole = b" " + (text or "").encode()
        a = [(i, bytes(letters[c] for c in bytewise.id_to_token(i)))
             for i in bytewise.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(piecewise.id_to_piece(i)[3:5], 16)]) if piecewise.is_byte(i)
              else piecewise.id_to_piece(i).replace("▁", " ").encode()) for i in piecewise.encode(text or "")]
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            found.append([])
            continue
        groups, left, right, at_a, at_b = [], [], [], 0, 0
        while a or b:
            if at_a <= at_b:
                number, token = a.pop(0)
                left, at_a = left + [number], at_a + len(token)
            else:
                number, token = b.pop(0)
                right, at_b = right + [number], at_b + len(token)
            if at_a == at_b:
                groups.append((left, right))
                left, right = [], []
        found.append(groups)
    return found


@pytest.mark.parametrize("sent_pairs", [0, 5, 500_000])
def test_groups_links_and_counts(spark, monkeypatch, sent_pairs):
    monkeypatch.setattr(token_alignment, "SENT_PAIRS", sent_pairs)
    docs = spark.createDataFrame([(at, text, "x", 1) for at, text in enumerate(TEXTS)],
                                 "doc_id bigint, text string, row string, n_a int").repartition(3)
    rated = token_alignment.rate_links(written(token_alignment.align_texts(docs), "test-aligned"))
    got = {r.doc_id: r for r in rated.collect()}
    assert len(got) == len(TEXTS)
    groups = plain(TEXTS)
    links = [[(a, b) for left, right in doc for a in left for b in right] for doc in groups]
    documents = Counter(pair for doc in links for pair in set(doc))
    best = {a: max(n for (x, _), n in documents.items() if x == a) for a, _ in documents}
    for at, doc in enumerate(groups):
        row = got[at]
        assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in doc)
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (
            sum(len(a) for a, _ in doc), sum(len(b) for _, b in doc), len(doc), len(links[at]))
        assert row.count_sum == sum(documents[pair] for pair in links[at])
        assert row.n_best == sum(documents[pair] == best[pair[0]] for pair in links[at])
    assert sum(not doc for doc in groups) >= 2 and len(groups[0]) > 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_alignment.rate_links(written(token_alignment.align_texts(docs), "test-empty")).count() == 0
