"""Token counts against the tokenizer library itself, on small made-up texts."""

from __future__ import annotations

import os

from tillroll.llm import token_counts

SCHEMA = "doc_id long, text string, row long, tokens long"


def test_counts_equal_the_library(spark, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        content = file.read()
    texts = ["The cat's hat, isn't IT? 123 é É", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
             "　wide space\tand\x0btabs\x1c ", None, "", " \n", "İstanbul ΣΣ ﷺ \U0001f600\U0001f600",
             "long" * 5000, "word " * 20000, "the the the"]
    rows = [(i, t, 1, 2) for i, t in enumerate(texts)] + [(3, "again", 1, 2), (None, "no id", 1, 2), (9, "the the the", 1, 2)]
    tokenizer = Tokenizer.from_str(content)
    expected = sorted((r[0] if r[0] is not None else -1, len((r[1] or "").encode()),
                       len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    # With all words common, a few common, and none.
    for one_in in (1 << 20, 10, 1):
        monkeypatch.setattr(token_counts, "COMMON_ONE_IN", one_in)
        got = token_counts.count_tokens(docs, content).collect()
        assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_bytes, r.n_tokens) for r in got) == expected
    assert token_counts.count_tokens(docs.limit(0), content).collect() == []
