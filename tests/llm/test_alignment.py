"""Aligned tokens of two vocabularies against the libraries' own tokens."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ratingflow.llm.alignment import align_tokens
from ratingflow.llm.token_counts import load_encoding


@pytest.fixture(scope="module")
def folder():
    found = os.environ.get("TOKENIZER_DIR")
    if not found:
        pytest.skip("TOKENIZER_DIR is not set")
    return found


def groups_of(ids, ends, common):
    sizes, at = [], 0
    for k, end in enumerate(ends, 1):
        if end in common:
            sizes.append(k - at)
            at = k
    return sizes, [ids[k - 1] for k in accumulate(sizes)]


def test_alignment_matches_the_libraries(spark, odd_rows, no_docs, folder):
    a_path, b_path = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    # invented texts with white space, special strings and characters in odd places
    rows = [*odd_rows, (70, " lead  two\n\n  lines\t. "), (71, "<|endoftext|> <s> <0x41>"), (72, "a▁b"), (73, "日本語 ☃é\x00"), (None, "x y"), (60, "x y")]
    a_library, b_library = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a_library.encode_special_tokens = True
    expected, counts = [], Counter()
    for i, text in rows:
        a, b_ids = a_library.encode(f" {text}", add_special_tokens=False), b_library.encode(text or "")
        if not text or "▁" in text:
            expected.append((i, [], [], [], [], []))
            continue
        a_ids = a.ids
        # each letter of a byte-level token stands for one byte
        a_ends = list(accumulate(len(token) for token in a.tokens))
        b_ends = list(accumulate(1 if b_library.is_byte(k) else len(b_library.id_to_piece(k).replace("▁", " ").encode()) for k in b_ids))
        common = {*a_ends} & {*b_ends}
        (a_sizes, a_last), (b_sizes, b_last) = groups_of(a_ids, a_ends, common), groups_of(b_ids, b_ends, common)
        links = list(zip(a_last, b_last, strict=True))
        counts.update(links)
        expected.append((i, a_ids, b_ids, a_sizes, b_sizes, links))
    highest = {}
    for (_, b), count in counts.items():
        highest[b] = max(count, highest.get(b, 0))
    expected = [(*row, [counts[link] for link in links], [counts[link] == highest[link[1]] for link in links]) for *row, links in expected]
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in rows], "doc_id long, text string, counts int, id string")
    found = [tuple(row) for row in align_tokens(docs.repartition(3), a_path, b_path).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert align_tokens(no_docs, a_path, b_path).count() == 0


def test_long_white_space_is_encoded_whole(folder):
    encoding = load_encoding(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    for space in (" ", "\n", "\t \n"):
        short, long = space * 100_000, space * 1_000_000
        for text in (f"a{short}b", f"{short}", f"a {short}", f"{short}b c{short} d"):
            assert encoding.encode_ordinary(text) == encoding.encoding.encode_ordinary(text)
        assert encoding.encoding.decode(encoding.encode_ordinary(f"a{long}b")) == f"a{long}b"
