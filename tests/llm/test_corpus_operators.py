"""Corpus operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ratingflow.llm.fingerprints import _of_texts, compare_edits, likeness
from ratingflow.llm.language import identify_languages, learn_languages
from ratingflow.llm.mixing import mix_sources
from ratingflow.llm.near_duplicates import near_duplicates
from ratingflow.llm.nearest import highest_products
from ratingflow.llm.passages import remove_repeated_passages
from ratingflow.llm.pieces import PieceEncoder, encode_pieces
from ratingflow.llm.quality import REACH, TOKENS, WIDTH, _index_vectors, context_vectors, learn_quality, score_quality, tokens
from ratingflow.llm.text import text_bytes
from ratingflow.llm.token_counts import length_histogram, load_encoding
from ratingflow.llm.totals import sum_arrays
from ratingflow.llm.warc import read_warc, record_number, write_warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def vocabulary(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_near_duplicates_match_all_pairs(odd_docs, odd_rows):
    sets = {}
    for i, text in odd_rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates(odd_docs).collect()}
    assert found == {i: (len(x), group[i]) for i, x in sets.items()}
    assert len(set(group.values())) < len(group) - 10


def test_repeated_passages_match_all_windows(odd_docs, odd_rows):
    words, first = {i: WORD.findall(text or "") for i, text in odd_rows}, {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    expected = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < i for j in range(50)}
        expected[i] = (" ".join(x for k, x in enumerate(own) if k not in gone), len(own), len(gone))
    rows = remove_repeated_passages(odd_docs, keep=["score"]).collect()
    assert {row.doc_id: (row.kept_text, row.n_words, row.n_removed) for row in rows} == expected
    assert {row["row"].score for row in rows} == {"y"}
    assert sum(x[2] for x in expected.values()) > 500


def test_source_mix_meets_targets(odd_docs, odd_rows):
    rows = mix_sources(odd_docs).collect()
    assert sorted(rows) == sorted(mix_sources(odd_docs.repartition(3)).collect())
    assert {row.doc_id: row.size for row in rows} == {i: len(WORD.findall(text or "")) for i, text in odd_rows}
    total = sum(row.size for row in rows)
    targets = {row.source: (row.source_size, row.target) for row in rows}
    assert sum(target for _, target in targets.values()) == pytest.approx(total)
    assert all(target <= 3 * size + 1e-6 for size, target in targets.values())
    assert all(0 <= row.taken <= 3 * row.size for row in rows)
    for source, (_, target) in targets.items():
        own = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in own) - target) <= max(row.size for row in own)


def test_pieces_match_the_library_and_their_spans(odd_docs, odd_rows):
    path = vocabulary("piece_bpe_32k.model")
    library, texts = sentencepiece.SentencePieceProcessor(model_file=path), dict(odd_rows)
    for row in encode_pieces(odd_docs, path).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode(text, add_bos=True, add_eos=True)
        assert row.decoded == library.decode(row.ids)
        data = text.encode()
        spans = list(zip(row.starts, row.ends, strict=True))[1:-1]
        assert b"".join(data[a:b] for a, b in spans) == data


def test_spans_by_surface_cover_the_text():
    encoder = PieceEncoder(vocabulary("piece_bpe_32k.model"))
    for text in ("héllo wörld ☃", " a  b", "x"):
        data = text.encode()
        ids, starts, ends = encoder._by_surface(*encoder.normalize(data))
        assert ids.tolist() == encoder.library.encode(text)
        assert b"".join(data[a:b] for a, b in zip(starts, ends, strict=True)) == data


def test_character_map_normalises_like_the_library(tmp_path):
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True)
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    spec = rules.serialized_normalizer_spec()
    size, head = len(spec), bytearray(b"\x1a")
    while size > 127:
        head.append(size & 127 | 128)
        size >>= 7
    path = tmp_path / "folding.model"
    path.write_bytes(model + bytes(head) + bytes([size]) + spec)
    encoder = PieceEncoder(str(path))
    assert encoder.map
    for text in ("", "  ﬁne  Ⅷ ①½ ", "ＡＢＣ　ｄ", "éa\tb\r\n", "한국어 ㎞", "a"):
        ids, starts, ends = encoder.encode(text.encode())
        assert ids.tolist() == encoder.library.encode(text)
        assert (starts <= ends).all() and (len(ends) == 0 or ends[-1] <= len(text.encode()))


def test_length_histogram_counts_tokens(odd_docs, odd_rows):
    path = vocabulary("byte_bpe_50k.tiktoken")
    lengths = [len(load_encoding(path).encode_ordinary(text or "")) for _, text in odd_rows]
    rows = length_histogram(odd_docs, path).collect()
    assert sorted(row.n_tokens for row in rows) == sorted(set(lengths))
    for row in rows:
        assert row.documents == lengths.count(row.n_tokens)
        assert row.documents_above == sum(x > row.n_tokens for x in lengths)
        assert row.tokens_within == sum(x for x in lengths if x <= row.n_tokens)
        assert row.tokens_truncated == sum(min(x, row.n_tokens) for x in lengths)


def test_fingerprints_survive_edits(odd_docs, odd_rows):
    ordered = sorted(((i, text or "") for i, text in odd_rows), reverse=True)
    rows = {row.doc_id: row for row in compare_edits(odd_docs).collect()}
    for k, (i, text) in enumerate(ordered):
        following, row = ordered[(k + 1) % len(ordered)], rows[i]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[1][:cut]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint == row.edited_fingerprint) or text != edited
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    long = [rows[i] for i, text in ordered[:-30] if len(text) > 300]
    assert np.mean([row.near_edited for row in long]) > 0.3


def test_fingerprints_compare_texts_of_any_length():
    draw = random.Random(3)
    for size in (100, 300, 390, 410, 1000, 5000):
        texts = ["".join(draw.choice("abcdefgh ") for _ in range(size)) for _ in range(20)]
        whole, shorter = _of_texts(texts), _of_texts([text[: size * 9 // 10] for text in texts])
        assert likeness(whole, shorter).mean() > 0.6
        assert likeness(whole, np.roll(whole, 1, 0)).mean() < 0.1


def test_highest_products_match_brute_force(spark):
    draw = random.Random(3)
    vectors = [(i, [draw.choice((-0.5, 0.1, 0.25, 0.7)) for _ in range(6)]) for i in range(300)]
    vectors += [(i, [0.7] * 6) for i in range(300, 340)]
    broken = [(400, None), (401, [None] + [0.1] * 5), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (404, [1.0]), (None, [0.1] * 6), (405, [])]
    table = spark.createDataFrame(vectors + broken, "vec_id long, embedding array<float>").repartition(4)
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in vectors}
    expected = []
    for query in (i for i in whole if i % 20 == 0):
        scored = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)]
    found = highest_products(table, table.filter("vec_id % 20 = 0")).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert highest_products(table.limit(0), table).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = {1: "é☃" * 700, 2: "é☃" * 700, 9: "é☃" * 700, -5: None, 7: "x" * 999, 8: "x" * 999, 2**62: "\r\n\r\nWARC/1.1\r\n" * 200}
    rows = spark.createDataFrame([*((i, "http://a\r\nb", text) for i, text in pages.items()), (None, None, "lost")], "page_id long, url string, html string")
    write_warc(rows, f"{tmp_path}/pages", segment_chars=100)
    found = {}
    for row in read_warc(spark, f"{tmp_path}/pages").withColumn("page", record_number(F.col("record_id"))).collect():
        found[row.page] = row.payload
        data = (pages[row.page] or "").encode()
        assert row.payload_digest == f"sha1:{hashlib.sha1(data).hexdigest()}"
        assert row.record_type == ("revisit" if row.page in (1, 2) else "response")
    assert found == {i: None if i in (1, 2) else (text or "").encode() for i, text in pages.items()}


def test_languages_and_quality_on_held_out_rows(spark, sf_dir):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = learn_languages(docs.filter("doc_id % 4 > 0"))
    right = identify_languages(docs.filter("doc_id % 4 = 0"), model).join(docs, "doc_id")
    assert right.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    model = learn_quality(docs, labels.filter("doc_id % 4 > 0"))
    scored = score_quality(docs.filter("doc_id % 4 = 0"), model).join(labels, "doc_id")
    assert scored.agg(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.93


@pytest.mark.parametrize("partitions", [1, 8])
def test_context_vectors_are_plain_sums(spark, odd_rows, partitions):
    rows = [(text,) for _, text in odd_rows] + [("often " * 40_000,)]
    places, signs = _index_vectors()
    sums = np.zeros((TOKENS, WIDTH))
    for (text,) in rows:
        found, _ = tokens(*text_bytes(pa.array([text], pa.string())))
        for step in range(1, REACH + 1):
            for own, other in ((found[:-step], found[step:]), (found[step:], found[:-step])):
                np.add.at(sums, (own[:, None], places[other]), signs[other])
    assert np.abs(sums).max() > 70_000
    sums -= sums.sum(0) * (np.abs(sums).sum(1, keepdims=True) / np.abs(sums).sum())
    expected = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)
    vectors = context_vectors(spark.createDataFrame(rows, "text string").repartition(partitions))
    np.testing.assert_allclose(vectors, expected, atol=1e-4)


def test_sums_refuse_fractions(spark):
    with pytest.raises(Exception, match="expected an array of int64"):
        sum_arrays(spark.range(1), lambda batches: np.full(3, 0.5), 3)


def test_odd_rows_and_empty_tables(odd_docs, odd_rows, no_docs, spark):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1)], "doc_id long, quality int")
    model = learn_languages(odd_docs)
    found = {row.doc_id: row for row in identify_languages(odd_docs, model).collect()}
    assert len(found) == len(odd_rows)
    assert {i for i, row in found.items() if row.lang_pred == "und"} == {60, 61, 62}
    scored = score_quality(odd_docs, learn_quality(odd_docs, labels))
    assert scored.filter("score between 0 and 1").count() == len(odd_rows)
    assert identify_languages(odd_docs, learn_languages(no_docs)).filter("lang_pred = 'und'").count() == len(odd_rows)
    assert score_quality(no_docs, learn_quality(no_docs, labels)).count() == 0
    assert near_duplicates(no_docs).count() == remove_repeated_passages(no_docs).count() == 0
    assert mix_sources(no_docs).count() == compare_edits(no_docs).count() == 0
    assert encode_pieces(no_docs, vocabulary("piece_bpe_32k.model")).count() == 0
    assert length_histogram(no_docs, vocabulary("byte_bpe_50k.tiktoken")).count() == 0
