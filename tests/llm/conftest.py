"""Rows with the oddities that operators must bear: nulls, empty and long texts, ties, repeats and clashing columns."""

from __future__ import annotations

import random

import pytest

KINDS = "doc_id long, text string, lang string, source string, n_chars long, id string, score string, size int, node int"


def make_docs(spark, rows):
    """Documents from (id, text) pairs, with extra columns whose names operators use themselves."""
    full = [(i, text, "en", f"s{k % 4}" if k % 5 else None, 0, "x", "y", 1, 2) for k, (i, text) in enumerate(rows)]
    return spark.createDataFrame(full, KINDS)


@pytest.fixture(scope="session")
def odd_rows():
    """Invented texts: near copies, shared passages, and odd rows."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 6)))
    passage = [word() for _ in range(70)]
    rows = []
    for i in range(30):
        text = [word() for _ in range(draw.randint(1, 160))]
        if i % 3 == 0:
            text[len(text) // 2 : len(text) // 2] = passage[draw.randint(0, 10) :]
        rows.append((i, " ".join(text)))
    for i in range(30, 60):
        text = rows[i % 4][1].split(" ")
        for _ in range(i % 5):
            text[draw.randrange(len(text))] = word()
        rows.append((i, "\n".join(text) if i % 2 else " ".join(text).upper()))
    rows += [(60, None), (61, ""), (62, " \t\n"), (63, "one two"), (64, "ONE\ttwo "), (65, "ab " * 3000), (66, "x" * 9000)]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return make_docs(spark, odd_rows).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], KINDS)
