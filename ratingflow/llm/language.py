"""Language identification by mixtures, so that a text may hold several languages.

A text's byte trigrams are drawn from a mixture of languages. The language set
grows from the best single one: a language joins if the likelihood it adds
outweighs a penalty, and expectation-maximisation estimates the proportions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.text import runs, text_bytes
from ratingflow.llm.totals import sum_arrays

BUCKETS = 1 << 16
UNKNOWN = "und"
SMOOTHING = 0.1
# Likelihood (in nats for each doubling of the text) that a further language must add.
PENALTY = 8.0
PASSES = 30

# Letters A to Z and all bytes of longer characters count; runs of other bytes are one space.
FOLDED = np.full(256, 32, np.uint32)
FOLDED[97:123] = np.arange(97, 123)
FOLDED[65:91] = np.arange(97, 123)
FOLDED[128:] = np.arange(128, 256)


def trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all trigrams of the texts, each text between spaces, and the row of each."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    codes = FOLDED[data]
    edge = np.append(True, row[1:] != row[:-1]) if len(row) else np.zeros(0, bool)
    before = np.append(32, codes[:-1]).astype(np.uint32)
    before[edge] = 32
    after = np.append(codes[1:], 32).astype(np.uint32)
    after[:-1][edge[1:]] = 32
    kept = np.flatnonzero(codes != 32)
    code = (before[kept] << np.uint32(16)) | (codes[kept] << np.uint32(8)) | after[kept]
    return ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64), row[kept]


class LanguageModel:
    """Trigram probabilities of each language, learned from all labelled rows."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts.reshape(len(languages), BUCKETS) + SMOOTHING
        self.chance = np.ascontiguousarray((smooth / smooth.sum(1, keepdims=True)).T.astype(np.float32))
        self.log = np.log(self.chance)

    def mixture(self, chance: np.ndarray, best: int) -> dict[int, float]:
        """Proportions of a text's languages, from the chances of its trigrams in each."""
        chosen, share = [best], np.ones(1)
        count, penalty = len(chance), PENALTY * np.log2(len(chance) + 1)
        mixed = chance[:, best]
        while len(chosen) < len(self.languages):
            # the likelihood is concave in the proportions, so this bounds what a language can add
            bound = (chance / mixed[:, None]).sum(0) - count
            bound[chosen] = 0
            added = int(bound.argmax())
            if bound[added] <= penalty:
                break
            trial = [*chosen, added]
            part, shares = chance[:, trial], np.append(share * 0.8, 0.2)
            for _ in range(PASSES):
                weighted = part * shares
                shares = (weighted / weighted.sum(1, keepdims=True)).mean(0)
            after = part @ shares
            if np.log(after / mixed).sum() <= penalty:
                break
            chosen, share, mixed = trial, shares, after
        return dict(zip(chosen, share.tolist(), strict=True))

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[str, float, dict[str, float]]]:
        """Main language, confidence and proportions of each text."""
        buckets, row = trigrams(data, offsets)
        first = np.searchsorted(row, np.arange(len(offsets)))
        found = []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if a == b or not self.languages:
                found.append((UNKNOWN, 0.0, {}))
                continue
            fit = self.log[buckets[a:b]].sum(0, dtype=np.float64)
            shares = self.mixture(self.chance[buckets[a:b]], int(fit.argmax()))
            main = max(shares, key=lambda k: (shares[k], -k))
            # neighbouring trigrams overlap: a third of them count as evidence against the other languages
            others = np.delete(fit, list(shares))
            sure = 1 / (1 + np.exp(np.clip((others - fit[list(shares)].max()) / 3, -700, 0)).sum())
            named = {self.languages[k]: share for k, share in shares.items()}
            found.append((self.languages[main], min(1.0, max(shares[main] * sure, 0.0)), named))
        return found


def learn_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Count the trigrams of every labelled text. Rows with a null text or language are left out.

    The driver and each task hold one array of 65,536 numbers for a language.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang"))
    rows = rows.dropna()
    languages = sorted(row[0] for row in rows.select("lang").distinct().collect())
    number = {language: i for i, language in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(len(languages) * BUCKETS, np.int64)
        for batch in batches:
            own = np.array([number[x] for x in batch["lang"].to_pylist()], np.int64)
            data, offsets = text_bytes(batch["text"])
            for a, b in runs(offsets):
                buckets, row = trigrams(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                for language in np.unique(own[a:b]):
                    seen = np.bincount(buckets[own[a + row] == language], minlength=BUCKETS)
                    counts[language * BUCKETS : (language + 1) * BUCKETS] += seen
        return counts

    return LanguageModel(languages, sum_arrays(rows, count, len(languages) * BUCKETS))


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The main language of each whole text, with a score from 0 to 1 and all proportions.

    Returns one row per input row: the id, ``lang_pred``, ``score`` and
    ``languages``, a map from language to its share of the text. A null text,
    one without a letter, or a model without languages gives ``und``, 0 and an
    empty map. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False)
            data, offsets = text_bytes(pc.if_else(letters, batch["text"], ""))
            for a, b in runs(offsets):
                found = shared.value.predict(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                main, score, shares = zip(*found, strict=True)
                kind = pa.map_(pa.string(), pa.float64())
                columns = [pa.array(main), pa.array(score), pa.array([list(x.items()) for x in shares], kind)]
                yield pa.record_batch([batch["id"].slice(a, b - a), *columns], names)

    names = [id_column, "lang_pred", "score", "languages"]
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    kinds = f"`{id_column}` long, lang_pred string, score double, languages map<string, double>"
    return texts.mapInArrow(identify, kinds)
