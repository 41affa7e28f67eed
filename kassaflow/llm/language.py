"""Language identification that allows a document to mix languages.

Every language is a distribution over byte n-grams, learned from labelled
texts. A document is read as a mixture: expectation-maximisation estimates the
share of each language from the likelihoods of the document's n-grams. Which
languages take part is decided by penalised likelihood: starting from the best
single language, another one joins only if it raises the log-likelihood by
more than the penalty for one more parameter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.llm.words import text_slices

GRAM_BYTES = 4
BUCKETS = 1 << 15
UNDETERMINED = "und"
#: Labelled texts of each language that a model is fitted on, at most (in expectation).
TEXTS_PER_LANGUAGE = 4000
MAX_LANGUAGES = 500
#: An n-gram shares its bytes with its neighbours, so it counts as this part of an observation.
EVIDENCE = 1 / GRAM_BYTES
ROUNDS = 50

_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)
_BLANK = 0x20202020


@dataclass
class LanguageModel:
    """``likelihood[i, g]`` is the probability of n-gram bucket g in ``languages[i]``."""

    languages: list[str]
    likelihood: np.ndarray


def grams_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """N-gram buckets of each text: letters in lower case, anything else as a blank."""
    before, after, glue = (pa.scalar(x, pa.large_string()) for x in (" ", "   ", ""))
    padded = pc.binary_join_element_wise(before, pc.utf8_lower(texts), after, glue)
    _, offsets, data = padded.buffers()
    offset = np.frombuffer(offsets, dtype=np.int64)[padded.offset : padded.offset + len(padded) + 1]
    code = _LETTERS[np.frombuffer(data, dtype=np.uint8)[offset[0] : offset[-1]]]
    gram = code[:-3] << np.uint32(24) | code[1:-2] << np.uint32(16) | code[2:-1] << np.uint32(8) | code[3:]
    bucket = (gram * np.uint32(0x9E3779B1) >> np.uint32(17)).astype(np.int64)
    lettered = gram != _BLANK
    for begin, end in zip(offset[:-1] - offset[0], offset[1:] - offset[0]):
        own = slice(begin, end - GRAM_BYTES + 1)
        yield bucket[own][lettered[own]]


def fit_languages(labelled: DataFrame, seed: int = 7) -> LanguageModel:
    """Learn one n-gram distribution for each label.

    ``labelled`` has ``text`` and ``lang``; rows with a null in either are
    passed over. Of a language with more than TEXTS_PER_LANGUAGE rows a random
    sample of about that many is read. With no usable row the model has no
    language, and every document is undetermined.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    counted = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counted) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different languages")
    shares = {r["lang"]: min(1.0, TEXTS_PER_LANGUAGE / r["count"]) for r in counted}
    languages = sorted(shares)
    if not languages:
        return LanguageModel([], np.ones((0, BUCKETS)))

    def count(batches):
        sums = {}
        for batch in text_slices(batches):
            for lang, grams in zip(batch.column("lang").to_pylist(), grams_of(batch.column("text"))):
                sums[lang] = sums.get(lang, 0) + np.bincount(grams, minlength=BUCKETS)
        for lang, row in sums.items():
            used = np.flatnonzero(row)
            yield pa.record_batch({"lang": pa.array([lang] * len(used), pa.string()), "gram": used, "n": row[used]})

    sample = labelled.sampleBy("lang", shares, seed)
    grams = sample.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = grams.toPandas()
    table = np.full((len(languages), BUCKETS), 0.5)
    table[np.searchsorted(languages, found["lang"].to_numpy(dtype=str)), found["gram"]] += found["n"]
    return LanguageModel(languages, table / table.sum(axis=1, keepdims=True))


def mixture(likelihood: np.ndarray, counts: np.ndarray, start: np.ndarray, needed: float = -np.inf):
    """Shares of the languages (rows) that maximise the likelihood, and its logarithm.

    The logarithm is concave in the shares, so its slope bounds what further
    rounds can gain; they end once that is next to nothing, or once ``needed``
    is out of reach.
    """
    share, total = start, counts.sum()
    for _ in range(ROUNDS):
        blend = share @ likelihood
        value = counts @ np.log(blend)
        slope = likelihood @ (counts / blend)
        gain = slope.max() - total
        if gain < 0.01 or value + gain < needed:
            break
        share = share * slope / total
    return share, value


def languages_in(grams: np.ndarray, table: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``table`` that take part in a document, with their shares."""
    used, counts = np.unique(grams, return_counts=True)
    counts = counts * EVIDENCE
    likelihood = table[:, used]
    single = logs[:, used] @ counts
    chosen, share, value = [int(single.argmax())], np.ones(1), single.max()
    penalty = 0.5 * np.log(len(grams) + 1) + np.log(len(table))
    while len(chosen) < len(table):
        slope = likelihood @ (counts / (share @ likelihood[chosen])) - counts.sum()
        best = None
        for other in np.flatnonzero(slope > penalty):
            if other not in chosen:
                start = np.append(share * 0.8, 0.2)
                tried, reached = mixture(likelihood[[*chosen, other]], counts, start, value + penalty)
                if reached > value + penalty and (best is None or reached > best[2]):
                    best = [*chosen, int(other)], tried, reached
        if best is None:
            break
        chosen, share, value = best
    return np.array(chosen), share


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id") -> DataFrame:
    """The languages of every text, judged from the text alone.

    Returns ``id_column``, ``lang_pred`` (the language with the largest share;
    the alphabetically first of equal ones), ``score`` (that share) and
    ``languages`` (array of language and share, largest first). A null text or
    one without letters is ``und`` with score 0 and no languages.
    """
    table, logs, names = model.likelihood, np.log(model.likelihood), model.languages
    kind = docs.schema[id_column].dataType.simpleString()

    def judge(batches):
        for batch in text_slices(batches):
            texts = batch.column("text")
            lettered = pc.match_substring_regex(texts, r"\pL").to_pylist()
            found = []
            for has_letters, grams in zip(lettered, grams_of(texts)):
                if not has_letters or not len(grams) or not names:
                    found.append([])
                    continue
                chosen, share = languages_in(grams, table, logs)
                order = np.lexsort((chosen, -share))
                found.append([{"lang": names[chosen[i]], "share": min(1.0, float(share[i]))} for i in order])
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "lang_pred": [x[0]["lang"] if x else UNDETERMINED for x in found],
                    "score": pa.array([x[0]["share"] if x else 0.0 for x in found], pa.float64()),
                    "languages": pa.array(found, pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))),
                }
            )

    return (
        docs.select(F.col(id_column).alias("id"), "text")
        .mapInArrow(judge, f"id {kind}, lang_pred string, score double, languages array<struct<lang:string,share:double>>")
        .withColumnRenamed("id", id_column)
    )
