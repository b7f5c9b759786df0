"""The languages of a text, word by word, for texts that may mix several.

Every word gets a score per language from its letter trigrams. The script of its
letters leaves only the languages written in it. The Viterbi algorithm then
labels all words of a stretch at once: going over to another language costs a
penalty, so single foreign-looking words do not break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: First and last code point of the blocks that hold a script's letters.
SCRIPTS = {
    "Latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)], "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)], "Armenian": [(0x0530, 0x058F)], "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)], "Devanagari": [(0x0900, 0x097F)], "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)], "Gujarati": [(0x0A80, 0x0AFF)], "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)], "Kannada": [(0x0C80, 0x0CFF)], "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)], "Georgian": [(0x10A0, 0x10FF)], "Ethiopic": [(0x1200, 0x137F)],
    "Khmer": [(0x1780, 0x17FF)], "Kana": [(0x3040, 0x30FF)], "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)]}

#: Trigrams are hashed to so many features; each script is one feature more, 0 standing for any other.
TRIGRAMS = 1 << 16
FEATURES = TRIGRAMS + len(SCRIPTS) + 1

#: Characters labelled together, and cells of trigram scores held at once.
STRETCH, CELLS = 8192, 1 << 23

UNKNOWN = "und"
NEVER = -1e6


@lru_cache(maxsize=1)
def _script_table() -> np.ndarray:
    """For every code point: 0 if it is no letter, 1 for a letter of no listed script, else the script's number."""
    table = np.array([chr(c).isalpha() for c in range(0x110000)], dtype=np.uint8)
    for number, blocks in enumerate(SCRIPTS.values(), 2):
        for first, last in blocks:
            table[first:last + 1] *= number
    return table


class Words:
    """The words of some stretches of text that have letters, with their trigrams."""

    def __init__(self, stretches: list[str]):
        lowered = [s.lower() for s in stretches]
        codes = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        space = (codes == 32) | ((codes >= 9) & (codes <= 13))
        word = np.cumsum(~space[1:] & space[:-1])  # of the character one further on; words count from 1
        scripts = _script_table()[codes]
        at = np.flatnonzero(scripts)
        plain = np.where(scripts > 0, codes, 32).astype(np.uint32)
        mixed = (plain[at - 1] * np.uint32(0x9E3779B1) + plain[at]) * np.uint32(0x85EBCA6B) + plain[at + 1]
        self.trigrams = (mixed * np.uint32(0xC2B2AE35)) >> np.uint32(16)
        of_letter = word[at - 1]
        #: Where each word's letters start, how many it has, its script, and its number among all words.
        self.first = np.flatnonzero(np.diff(of_letter, prepend=0))
        self.letters = np.diff(self.first, append=len(at))
        self.script = scripts[at[self.first]].astype(np.int64) - 1
        self.number = of_letter[self.first] - 1
        begins = np.cumsum([1, *[len(s) + 1 for s in lowered]])
        self.stretch = np.searchsorted(begins, at[self.first], "right") - 1
        #: The number of words before each stretch, and before the end.
        self.before = np.concatenate([[0], word])[begins - 1]


@dataclass
class Model:
    """Per language: the score of every trigram, and the scripts it is written in."""

    languages: list[str]
    scores: np.ndarray
    written_in: np.ndarray
    penalty: float = 8.0

    def word_scores(self, words: Words) -> np.ndarray:
        scores = np.add.reduceat(self.scores[words.trigrams], words.first, axis=0)
        candidates = self.written_in[words.script]
        candidates |= ~candidates.any(axis=1, keepdims=True)  # a script not seen in training rules out nothing
        return np.where(candidates, scores, NEVER)

    def labels(self, words: Words) -> np.ndarray:
        """The language number of every word: the best path through each stretch.

        All stretches advance together, longest first, one word at a time.
        """
        if not len(words.first):
            return np.zeros(0, dtype=np.int64)
        scores = self.word_scores(words)
        lengths = np.bincount(words.stretch)
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] > 0]
        begin = (np.cumsum(lengths) - lengths)[order]
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max()), "left")  # stretches longer than t
        value = scores[begin]
        came_from = np.zeros(scores.shape, dtype=np.int16)
        stay = np.arange(scores.shape[1])
        for t in range(1, len(running)):
            n = running[t]
            best = value[:n].argmax(axis=1)[:, None]
            moved = np.take_along_axis(value[:n], best, axis=1) - self.penalty
            keep = value[:n] >= moved
            came_from[begin[:n] + t] = np.where(keep, stay, best)
            value[:n] = np.where(keep, value[:n], moved) + scores[begin[:n] + t]
        out = np.zeros(len(scores), dtype=np.int64)
        state = value.argmax(axis=1)
        for t in range(len(running) - 1, -1, -1):
            n = running[t]
            out[begin[:n] + t] = state[:n]
            state[:n] = came_from[begin[:n] + t, state[:n]]
        return out


def stretches(text: str) -> Iterator[str]:
    """The text in parts of about ``STRETCH`` characters that end between words, if words are not longer than that."""
    at = 0
    while at < len(text):
        end = at + STRETCH
        if end < len(text):
            end = max(text.rfind(c, at + 1, end) for c in " \n\t") + 1 or end
        yield text[at:end]
        at = end


def _in_blocks(texts: list[str | None], cells_per_char: int) -> Iterator[tuple[list[int], list[str]]]:
    """Stretches of all texts, with the number of their text, as many at a time as memory allows."""
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for part in stretches(text or ""):
            owners.append(i)
            parts.append(part)
            size += (len(part) + 1) * cells_per_char
            if size >= CELLS:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def train(docs: DataFrame, max_docs: int = 4000, max_languages: int = 64, penalty: float = 8.0) -> Model | None:
    """Learn the languages of ``docs`` (doc_id, text, lang); None if no row has a language.

    The fit reads about ``max_docs`` documents of each language, chosen by a
    hash of their ids, and knows the ``max_languages`` most frequent ones: only
    trigram counts of these are gathered, 512 KB a language at most.
    """
    docs = docs.where("lang is not null").select("doc_id", "text", "lang")
    found = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    if not found:
        return None
    languages = sorted(r["lang"] for r in found)
    share = {r["lang"]: min(1.0, max_docs / r["count"]) for r in found}
    number = F.create_map(*[F.lit(x) for i, name in enumerate(languages) for x in (name, i)])
    chance = F.create_map(*[F.lit(x) for name in languages for x in (name, share[name])])
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id"), 33) / F.lit(float(1 << 31))
    sample = docs.where(drawn <= F.try_element_at(chance, F.col("lang"))).select(
        F.try_element_at(number, F.col("lang")).alias("language"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), FEATURES), dtype=np.int64)
        for batch in batches:
            of_text = batch.column("language").to_numpy()
            for owners, parts in _in_blocks(batch.column("text").to_pylist(), 8):
                words = Words(parts)
                language = of_text[np.array(owners)[words.stretch]]
                for kind, per_word, weights in ((words.trigrams, words.letters, None),
                                                (TRIGRAMS + words.script, 1, words.letters)):
                    np.add.at(totals, (np.repeat(language, per_word), kind), 1 if weights is None else weights)
        language, feature = totals.nonzero()
        yield pa.RecordBatch.from_pydict({"language": language, "feature": feature, "n": totals[language, feature]})

    counted = (sample.mapInArrow(count, "language bigint, feature bigint, n bigint")
               .groupBy("language", "feature").agg(F.sum("n").alias("n")).toPandas())
    totals = np.zeros((len(languages), FEATURES))
    totals[counted["language"], counted["feature"]] = counted["n"]
    grams, scripts = totals[:, :TRIGRAMS] + 0.5, totals[:, TRIGRAMS:]
    scores = np.log(grams / grams.sum(axis=1, keepdims=True))
    return Model(languages, (scores - scores.mean(axis=0)).T.astype(np.float32).copy(),
                 (scripts >= 0.01 * scripts.sum(axis=1, keepdims=True)).T & (scripts.T > 0), penalty)


def with_languages(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``languages`` to every row of ``docs``: what its ``text`` is written in.

    It is a struct: ``lang``, the language of most letters, ``score``, its share
    of them, and ``spans``, an array of (first_word, last_word, lang) in which
    words count from 0 and end at ASCII white space. Words without letters
    belong to the span around them.

    Null texts, and texts without letters, are ``und`` with score 0 and no
    spans; so are all without a model. Texts are labelled whole, in stretches of
    about 8,192 characters between which changing the language is free; a
    longer word counts as several. Equal texts get equal results; an empty table
    an empty one. Other columns stay; one named ``languages`` is replaced.
    """
    def label(texts: list[str | None]) -> list[dict]:
        letters = np.zeros((len(texts), len(model.languages)))
        spans: list[list[dict]] = [[] for _ in texts]
        words_before = np.zeros(len(texts), dtype=np.int64)
        for owners, parts in _in_blocks(texts, len(model.languages) + 8):
            words, owner = Words(parts), np.array(owners)
            labels, of_word = model.labels(words), owner[words.stretch]
            np.add.at(letters, (of_word, labels), words.letters)
            # Number of words of the text before each stretch: in this block, and in those before it.
            counts = np.diff(words.before)
            offset = words_before[owner] + np.cumsum(counts) - counts
            first_of = np.searchsorted(owner, owner)
            offset -= (np.cumsum(counts) - counts)[first_of]
            number = words.number - words.before[words.stretch] + offset[words.stretch]
            np.add.at(words_before, owner, counts)
            starts = np.flatnonzero(np.diff(labels, prepend=-1) | np.diff(of_word, prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(labels)], strict=True):
                span, name = spans[of_word[a]], model.languages[labels[a]]
                if span and span[-1]["lang"] == name:
                    span[-1]["last_word"] = int(number[b - 1])
                else:
                    span.append({"first_word": int(number[a]), "last_word": int(number[b - 1]), "lang": name})
        best, total = letters.argmax(axis=1), letters.sum(axis=1)
        return [{"lang": model.languages[b] if t else UNKNOWN, "score": float(row[b] / t) if t else 0.0, "spans": s}
                for b, t, row, s in zip(best, total, letters, spans, strict=True)]

    kind = "struct<lang:string,score:double,spans:array<struct<first_word:bigint,last_word:bigint,lang:string>>>"
    if model is None:
        return docs.withColumn("languages", F.from_json(F.lit(f'{{"lang":"{UNKNOWN}","score":0.0,"spans":[]}}'), kind))

    @F.pandas_udf(kind)
    def identified(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(label(texts.tolist()), columns=["lang", "score", "spans"])

    return docs.withColumn("languages", identified.asNondeterministic()("text"))
