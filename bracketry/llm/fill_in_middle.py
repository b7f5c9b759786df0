"""Fill-in-the-middle documents, cut and rearranged as piece tables.

A document is a list of pieces, each a range of an immutable buffer: the text
itself or the sentinels. Cutting splits a piece, an arrangement permutes the
pieces, and the inverse permutation brings them back. Text is copied only when
the result is written out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word with the white space before it, or white space at the end.
UNIT = re.compile(r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

SENTINELS = "<P><S><M>"
MARKS = ("<P>", "<S>", "<M>")

#: The order in which a form writes <P>, <S>, <M>, prefix, middle and suffix.
FORMS = {"psm": (0, 3, 1, 5, 2, 4), "spm": (1, 5, 0, 3, 2, 4)}


class Piece(NamedTuple):
    """The characters from ``start`` to before ``end`` of a buffer."""

    buffer: str
    start: int
    end: int


MARK_PIECES = [Piece(SENTINELS, SENTINELS.index(m), SENTINELS.index(m) + len(m)) for m in MARKS]


def cut(pieces: list[Piece], at: int) -> list[Piece]:
    """Split the first piece that reaches the document's character ``at``; one half may be empty."""
    for i, piece in enumerate(pieces):
        length = piece.end - piece.start
        if at <= length:
            middle = piece.start + at
            return [*pieces[:i], piece._replace(end=middle), piece._replace(start=middle), *pieces[i + 1:]]
        at -= length
    raise ValueError("the document ends before the cut")


def arranged(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix with their sentinels, in the order of the form."""
    pieces = [*MARK_PIECES, *parts]
    return [pieces[i] for i in FORMS[form]]


def original(pieces: list[Piece], form: str) -> list[Piece]:
    """Undo ``arranged``: prefix, middle and suffix without sentinels."""
    back = sorted(range(len(pieces)), key=FORMS[form].__getitem__)
    return [pieces[i] for i in back][len(MARKS):]


def parsed(output: str, form: str) -> list[Piece]:
    """The pieces of a written document, found by its sentinels."""
    pieces, at = [], 0
    for i in FORMS[form]:
        if i < len(MARKS):
            begin = output.index(MARKS[i], at)
            if pieces:
                pieces.append(Piece(output, at, begin))
            at = begin + len(MARKS[i])
            pieces.append(Piece(output, begin, at))
    return [*pieces, Piece(output, at, len(output))]


def written(pieces: list[Piece]) -> str:
    return "".join([p.buffer[p.start:p.end] for p in pieces])


def unit_end(text: str, units: int) -> int:
    """Where the first ``units`` units of the text end."""
    return next(islice(UNIT.finditer(text), units - 1, None)).end() if units else 0


def draws(seed: int, ident: Column) -> Column:
    """Four numbers below 2^32 that depend on the seed and the id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(ident.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Add ``fim`` to every row of ``docs``: its text rearranged so that the middle comes last.

    ``fim`` is a struct: ``n`` (units, which are words with the white space
    before them), ``form``, ``prefix_chars``, ``middle_chars`` and ``text``.
    Two cuts fall between units, drawn from the seed and ``doc_id``, so that
    reruns agree. ``percent`` of the documents are rearranged, ``spm_percent``
    of these as spm, with the suffix first, the others as psm.

    Plain are all others, empty texts, and texts that hold a sentinel, which
    could not be told from the ones put in. A null text is empty. Rows without
    doc_id all draw the same numbers. Texts may have any length; repeated rows
    get equal results, and an empty table an empty one. Columns of ``docs``
    stay as they are; one named ``fim`` is replaced.
    """
    @F.pandas_udf("struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,text:string>")
    def rearranged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, numbers in batches:
            yield pd.DataFrame([transform(t or "", d) for t, d in zip(texts, numbers, strict=True)],
                               columns=["n", "form", "prefix_chars", "middle_chars", "text"]).astype(
                                   {"prefix_chars": "Int64", "middle_chars": "Int64"})

    def transform(text: str, numbers) -> tuple:
        n = sum(1 for _ in UNIT.finditer(text))
        first, second, chance, kind = map(int, numbers)
        if not text or chance % 100 >= percent or any(m in text for m in MARKS):
            return n, "plain", None, None, text
        low, high = sorted((first % (n + 1), second % (n + 1)))
        parts = cut(cut([Piece(text, 0, len(text))], unit_end(text, high)), unit_end(text, low))
        form = "spm" if kind % 100 < spm_percent else "psm"
        prefix, middle, _ = parts
        return n, form, prefix.end - prefix.start, middle.end - middle.start, written(arranged(parts, form))

    return docs.withColumn("fim", rearranged.asNondeterministic()("text", draws(seed, F.col("doc_id"))))


def restored(output: Column | str, form: Column | str) -> Column:
    """The text from which ``fill_in_middle`` made an output of this form."""
    @F.pandas_udf("string")
    def text(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([o if f == "plain" else written(original(parsed(o, f), f))
                          for o, f in zip(outputs, forms, strict=True)], dtype=object)

    return text(output, form)
