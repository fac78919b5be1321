"""Find licence notices with a positional index of the rarest words of known texts.

Every licence text is indexed by its rarest words and their places. A document's
words are looked up there; where two words of a licence point to the same start,
its mandatory phrase is compared word by word. So a notice is also found when some
of its other words were changed. All of this happens within a row, so a scan needs
no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.rows import text_or_empty

#: Letters outside ASCII, digits and lower-case a to z.
LICENCE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


#: Words by which a notice is indexed whose text may be changed outside its mandatory phrase.
LOOSE_WORDS = 8


@dataclass(frozen=True)
class Notice:
    """A licence text; ``phrase`` is the part that must be there word for word."""

    label: str
    text: str
    phrase: str | None = None
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def required(self) -> list[str]:
        return (self.phrase or self.text).split()

    @property
    def required_at(self) -> int:
        n = len(self.required)
        return next(i for i in range(len(self.words)) if self.words[i : i + n] == self.required)


#: Names that count wherever they stand, then sentences of the licences' own notices.
NOTICES = (
    Notice("mit", "mit license", base=True),
    Notice("apache", "apache license", base=True),
    Notice("gpl", "general public license", base=True),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "granted free of charge to any person"),
    Notice("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", "this permission notice shall be included"),
    Notice("apache-2.0", "apache license version 2 0"),
    Notice("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0", "except in compliance with the license"),
    Notice("gpl-3.0", "gnu general public license version 3"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "under the terms of the gnu general public license"),
    Notice("gpl-2.0", "gnu general public license version 2"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer", "this list of conditions and the following disclaimer"),
    Notice("mpl", "mozilla public license"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "source code form is subject to the terms"),
    Notice("epl", "eclipse public license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", "and or distribute this software"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
    Notice("cc0", "cc0 1 0 universal"),
    Notice("cc-by", "cc by 4 0"),
    Notice("cc-by-sa", "cc by sa 4 0"),
    Notice("cc-by-nc", "cc by nc 4 0"),
    Notice("cc-by", "creative commons attribution 4 0"),
)


def rarest_words(notices: tuple[Notice, ...]) -> list[list[tuple[str, int]]]:
    """For each notice its words of highest inverse document frequency, with their places.

    Two are enough where the whole text must be there. Other notices have more, as any may be changed.
    """
    found_in = Counter(w for n in notices for w in set(n.words))
    idf = {w: math.log(len(notices) / k) for w, k in found_in.items()}
    ranked = [sorted(((w, n.words.index(w)) for w in set(n.words)), key=lambda x: (-idf[x[0]], x[1])) for n in notices]
    return [words[: LOOSE_WORDS if n.phrase else 2] for n, words in zip(notices, ranked)]


def _postings(notices: tuple[Notice, ...]) -> Column:
    """Word -> [(notice, place)] as a literal map."""
    postings: dict[str, list[Column]] = {}
    for k, words in enumerate(rarest_words(notices)):
        for word, place in words:
            postings.setdefault(word, []).append(F.struct(F.lit(k).alias("notice"), F.lit(place).alias("at")))
    return F.create_map(*[x for word, places in postings.items() for x in (F.lit(word), F.array(*places))])


def _table(notices: tuple[Notice, ...]) -> Column:
    texts = lambda words: F.array(*map(F.lit, words))
    return F.array(*[
        F.struct(
            F.lit(n.label).alias("label"), F.lit(n.base).alias("base"), texts(n.words).alias("words"),
            texts(n.required).alias("required"), F.lit(n.required_at).alias("required_at"),
        )
        for n in notices
    ])


def scan_licences(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Find every place in each text that matches a licence notice.

    Case does not matter. A null or empty text has no words and no matches;
    repeated rows are scanned each; an empty table gives no rows.

    Returns doc_id, n_words, and ``matches``: an array of (start, label, base,
    score), where score is the share of the notice's words that stand in place.
    """
    # lower() changes some letters outside ASCII too, but never the number of words or an ASCII phrase.
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(LICENCE_WORD), F.lit(0))
    indexed = sorted({w for pair in rarest_words(notices) for w, _ in pair})
    split = docs.select("doc_id", words.alias("words"))
    found = split.select(
        "*",
        F.filter(
            F.transform("words", lambda w, i: F.when(w.isin(indexed), i)), lambda i: i.isNotNull()
        ).alias("rare"),
    )

    # A start is one number, notice * 2^40 + word, so that equal ones stand together when sorted.
    postings = _postings(notices)
    each = F.transform(
        "rare",
        lambda i: F.transform(
            F.element_at(postings, F.get("words", i)),
            lambda p: F.when(i >= p["at"], F.shiftleft(p["notice"].cast("long"), 40) + i - p["at"]),
        ),
    )
    starts = found.select("doc_id", "words", F.sort_array(F.array_compact(F.flatten(each))).alias("starts"))
    at = lambda i: F.get("starts", i)
    twice = F.filter("starts", lambda s, i: (at(i + 1) == s) & ~at(i - 1).eqNullSafe(s))
    aligned = starts.select("doc_id", "words", twice.alias("aligned"))

    def match(s: Column) -> Column:
        start = s.bitwiseAND(F.lit((1 << 40) - 1)).cast("int")
        notice = F.get(_table(notices), F.shiftright(s, 40).cast("int"))
        here = lambda at, n: F.slice("words", start + at + 1, n)
        in_place = F.filter(notice["words"], lambda w, k: F.get("words", start + k) == w)
        required = here(notice["required_at"], F.size(notice["required"])) == notice["required"]
        return F.when(
            required,
            F.struct(
                start.cast("long").alias("start"), notice["label"].alias("label"), notice["base"].alias("base"),
                (F.size(in_place) / F.size(notice["words"])).alias("score"),
            ),
        )

    return aligned.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.filter(F.transform("aligned", match), lambda m: m.isNotNull()).alias("matches"),
    )
