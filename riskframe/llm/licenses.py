"""License scans: exact phrase places and a set-similarity join with notice templates.

Phrases that name a license are counted wherever their words stand consecutively. In
addition, the blocks of a text are compared with the templates of common license
notices: a block that holds at least ``CONTAINMENT`` of a template's distinct words gives
its label. Blocks are all lines, and, as notices are usually wrapped over several lines,
overlapping runs of words whatever the line breaks. A run is twice as long as the template,
and the next one starts half a template later, so a notice with up to half as many words
again lies in one run. The join is exact and avoids comparing every block with every template:

* template words are ordered by how many documents hold them, rarest first;
* a block can only reach the threshold if it has one of the template's first few words
  (prefix filter), has enough words (length filter), and has enough template words from
  the first shared one on (positional filter);
* a text is only cut into runs for the templates that its words as a whole could match;
* what is left is compared word by word.

Templates are a fixed, short list, so the join runs inside each row, without a shuffle.
Only built-in functions are used.

Edge cases: a null text is empty and gets no label and score 0; repeated rows get equal
results; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.texts import plain_words

CONTAINMENT = 0.8

#: Phrases and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Sentences of well-known license notices, with their labels.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the "
            "Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
               "this file except in compliance with the License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International "
              "License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def spaced(text: Column) -> Column:
    """The words of a text in lower case (A-Z only), each with one space on either side."""
    padded = F.concat(F.lit(" "), F.translate(text, _UPPER, _LOWER), F.lit(" "))
    return F.regexp_replace(padded, _GAPS, " ")


def word_count(spaced_words: Column) -> Column:
    return (F.length(spaced_words) - F.length(F.replace(spaced_words, F.lit(" "), F.lit("")))
            - 1).cast("long")


def distinct_words(spaced_words: Column) -> Column:
    return F.array_distinct(F.split(F.trim(spaced_words), " "))


def word_frequencies(docs: DataFrame, words: list[str], text_col: str = "text") -> dict[str, int]:
    """Number of documents that hold each of the given words, over all documents.

    The result has one entry per given word at most, so it is small whatever the corpus.
    """
    held = F.array_intersect(distinct_words(spaced(F.col(text_col))), F.lit(words))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    found = dict(counts)
    return {w: found.get(w, 0) for w in words}


def template_words(notice: str) -> list[str]:
    """Distinct words of a notice in order."""
    return list(dict.fromkeys(w.decode() for w in plain_words(notice)))


def word_runs(words: Column, length: int) -> Column:
    """Overlapping runs of an array of words, for a template of ``length`` words."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(max(1, length // 2)))
    return F.transform(starts, lambda start: F.slice(words, start, 2 * length))


def _containment(block: Column, words: list[str], threshold: float) -> Column:
    """Share of the template's words in a block of words; 0 where a filter rules it out.

    ``words`` are in order of corpus frequency, rarest first.
    """
    size = len(words)
    needed = math.ceil(threshold * size - 1e-9)
    prefix, half = words[:size - needed + 1], words[:(size + 1) // 2]

    def shared(part: list[str]) -> Column:
        return F.size(F.array_intersect(block, F.lit(part)))

    possible = (F.arrays_overlap(block, F.lit(prefix)) & (F.size(block) >= needed)
                & (shared(half) + (size - len(half)) >= needed))
    share = F.when(possible, shared(words) / size).otherwise(0.0)
    return F.when(share >= threshold - 1e-9, share).otherwise(0.0)


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  threshold: float = CONTAINMENT, id_col: str = "doc_id", text_col: str = "text"
                  ) -> DataFrame:
    """One row per document: phrase places, labels of phrases and of similar blocks, score.

    ``score`` is 1 where a phrase names a license, otherwise the largest containment found.
    """
    ordered = [(label, template_words(notice)) for label, notice in templates]
    counts = word_frequencies(docs, sorted({w for _, words in ordered for w in words}), text_col)
    ordered = [(label, sorted(words, key=lambda w: (counts[w], w))) for label, words in ordered]
    lengths = [len(plain_words(notice)) for _, notice in templates]
    prefixes = sorted({w for _, words in ordered
                       for w in words[:len(words) - math.ceil(threshold * len(words) - 1e-9) + 1]})

    rows = (docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .withColumn("words", spaced(F.col("text"))))
    any_prefix = F.lit(False)
    for word in prefixes:
        any_prefix = any_prefix | F.contains("words", F.lit(f" {word} "))

    nothing = F.array().cast("array<struct<share:double,label:string>>")

    def match(block: Column, label: str, words: list[str]) -> Column:
        return F.struct(_containment(block, words, threshold).alias("share"), F.lit(label).alias("label"))

    def line_matches(line: Column) -> Column:
        return F.array(*[match(line, label, words) for label, words in ordered])

    def run_matches(text: Column) -> Column:
        return F.flatten(F.array(*[
            F.when(_containment(text, words, threshold) > 0,
                   F.transform(word_runs(text, length), lambda run: match(run, label, words)))
            .otherwise(nothing) for (label, words), length in zip(ordered, lengths)]))

    lines = F.transform(F.split("text", "\n"), lambda line: distinct_words(spaced(line)))
    # An array of one, so that the text is split into words once for all templates.
    whole = F.array(F.split(F.trim("words"), " "))
    similar = F.filter(F.concat(F.flatten(F.transform(lines, line_matches)),
                                F.flatten(F.transform(whole, run_matches))), lambda m: m["share"] > 0)
    anywhere = " (?=(?:" + "|".join(PHRASES) + ") )"
    rows = rows.select(
        "doc_id", word_count(F.col("words")).alias("n_words"), "words",
        F.split("words", anywhere).alias("pieces"),
        F.when(any_prefix, similar).otherwise(nothing).alias("similar"))

    places = F.size("pieces") - 1
    base = F.filter(F.array(*[F.when(F.contains("words", F.lit(f" {phrase} ")), F.lit(label))
                              for phrase, label in PHRASES.items()]), lambda x: x.isNotNull())

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    # A piece has one space before each of its words but, after the first place, the first.
    first = F.regexp_count(F.element_at("pieces", 1), F.lit(" "))
    last = F.regexp_count(F.trim(F.element_at("pieces", -1)), F.lit(" ")) + 1
    return rows.select(
        "doc_id", "n_words", places.cast("long").alias("n_base"),
        F.when(places > 0, first).cast("long").alias("first_word"),
        F.when(places > 0, F.col("n_words") - last).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.transform("similar", lambda m: m["label"]))).alias("labels"),
        F.when(places > 0, 1.0).otherwise(
            F.coalesce(F.array_max(F.transform("similar", lambda m: m["share"])), F.lit(0.0)))
        .alias("score"))
