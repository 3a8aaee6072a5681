"""License scans: known notices and phrases in texts, found by votes of word runs for an offset."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strata.llm.tasks import TASK_SLICE_BYTES, column
from strata.llm.text import Words, hash_ranges, text_bytes, text_slices, windows, word_ranges
from strata.session import scratch_path, ship_library

#: Bytes that separate words: ASCII characters other than letters and digits.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Words of a run whose hash is looked up in the templates. No template may be shorter.
RUN = 3


class Template(NamedTuple):
    """A text to look for. A phrase has to stand there word for word; a notice may differ in some words."""

    label: str
    text: str
    phrase: bool = False


PHRASES = [
    Template("mit", "under the MIT license", True),
    Template("apache-2", "Apache License version 2", True),
    Template("cc-by-nc", "CC BY NC", True),
]

#: The notices that public licenses ask to be put into files, and the grants of those that are short.
NOTICES = [
    Template("gpl-3", "licensed under the GNU General Public License, version 3", True),
    Template("gpl-3", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version."""),
    Template("gpl-2", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
        option) any later version."""),
    Template("apache-2", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    Template("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"""),
    Template("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer."""),
    Template("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    Template("mpl-2", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at"""),
    Template("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike", True),
    Template("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial", True),
]


def word_views(texts: pa.Array) -> tuple[np.ndarray, Words]:
    """The bytes of texts and their words: letters, digits and all characters beyond ASCII; A-Z count as a-z."""
    flat, at = text_bytes(texts)
    starts, ends = word_ranges(flat, at, BETWEEN)
    return flat, Words(hash_ranges(flat, starts, ends, lower=True), np.searchsorted(starts, at), starts, ends)


def spelled(flat: np.ndarray, found: Words, first: int, last: int) -> list[bytes]:
    """The words from ``first`` to ``last`` (counted over all texts), in lower case."""
    return [flat[a:b].tobytes().lower() for a, b in zip(found.starts[first:last + 1].tolist(), found.ends[first:last + 1].tolist(),
                                                         strict=True)]


def template_runs(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """Where each run of words stands in the templates: ``run``, ``template`` and ``place``."""
    _, found = word_views(pa.array([t.text for t in templates], pa.large_string()))
    if (np.diff(found.first) < RUN).any():
        raise ValueError(f"every template needs {RUN} words")
    hashes, begin = windows(found, RUN)
    rows = [(h, i, p) for i, (a, b) in enumerate(zip(begin[:-1], begin[1:], strict=True))
            for p, h in enumerate(hashes[a:b].view(np.int64).tolist())]
    return spark.createDataFrame(rows, "run long, template int, place int")


def likeness(found: list[bytes], template: list[bytes]) -> float:
    """The share of the template's words that stand in the same order in a span."""
    return sum(m.size for m in SequenceMatcher(None, found, template, autojunk=False).get_matching_blocks()) / len(template)


def without_rivals(spans: list[dict], templates: Sequence[Template]) -> list[dict]:
    """Spans without notices that overlap a likelier one; notices of two versions of a license are nearly equal."""
    kept: list[dict] = []
    for s in sorted(spans, key=lambda s: -s["likeness"]):
        rivals = [] if templates[s["template"]].phrase else [k for k in kept if not templates[k["template"]].phrase]
        if all(s["last_word"] < k["first_word"] or k["last_word"] < s["first_word"] for k in rivals):
            kept.append(s)
    return sorted(kept, key=lambda s: (s["first_word"], s["last_word"], s["template"]))


def vote_spans(runs: DataFrame, templates: Sequence[Template], slack: int, min_votes: float) -> DataFrame:
    """Spans that may hold a template: ``key``, ``template``, ``first`` and ``last`` word, from matching runs.

    A run at word p of a text and at place q of a template votes for the offset
    p - q, which is where the template would start. Words that were added or
    left out move later votes to a neighbouring offset, so offsets of a notice at
    most ``slack`` apart are merged. A span needs votes of ``min_votes`` of the
    template's runs.
    """
    sizes = [len(spelled(*word_views(pa.array([t.text], pa.large_string())), 0, 1 << 30)) for t in templates]
    rules = runs.sparkSession.createDataFrame(
        [(i, 0 if t.phrase else slack, (n - RUN + 1) * (1.0 if t.phrase else min_votes)) for i, (t, n) in
         enumerate(zip(templates, sizes, strict=True))], "template int, slack int, needed double")
    votes = runs.groupBy("key", "template", (F.col("word") - F.col("place")).alias("offset")).agg(
        F.count_distinct("word").alias("votes"), F.min("word").alias("first"), (F.max("word") + RUN - 1).alias("last"))
    in_order = Window.partitionBy("key", "template").orderBy("offset")
    begins = F.coalesce(F.col("offset") - F.lag("offset").over(in_order) > F.col("slack"), F.lit(True))
    # There are as many rules as templates.
    return votes.join(F.broadcast(rules), "template").withColumn("begins", begins) \
        .withColumn("span", F.count_if("begins").over(in_order)) \
        .groupBy("key", "template", "span", "needed").agg(F.sum("votes").alias("votes"), F.min("first").alias("first"),
                                                          F.max("last").alias("last")) \
        .filter(F.col("votes") >= F.col("needed")).select("key", "template", "first", "last")


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = (*PHRASES, *NOTICES), slack: int = 4, min_votes: float = 0.3,
                  min_likeness: float = 0.7, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find license phrases and notices in every whole text.

    The hashes of all runs of three words are joined to their places in the
    templates. Votes for the same offset, or neighbouring ones, make a span,
    whose words are then compared with the template's: a phrase has to be equal,
    and of a notice, at least ``min_likeness`` of the words have to stand there
    in order. Where notices overlap, the likeliest counts.

    Returns one row per input row: the id, ``n_words`` and ``spans``, an array
    with the number of the ``template``, its ``label``, the ``first_word`` and
    ``last_word`` (counted from 0) and the ``likeness``, in the order of the
    text. A null or empty text has no words. Null ids and repeated rows stay as
    they are, an empty table gives an empty result, and other columns are not read.
    """
    spark = docs.sparkSession
    ship_library(spark)
    rows = docs.select(column(id_column).alias("id"), column(text_column).cast("string").alias("text")) \
        .withColumn("key", F.struct("id", F.xxhash64("text").alias("hash")))
    key_type = rows.schema["key"].dataType

    def runs_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", TASK_SLICE_BYTES):
            hashes, begin = windows(word_views(part.column("text"))[1], RUN)
            owner = np.repeat(np.arange(part.num_rows), np.diff(begin))
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(owner)), pa.array((np.arange(len(owner)) - begin[owner]).astype(np.int32)),
                 pa.array(hashes.view(np.int64))], ["key", "word", "run"])

    runs = rows.select("key", "text").mapInArrow(runs_of, StructType([
        StructField("key", key_type), *StructType.fromDDL("word int, run long").fields]))
    # The templates are a fixed list with some hundred runs.
    matches = runs.join(F.broadcast(template_runs(spark, templates)), "run")
    path = scratch_path(spark, "license-spans")
    vote_spans(matches, templates, slack, min_votes).groupBy("key") \
        .agg(F.sort_array(F.collect_list(F.struct("first", "last", "template"))).alias("found")).write.parquet(path)
    candidates = spark.read.parquet(path)  # read back so that Spark knows their size: texts are dealt only if they are many
    wanted = [spelled(*word_views(pa.array([t.text], pa.large_string())), 0, 1 << 30) for t in templates]

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", TASK_SLICE_BYTES):
            flat, found = word_views(part.column("text"))
            spans = []
            for begin, listed in zip(found.first.tolist(), part.column("found").to_pylist(), strict=False):
                own = []
                for s in listed or []:
                    template, here = wanted[s["template"]], spelled(flat, found, begin + s["first"], begin + s["last"])
                    exact = templates[s["template"]].phrase
                    like = float(here == template) if exact else likeness(here, template)
                    if like >= (1 if exact else min_likeness):
                        own.append({"template": s["template"], "label": templates[s["template"]].label,
                                    "first_word": s["first"], "last_word": s["last"], "likeness": like})
                spans.append(without_rivals(own, templates))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(found.first)), pa.array(spans, pa.list_(pa.struct([
                ("template", pa.int32()), ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                ("likeness", pa.float64())])))], [id_column, "n_words", "spans"])

    return rows.join(candidates, "key", "left").select("id", "text", "found").mapInArrow(verify, StructType([
        StructField(id_column, docs.schema[id_column].dataType), *StructType.fromDDL(
            "n_words long, spans array<struct<template: int, label: string, first_word: long, last_word: long, likeness: double>>")
        .fields]))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in every document: places of the short phrases, and the labels of all that was found.

    The score is the highest likeness of a span to its template, 0 without any.
    """
    found = scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
    phrases = F.filter("spans", lambda s: s["template"] < len(PHRASES))

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda s: s["first_word"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda s: s["first_word"])).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["likeness"])), F.lit(0.0)).alias("score"), "spans")
