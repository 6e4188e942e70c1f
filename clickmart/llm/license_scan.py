"""Licence recognition by sentences.

Known licence sentences have identifiers. Every sentence of a text is
normalised and looked up; a licence is found when the identifiers of one of
its rules occur in the text in the rule's order.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.columns import let

# Each rule: licence, then the sentences that must follow each other (others may lie between).
RULES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
        "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License");',
        "you may not use this file except in compliance with the License.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "BSD-3-Clause",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    (
        "BSD-3-Clause",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        "The name of the author may not be used to endorse or promote products derived from this software without "
        "specific prior written permission.",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    (
        "BSD-2-Clause",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    ("Apache-2.0", "Apache License.", "Version 2.0, January 2004."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE.", "Version 2, June 1991."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE.", "Version 3, 29 June 2007."),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE.", "Version 2.1, February 1999."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE.", "Version 3, 29 June 2007."),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE.", "Version 3, 19 November 2007."),
)

# What notices of one sentence call each licence.
NAMES = {
    "MIT": ("MIT License", "MIT"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "BSD-3-Clause"),
    "0BSD": ("Zero-Clause BSD License", "0BSD"),
    "ISC": ("ISC License", "ISC"),
    "Zlib": ("zlib License", "Zlib"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL-1.0"),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL-2.0"),
    "EPL-2.0": ("Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "EPL-2.0"),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0 1.0", "CC0-1.0"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License", "CC BY 4.0"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International License", "CC BY-ND 4.0"),
    "CC-BY-NC-SA-4.0": ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC BY-NC-SA 4.0"),
    "CC-BY-NC-ND-4.0": ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "CC BY-NC-ND 4.0"),
}
GNU = {"GPL": ("General", ("2", "3")), "LGPL": ("Lesser General", ("2.1", "3")), "AGPL": ("Affero General", ("3",))}
# How such notices start; all of them are read as "under" and the name.
LEAD = r"^(?:this [a-z]+ is )?(?:licensed|released|distributed|available) under (?:the terms of )?(?:the |a )?"
# In BSD licences each holder puts its own name here; one with a full stop even ends the sentence ("Inc. nor the names").
NAMED = r"^(?:neither the names? of .*?)?\bnor the names of (?:its |the |their |any )?contributors may"
RESERVED = "All-rights-reserved"
WEAKER = {"BSD-2-Clause": "BSD-3-Clause", "0BSD": "ISC"}  # the first is part of the second's text


def _notices() -> tuple[tuple[str, ...], ...]:
    """Rules for notices that differ only in the licence's name, and for the headers of the GNU licences."""
    names, rules = dict(NAMES), [(RESERVED, "All rights reserved.")]
    for short, (kind, versions) in GNU.items():
        for version in versions:
            license, full = f"{short}-{version if '.' in version else version + '.0'}", f"GNU {kind} Public License"
            names[license] = (f"{full}, version {version}", f"{full} version {version}", f"{full} v{version}", f"{short}v{version}", license, f"{license}-only")
            names[f"{license}-or-later"] = (f"{full}, version {version} or later", f"{full} v{version} or later", f"{license}-or-later")
            start = f"you can redistribute it and/or modify it under the terms of the {full}"
            for mark in ",;":
                by = f"{start} as published by the Free Software Foundation{mark}"
                rules += [(f"{license}-or-later", f"{by} either version {version} of the License, or (at your option) any later version.")]
                rules += [(license, f"{by} version {version}{end}.") for end in ("", " of the License", " of the License only")]
            rules.append((license, f"{start} version {version} as published by the Free Software Foundation."))
    for license, called in names.items():
        rules += [(license, f"Licensed under {name}{end}.") for name in called for end in ("", " license") if not (end and "icense" in name)]
        rules.append((license, "SPDX-License-Identifier:", f"{called[-1].replace(' 4.0', '-4.0').replace('CC BY', 'CC-BY')}."))
    return tuple(rules)


NOTICES = _notices()

SENTENCE_END, LINE_END = "\u0001", "\u0002"


def normalised(text: Column) -> Column:
    """The text in lower case, with marks at the ends of sentences and lines and one blank for other punctuation."""
    ends = r"[.!?;:]+(?=\s|$)|,(?= all rights reserved\b)"
    marked = F.replace(F.regexp_replace(F.lower(text), ends, SENTENCE_END), F.lit("\n"), F.lit(LINE_END))
    return F.regexp_replace(marked, r"[^\p{L}\p{N}\u0001\u0002]+", " ")


def sentences(text: Column, by_line: bool) -> Column:
    """Sentences of a normalised text; a line end closes a sentence if ``by_line``, else it is a blank."""
    if by_line:
        return F.split(text, " ?[\u0001\u0002] ?")
    return F.split(F.regexp_replace(text, " ?\u0002 ?", " "), " ?\u0001 ?")


def _known_form(sentence: Column) -> Column:
    """A sentence as rules have it: without what comes before "under", and without the names that licences leave blank."""
    plain = F.regexp_replace(F.trim(sentence), LEAD, "under ")
    return F.regexp_replace(plain, NAMED, "nor contributors may")


def find_licenses(docs: DataFrame, rules: tuple[tuple[str, ...], ...] = RULES + NOTICES) -> DataFrame:
    """One row per document and licence found: ``doc_id``, ``license``, ``n_sentences`` of the rule (long).

    A text is read twice: line by line, so that a notice on a line of its own
    is a sentence whatever stands around it, and with line ends as blanks,
    for licences wrapped over several lines. Where several rules of a licence
    hold, the longest counts. A notice that all rights are reserved gives a
    row only where no licence is found, and a licence whose text is part of
    another's only without that one. Null and empty texts have no licence, rows with
    the same ``doc_id`` count as one document, and other columns are ignored.
    The sentences of the rules are broadcast: they are as few as the rules.
    """
    parts = [(license, rule, " ".join(texts)) for rule, (license, *texts) in enumerate(rules)]
    known = docs.sparkSession.createDataFrame(parts, "license string, rule int, text string")
    steps = F.filter(
        F.transform(sentences(normalised(F.col("text")), False), _known_form), lambda s: s != ""
    )
    known = known.select("license", "rule", F.size(steps).alias("n_steps"), F.posexplode(steps).alias("step", "sentence"))

    readings = F.array(
        *(F.struct(F.lit(n).alias("reading"), sentences(F.col("text"), n == 0).alias("s")) for n in (0, 1))
    )
    found = (
        docs.select("doc_id", normalised(F.col("text")).alias("text"))
        .select("doc_id", F.explode(readings).alias("r"))
        .select("doc_id", "r.reading", F.posexplode("r.s").alias("at", "sentence"))
        .select("doc_id", "reading", "at", _known_form(F.col("sentence")).alias("sentence"))
        .join(F.broadcast(known), "sentence")
    )
    in_order = F.transform(F.sort_array(F.collect_set(F.struct("at", "step"))), lambda x: x["step"])
    reached = F.aggregate(in_order, F.lit(0), lambda n, step: F.when(step == n, n + 1).otherwise(n))
    licenses = (
        found.groupBy("doc_id", "reading", "license", "rule", "n_steps")
        .agg(reached.alias("reached"))
        .where("reached = n_steps")
        .groupBy("doc_id", "license")
        .agg(F.max("n_steps").cast("long").alias("n_sentences"))
    )
    rows = licenses.groupBy("doc_id").agg(F.collect_list(F.struct("license", "n_sentences")).alias("rows"))

    def stands(row: Column) -> Column:
        name, others = row["license"], F.col("rows.license")
        covered = [(name == weak) & F.array_contains(others, whole) for weak, whole in WEAKER.items()]
        return ~reduce(or_, covered, (name == RESERVED) & (F.size(others) > 1))

    return rows.select("doc_id", F.explode(F.filter("rows", stands)).alias("row")).select("doc_id", "row.*")
