"""Recognise licences in texts by the sentences they are made of.

Each sentence is normalised and looked up among known licence sentences.  The
identifiers found, in order, are then matched against licence rules: a rule is
an ordered list of identifiers, all of which must appear in that order.
Everything is a column expression, so the work stays in Spark's own engine.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Identifiers of known licence sentences, each with its normalised wording. What a colon or semicolon parts stands separately.
SENTENCES = {
    "apache-short": "licensed under the apache license version 2 0",
    "apache-grant": "licensed under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "mit-short": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                 "documentation files the software to deal in the software without restriction including without limitation the "
                 "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
                 "persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
                  "of the software",
    "gpl3-short": "this work is licensed under the gnu general public license version 3",
    "gpl-free": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
                "free software foundation either version 3 of the license or at your option any later version",
    "gpl-warranty": "this program is distributed in the hope that it will be useful but without any warranty",
    "gpl-implied": "without even the implied warranty of merchantability or fitness for a particular purpose",
    "cc-by-nc-4-short": "licensed under cc by nc 4 0",
    "cc-by-4-short": "licensed under cc by 4 0",
    "cc-by-sa-4-short": "licensed under cc by sa 4 0",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the "
                 "following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following "
                  "disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
                  "following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                 "products derived from this software without specific prior written permission",
    "rights": "all rights reserved",
}

# Licence of each rule, and the sentence identifiers it asks for in this order.
RULES = [
    ("Apache-2.0", ["apache-short"]),
    ("Apache-2.0", ["apache-grant", "apache-comply"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("GPL-3.0-only", ["gpl3-short"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-warranty", "gpl-implied"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-short"]),
    ("CC-BY-4.0", ["cc-by-4-short"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-short"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("All rights reserved", ["rights"]),
]

# A sentence ends at a stop that white space or the end follows, or at a blank line. A line break may lie within one, or
# follow a line without a stop: lines are looked up where the whole is unknown.
SENTENCE_END = r"(?:[.!?:;]+(?=\s|$))|\n\s*\n"
# No known sentence lacks all of these, so other texts need no splitting.
TRACES = r"(?i)licen[sc]e|permi(?:ssion|tted)|warranty|redistribution|copyright|rights\s+reserved"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences in a text, in order; null if it shows no trace of one."""
    known = F.create_map(*chain.from_iterable((F.lit(words), F.lit(name)) for name, words in SENTENCES.items()))
    plain = lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " "))
    name = lambda s: F.try_element_at(known, plain(s))
    wanted = F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(TRACES))
    names = F.transform(wanted, lambda s: F.when(name(s).isNotNull(), F.array(name(s))).otherwise(F.transform(F.split(s, "\n"), name)))
    return F.when(text.rlike(TRACES), F.filter(F.flatten(names), lambda n: n.isNotNull()))


def matched_licenses(ids: Column) -> Column:
    """Licences whose rules' identifiers all appear in order, without repeats, in the order of the rules."""
    line = F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))
    found = [F.when(line.rlike(".*".join(f" {name} " for name in rule)), F.lit(license_)) for license_, rule in RULES]
    return F.array_distinct(F.filter(F.array(*found), lambda n: n.isNotNull()))


def recognize_licenses(documents: DataFrame) -> DataFrame:
    """Return (doc_id, sentence_ids, licenses), one row per input row.

    Both arrays are empty for null texts and texts without a known sentence.  A
    sentence that stands twice is listed twice, a licence once.
    """
    ids = F.coalesce(sentence_ids(F.col("text")), F.array().cast("array<string>"))
    return documents.select("doc_id", ids.alias("sentence_ids")).withColumn("licenses", matched_licenses(F.col("sentence_ids")))
