"""Licence texts in documents, recognised sentence by sentence.

Known licence sentences have identifiers. They are searched for in a document's
words, and the identifiers found, in order, are matched with rules: each rule
names a licence by the sentences that make it up.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.tables import corpus_table

#: Identifier and wording of licence sentences, compared without case and punctuation.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement",
    "mit-liability": "In no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in the software",
    "mit-named": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "apache-named": "Licensed under the Apache License, Version 2.0",
    "apache-terms": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-warranty": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    "apache-see": "See the License for the specific language governing permissions and limitations under the License",
    "gpl3-named": "This work is licensed under the GNU General Public License, version 3",
    "gpl3-terms": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2-terms": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "gpl-see": "See the GNU General Public License for more details",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "unlicense-released": "This is free and unencumbered software released into the public domain",
    "zlib-warranty": "This software is provided 'as-is', without any express or implied warranty",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "boost-named": "Distributed under the Boost Software License, Version 1.0",
    "epl2-terms": "made available under the terms of the Eclipse Public License 2.0",
    "epl2-terms-v": "made available under the terms of the Eclipse Public License v2.0",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "cc-by-nc-named": "Licensed under CC BY-NC 4.0",
    "cc-by-named": "Licensed under CC BY 4.0",
    "cc-by-sa-named": "Licensed under CC BY-SA 4.0",
    "cc-by-sa-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc0-named": "Licensed under CC0 1.0",
    "cc0-waiver": "has waived all copyright and related or neighboring rights to",
    "lgpl21-terms": "is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-terms": "is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "lgpl3-named": "licensed under the GNU Lesser General Public License, version 3",
    "agpl3-terms": "is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl3-named": "licensed under the GNU Affero General Public License, version 3",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mpl-named": "Licensed under the Mozilla Public License, version 2.0",
    "reserved": "All rights reserved",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}

#: Licence, how much of it the document states, and the sentences that must follow each other.
RULES = [
    ("MIT", "text", ["mit-grant", "mit-notice", "mit-warranty", "mit-liability"]),
    ("MIT", "name", ["mit-named"]),
    ("MIT", "name", ["mit-licensed"]),
    ("Apache-2.0", "notice", ["apache-terms", "apache-copy", "apache-warranty", "apache-see"]),
    ("Apache-2.0", "name", ["apache-named"]),
    ("GPL-3.0-or-later", "notice", ["gpl3-terms", "gpl-warranty", "gpl-see"]),
    ("GPL-2.0-or-later", "notice", ["gpl2-terms", "gpl-warranty", "gpl-see"]),
    ("GPL-3.0-only", "name", ["gpl3-named"]),
    ("BSD-3-Clause", "text", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", "text", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", "text", ["isc-grant"]),
    ("Unlicense", "text", ["unlicense-released"]),
    ("Zlib", "text", ["zlib-warranty", "zlib-grant"]),
    ("BSL-1.0", "text", ["boost-grant"]),
    ("BSL-1.0", "name", ["boost-named"]),
    ("EPL-2.0", "notice", ["epl2-terms"]),
    ("EPL-2.0", "notice", ["epl2-terms-v"]),
    ("CC-BY-NC-4.0", "name", ["cc-by-nc-named"]),
    ("CC-BY-4.0", "name", ["cc-by-named"]),
    ("CC-BY-4.0", "name", ["cc-by-work"]),
    ("CC-BY-SA-4.0", "name", ["cc-by-sa-named"]),
    ("CC-BY-SA-4.0", "name", ["cc-by-sa-work"]),
    ("CC0-1.0", "name", ["cc0-named"]),
    ("CC0-1.0", "notice", ["cc0-waiver"]),
    ("LGPL-2.1-or-later", "notice", ["lgpl21-terms"]),
    ("LGPL-3.0-or-later", "notice", ["lgpl3-terms"]),
    ("LGPL-3.0-only", "name", ["lgpl3-named"]),
    ("AGPL-3.0-or-later", "notice", ["agpl3-terms"]),
    ("AGPL-3.0-only", "name", ["agpl3-named"]),
    ("MPL-2.0", "notice", ["mpl-terms"]),
    ("MPL-2.0", "name", ["mpl-named"]),
]
#: Copyright lines of open licences say this too, so it counts only where no licence is stated.
RESERVED = ("All-rights-reserved", "name", ["reserved"])
#: Where a sentence names its author, any name of up to a dozen words is read as the known wording.
HOLDER = r"\bneither the name of (?:\w+ ){1,12}?nor the names of its contributors\b"
ANY_HOLDER = "neither the name of the copyright holder nor the names of its contributors"

#: Every sentence above holds one of these; documents without them are passed over.
CUES = r"(?i)licen[cs]e|copyright|warranty|permission|redistribut|reserved|public domain|express or implied"
#: The licence expression of an SPDX line, and what in it is no licence.
SPDX = r"SPDX-License-Identifier:\s*(\(*[A-Za-z0-9][\w.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"
NO_LICENSE = r"\s+WITH\s+[\w.+-]+|[()]|[.-]+$"
#: Comment marks made of letters; all others are no words and fall away with the punctuation.
COMMENT_WORDS = r"(?im)^[ \t]*(?:rem|dnl)\b"


def normalised(text: Column) -> Column:
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, COMMENT_WORDS, " ")), "[^a-z0-9]+", " "))
    return F.regexp_replace(words, HOLDER, ANY_HOLDER)


def with_sentence_ids(docs: DataFrame) -> DataFrame:
    """Keep documents that may state a licence and add the known sentences' identifiers, in text order, as ``sentences``.

    Sentences are found wherever they stand, also wrapped over the lines of a source
    comment. Where one begins like another, the longer one counts.
    """
    known = {re.sub("[^a-z0-9]+", " ", text.lower()).strip(): name for name, text in SENTENCES.items()}
    any_known = rf"\b(?:{'|'.join(sorted(known, key=len, reverse=True))})\b"
    names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    found = F.regexp_extract_all(normalised(F.col("text")), F.lit(any_known), F.lit(0))
    return docs.filter(F.col("text").rlike(CUES)).withColumn("sentences", F.transform(found, lambda s: names[s]))


def spdx_licenses(text: Column) -> Column:
    """The licences named in SPDX lines, each as a rule that is met."""
    expressions = F.regexp_extract_all(text, F.lit(SPDX), F.lit(1))
    named = F.flatten(F.transform(expressions, lambda e: F.split(F.regexp_replace(e, NO_LICENSE, ""), r"\s+(?:AND|OR)\s+")))
    return F.transform(F.array_distinct(named), lambda name: F.struct(
        name.alias("license"), F.lit("name").alias("extent"), F.array(F.lit("spdx")).alias("sentences")))


def met_rules(sentences: Column) -> Column:
    """The rules that the sentences fulfil. Longer rules come first and use up their sentences."""
    left = F.concat(F.lit("["), F.array_join(sentences, "]["), F.lit("]"))
    met = []
    for name, extent, ids in sorted(RULES, key=lambda rule: -len(rule[2])):
        needed = F.lit("".join(f"[{x}]" for x in ids))
        rule = F.struct(F.lit(name).alias("license"), F.lit(extent).alias("extent"), F.array(*map(F.lit, ids)).alias("sentences"))
        met.append(F.when(F.contains(left, needed), rule))
        if len(ids) > 1:
            left = F.replace(left, needed, F.lit("|"))
    return F.array_compact(F.array(*met))


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row for each document and licence rule it fulfils: doc_id, license, extent and the rule's sentences.

    The sentences of a rule must follow each other, with any other text but no other
    licence sentence between them. A sentence counts for one rule, the longest. A
    document that states several licences has several rows; one that states a licence
    twice has one. Reserved rights are reported where no licence is stated. Null and
    empty texts and texts without licences have no row. Repeated rows are reported once
    each.
    """
    found = with_sentence_ids(docs.select("doc_id", "text"))
    rules = found.select("doc_id", "sentences", F.concat(met_rules(F.col("sentences")), spdx_licenses(F.col("text"))).alias("rules"))
    name, extent, ids = RESERVED
    reserved = F.struct(F.lit(name).alias("license"), F.lit(extent).alias("extent"), F.array(*map(F.lit, ids)).alias("sentences"))
    only_reserved = (F.size("rules") == 0) & F.array_contains("sentences", ids[0])
    return rules.select("doc_id", F.explode(F.when(only_reserved, F.array(reserved)).otherwise(F.col("rules"))).alias("rule")).select(
        "doc_id", "rule.*")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Every licence that a document states, over the whole corpus."""
    return find_licenses(corpus_table(spark, base, "documents"))
