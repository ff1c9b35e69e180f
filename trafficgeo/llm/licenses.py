"""Licences of texts: known sentences become identifiers, whose order is matched against rules."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficgeo.sources.tables import read_table

# Sentences of public licences and notices, by identifier. Case, punctuation and white space do not matter.
SENTENCES = {
    "mit-grant": ['Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, '
                  'including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, '
                  "subject to the following conditions:"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "mit-name": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License.", "The MIT License (MIT)"],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
                  # what is left of the sentence where the holder's name ends in a full stop
                  "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "apache-title": ["Apache License"],
    "apache-date": ["Version 2.0, January 2004"],
    "apache-full": ["Apache License, Version 2.0, January 2004"],
    "apache-header": ['Licensed under the Apache License, Version 2.0 (the "License");'],
    "apache-terms": ["you may not use this file except in compliance with the License."],
    "apache-name": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc0": ["Licensed under CC0 1.0.", "This work is licensed under CC0 1.0 Universal.", "You should have received a copy of the CC0 Public Domain Dedication along with this software."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v.", "Licensed under the Mozilla Public License, version 2.0.", "Licensed under the Mozilla Public License 2.0."],
    "epl": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0",
            "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at http://www.eclipse.org/legal/epl-2.0",
            "Licensed under the Eclipse Public License 2.0.", "Licensed under the Eclipse Public License, version 2.0."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "reserved": ["All rights reserved."],
}

# Licences by the sentences that state them, in this order; other known sentences may stand between.
RULES = {
    "MIT": [["mit-name"], ["mit-grant", "mit-notice"]],
    "ISC": [["isc-grant"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]],
    "Apache-2.0": [["apache-name"], ["apache-full"], ["apache-title", "apache-date"], ["apache-header", "apache-terms"]],
    "CC-BY-4.0": [["cc-by"]],
    "CC-BY-SA-4.0": [["cc-by-sa"]],
    "CC-BY-NC-4.0": [["cc-by-nc"]],
    "CC0-1.0": [["cc0"]],
    "MPL-2.0": [["mpl"]],
    "EPL-2.0": [["epl"]],
    "Unlicense": [["unlicense"]],
    "proprietary": [["reserved"]],
}

# Dates under the titles of the GNU licences' full texts.
_DATES = {"GPL-2.0": "June 1991", "GPL-3.0": "29 June 2007", "LGPL-2.1": "February 1999", "LGPL-3.0": "29 June 2007", "AGPL-3.0": "19 November 2007"}
# The GNU licences share their notices but for the name and the version.
for _key, _name, _versions in (("GPL", "GNU General Public License", ("2.0", "3.0")), ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")), ("AGPL", "GNU Affero General Public License", ("3.0",))):
    _terms = f"you can redistribute it and/or modify it under the terms of the {_name} as published by the Free Software Foundation"
    SENTENCES[f"{_key.lower()}-terms"] = [_terms]
    SENTENCES[f"{_key.lower()}-title"] = [_name]
    for _version in _versions:
        _v, _id = _version.removesuffix(".0"), f"{_key}-{_version}".lower().replace(".", "-")
        _either = [f"either version {_v} of the License, or (at your option) any later version.", f"either version {_v} of the License, or any later version."]
        SENTENCES[f"gnu-{_v}".replace(".", "-")] = [*_either, f"version {_v} of the License.", f"version {_v}."]
        SENTENCES[f"{_id}-grant"] = [*[f"{_terms}, {e}" for e in _either], f"{_terms}, version {_v} of the License.", f"{_terms}, version {_v}.",
                                     _terms.replace(" as published", f" version {_v} as published")]
        SENTENCES[f"{_id}-name"] = [f"{start} under the {_name}{mark} {_v}." for start in ("Licensed", "Released", "This work is licensed", "This project is licensed") for mark in (", version", " v")]
        _date = f"version-{_DATES[f'{_key}-{_version}']}".lower().replace(" ", "-")
        SENTENCES[_date] = [f"Version {_v}, {_DATES[f'{_key}-{_version}']}"]
        SENTENCES[f"{_id}-full"] = [f"{_name}, Version {_v}, {_DATES[f'{_key}-{_version}']}"]
        RULES[f"{_key}-{_version}"] = [[f"{_id}-name"], [f"{_id}-full"], [f"{_key.lower()}-title", _date], [f"{_id}-grant"], [f"{_key.lower()}-terms", f"gnu-{_v}".replace(".", "-")]]

# The licences of an SPDX line; exceptions to them are left out.
_SPDX = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"
# Stated where no licence is.
_RESERVED = "proprietary"
# A rule that holds only where the longer one does not.
_UNLESS = {"BSD-2-Clause": "BSD-3-Clause"}
# The holder that the third clause of the BSD licence names is free.
_HOLDER = r"^neither the name of .+ nor the names of (?:its|their|the) contributors may"
_ANY_HOLDER = "neither the name of the copyright holder nor the names of its contributors may"
# Every known sentence has one of these in it.
_TELLING = r"(?i)licen|permi|redistribut|copyright|reserved|public domain|free software foundation|version [23]"
_SENTENCE_END = r"(?<=[.;:!?])\s+"


def _normal(text: str) -> str:
    return " ".join("".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split())


def _identifiers(sentences: Column) -> Column:
    """Identifiers of the known sentences, in their order."""
    known = F.create_map(*[F.lit(x) for x in chain.from_iterable((_normal(s), name) for name, same in SENTENCES.items() for s in same)])
    telling = F.filter(sentences, lambda s: s.rlike(_TELLING))
    plain = F.transform(telling, lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")))
    return F.filter(F.transform(plain, lambda s: known[F.regexp_replace(s, _HOLDER, _ANY_HOLDER)]), lambda name: name.isNotNull())


def _spdx(text: Column) -> Column:
    """Licences that SPDX lines name, without the marks for later versions."""
    stated = F.array_join(F.regexp_extract_all(text, F.lit(_SPDX), F.lit(1)), " OR ")
    names = F.split(F.regexp_replace(stated, r"[ \t]+WITH[ \t]+[\w.+-]+|[()]", ""), r"[ \t]+(?:AND|OR)[ \t]+")
    plain = F.transform(names, lambda name: F.regexp_replace(name, r"(?:-only|-or-later|\+)?\.?$", ""))
    return F.when(text.contains("SPDX-License-Identifier:"), F.filter(plain, lambda name: name != "")).otherwise(F.array().cast("array<string>"))


def _matches(identifiers: Column, rule: list[str]) -> Column:
    """The identifiers hold the rule's in its order: one pass counts how many of them have been met."""
    if len(rule) == 1:
        return F.array_contains(identifiers, rule[0])
    wanted = F.array(*map(F.lit, rule))
    return F.aggregate(identifiers, F.lit(0), lambda met, name: F.when(name == F.get(wanted, met), met + 1).otherwise(met)) == len(rule)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, licenses, sentences`` of every row: the licences stated, in alphabetical order, and the known
    sentences' identifiers in their order.

    Sentences end at punctuation and white space. As notices are wrapped or stand on lines of their own,
    a text is read both ways: with line ends as spaces, and line by line. Null and empty texts have no licences.

    Notices are known of MIT, ISC, BSD (2 and 3 clauses), Apache 2.0, GPL 2 and 3, LGPL 2.1 and 3, AGPL 3, MPL 2.0,
    EPL 2.0, CC BY, CC BY-SA and CC BY-NC 4.0, CC0, the Unlicense and reserved rights, which count where no licence is
    stated. The full texts of Apache and the GNU licences are known by their titles. SPDX lines may name any licence.
    Repeated rows are read each, and an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    told = F.when(text.rlike(_TELLING), text).otherwise("")
    wrapped = _identifiers(F.split(told, _SENTENCE_END + r"|\n\s*\n"))
    by_line = _identifiers(F.split(told, _SENTENCE_END + r"|\n"))
    read = docs.select("doc_id", wrapped.alias("wrapped"), by_line.alias("by_line"), _spdx(told).alias("spdx"))
    holds = {name: F.lit(False) for name in RULES}
    for name, rules in RULES.items():
        for rule in rules:
            holds[name] = holds[name] | _matches(F.col("wrapped"), rule) | _matches(F.col("by_line"), rule)
    stated = [F.when(holds[name] & ~holds[_UNLESS[name]] if name in _UNLESS else holds[name], F.lit(name)) for name in sorted(RULES) if name != _RESERVED]
    more = F.when(F.size("wrapped") > F.size("by_line"), F.col("wrapped")).otherwise(F.col("by_line"))
    read = read.select("doc_id", F.array_sort(F.array_union(F.array_compact(F.array(*stated)), "spdx")).alias("licenses"), more.alias("sentences"), holds[_RESERVED].alias("reserved"))
    # licences, too, begin with reserved rights
    only_reserved = F.col("reserved") & (F.size("licenses") == 0)
    return read.select("doc_id", F.when(only_reserved, F.array(F.lit(_RESERVED))).otherwise(F.col("licenses")).alias("licenses"), "sentences")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
