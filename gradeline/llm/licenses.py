"""Licence scan by known sentences and licence names.

Every sentence of a text is put in normal form (lower case, letters and digits
only) and looked up among sentences of well-known licences. The identifiers
found, in order, are matched against rules: sequences of identifiers that
stand for a licence text, a file header or a plain statement.

Sentences whose wording varies are known by patterns, and statements by a verb
such as "licensed under" or an SPDX tag before the name of one or more licences.
Versions are told apart; a family named without a version is given without one. What
a whole licence text says of other licences, or of how to apply it, is no statement.

A sentence may be wrapped over lines; lines that are no part of a known
sentence are also looked up alone. Null and empty texts have no licence. Texts are read
whole, however long. Rows are independent: repeated rows get equal results, and
an empty table gives none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences by identifier, in the wording of the licences.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-statement": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-statement": "Licensed under the Apache License, Version 2.0",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "gpl-statement": "This work is licensed under the GNU General Public License, version 3",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
}

_PUBLISHED = r"(?:gnu )?{}general public license (?:version \S+ )?as published by the free software foundation (?:either )?version {}\b"
#: Sentences whose wording varies, as patterns of their normal form.
PATTERNS = {
    "bsd-endorse": r"^(?:neither the names? of .*|the names? of .* may not) (?:may )?be used to endorse or promote products derived from this software",
    "bsd-advertising": r"^all advertising materials mentioning features or use of this software must display",
    "lgpl-2.1-grant": _PUBLISHED.format("lesser ", "2 1"),
    "lgpl-2.0-grant": _PUBLISHED.format("(?:library|lesser) ", "2(?! 1)"),
    "lgpl-3.0-grant": _PUBLISHED.format("lesser ", "3"),
    "agpl-3.0-grant": _PUBLISHED.format("affero ", "3"),
    "gpl-2.0-grant": _PUBLISHED.format("", "2"),
    "gpl-grant": _PUBLISHED.format("", "3"),
    "gpl-hope": r"distributed in the hope that it will be useful but without any warranty",
    "gpl-1.0-title": r"^gnu general public license version 1 february 1989",
    "lgpl-2.0-title": r"^gnu library general public license version 2 june 1991",
    "mpl-2.0-title": r"^mozilla public license version 2 0$",
    "mpl-1.1-title": r"^mozilla public license version 1 1$",
    "cc0-1.0-title": r"^cc0 1 0 universal$",
    "gpl-2.0-title": r"^gnu general public license version 2 june 1991",
    "gpl-3.0-title": r"^gnu general public license version 3 29 june 2007",
    "lgpl-2.1-title": r"^gnu lesser general public license version 2 1 february 1999",
    "lgpl-3.0-title": r"^gnu lesser general public license version 3 29 june 2007",
    "agpl-3.0-title": r"^gnu affero general public license version 3 19 november 2007",
    "apache-2.0-title": r"^apache license version 2 0 january 2004",
    "isc-grant": r"^permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided",
    "0bsd-grant": r"^permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted$",
    "unlicense-grant": r"^this is free and unencumbered software released into the public domain",
    "zlib-grant": r"^permission is granted to anyone to use this software for any purpose including commercial applications and to alter it",
    "boost-grant": r"^permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying",
    # Last sentences of whole licence texts.
    "text-end": "^(?:" + "|".join((
        r"but first please read https? www gnu org", r"that s all there is to it",
        r"if this is what you want to do use the gnu (?:lesser|library) general public license instead of this license",
        r"for more information on this and how to apply and follow the gnu agpl",
        r"if the library as you received it specifies that a proxy can decide",
        r"see the license for the specific language governing permissions and limitations under the license",
        r"this source code form is incompatible with secondary licenses",
        r"you should use the text of this exhibit a rather than the text found in the original code",
        r"affirmer understands and acknowledges that creative commons is not a party to this document")) + ")",
}
#: A whole licence text among sentence identifiers: all that follows its title is part of it.
_WHOLE = r",([^,]+-title),(?:(?![^,]*-title,)[^,]+,)*?text-end(?=,)"


def _versions(licence: str, name: str, *versions: str) -> dict[str, str]:
    """Patterns of a family's name with each version before or after it, and without one."""
    mark = r"(?: public)?(?: licen[sc]e)? ?(?:version |v ?)?"
    found = {}
    for version in versions:
        number = version.removesuffix(".0").replace(".", " ") + ("(?: 0)?" if version.endswith(".0") else "")
        found[f"{licence}-{version}"] = rf"(?:{name}{mark}{number}(?! ?\d)|version {number} of the {name})"
    return found | {licence: rf"(?<!\d of the ){name}(?!{mark}\d)"}


_BY, _SA, _NC, _ND = "(?:cc|creative commons) (?:by|attribution)", " (?:sa|share ?alike)", " (?:nc|non ?commercial)", " (?:nd|no ?deriv(?:ative)?s?)"
_CC = ("4.0", "3.0", "2.5", "2.0", "1.0")
#: Names of licences in normal form, as patterns.
NAMES = {
    "MIT": r"(?:mit|expat)\b(?! 0)", "MIT-0": r"mit 0\b", "ISC": r"isc\b", "Unlicense": r"unlicense\b", "Zlib": r"zlib\b", "WTFPL": r"wtfpl\b",
    "0BSD": r"(?:0bsd|zero clause bsd)\b",
    "BSD-4-Clause": r"(?:bsd 4 clause|(?:4|four) clause bsd|original bsd)\b",
    "BSD-3-Clause": r"(?:bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)\b",
    "BSD-2-Clause": r"(?:bsd 2 clause|(?:2|two) clause bsd|(?:simplified|freebsd) bsd)\b",
    "BSD": r"(?<!clause )(?<!new )(?<!modified )(?<!revised )(?<!simplified )(?<!original )\bbsd\b(?! \d clause)",
    **_versions("Apache", r"(?:apache|asl)(?: software)?", "2.0", "1.1", "1.0"),
    **_versions("AGPL", r"(?:(?:gnu )?affero general public licen[sc]e|(?:gnu )?agpl)", "3.0", "1.0"),
    **_versions("LGPL", r"(?:(?:gnu )?(?:lesser|library) general public licen[sc]e|(?:gnu )?lgpl)", "3.0", "2.1", "2.0"),
    **_versions("GPL", r"(?:(?<!lesser )(?<!library )(?<!affero )(?:gnu )?\bgeneral public licen[sc]e|(?:gnu )?\bgpl)", "3.0", "2.0", "1.0"),
    **_versions("MPL", r"(?:mozilla public licen[sc]e|mpl)", "2.0", "1.1", "1.0"),
    **_versions("EPL", r"(?:eclipse public licen[sc]e|epl)", "2.0", "1.0"),
    **_versions("EUPL", r"(?:european union public licen[sc]e|eupl)", "1.2", "1.1", "1.0"),
    **_versions("CDDL", r"(?:common development and distribution licen[sc]e|cddl)", "1.1", "1.0"),
    **_versions("BSL", r"(?:boost software licen[sc]e|bsl)", "1.0"),
    **_versions("Artistic", r"artistic", "2.0", "1.0"),
    **_versions("OFL", r"(?:sil open font licen[sc]e|ofl)", "1.1", "1.0"),
    **_versions("CC0", r"(?:cc0|cc zero|creative commons zero)", "1.0"),
    **_versions("CC-BY-NC-SA", _BY + _NC + _SA, *_CC), **_versions("CC-BY-NC-ND", _BY + _NC + _ND, *_CC),
    **_versions("CC-BY-NC", _BY + _NC + "(?! s| n)", *_CC), **_versions("CC-BY-SA", _BY + _SA, *_CC),
    **_versions("CC-BY-ND", _BY + _ND, *_CC), **_versions("CC-BY", _BY + "(?! s| n)", *_CC),
}
#: Statements that also stand among the known sentences keep one identifier.
_STATED = {"MIT": "mit-statement", "Apache-2.0": "apache-statement", "GPL-3.0": "gpl-statement", "CC-BY-4.0": "cc-by",
           "CC-BY-SA-4.0": "cc-by-sa", "CC-BY-NC-4.0": "cc-by-nc"}
_FILLER = r"(?:(?:the|a|an|either|both|of|terms|conditions|and|or|permissive|open source) )*"
_LEAD = r"(?<!not )\b(?:(?:licen[sc]ed|released|distributed|redistributed|available|published|provided|covered|shared) (?:to you )?under|licen[sc]e is|spdx licen[sc]e identifier is) "
_ANY = "(?:" + "|".join(NAMES.values()) + ")"
_AFTER = r"(?: (?:public|licen[sc]es?|international|unported|only|or later|or any later version))*"
_STATEMENT = f"{_LEAD}{_FILLER}({_ANY}(?:{_AFTER} (?:or|and) {_FILLER}{_ANY})*)"

#: Rules in the order they are tried: licence, kind of evidence, sequence of sentences. A sentence serves one rule.
RULES = (
    ("MIT", "text", ("mit-grant", "mit-notice", "as-is")),
    ("BSD-4-Clause", "text", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse")),
    ("BSD-3-Clause", "text", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", "text", ("bsd-grant", "bsd-source", "bsd-binary")),
    *((name, "text", (f"{name.lower()}-title",)) for name in (
        "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "Apache-2.0", "MPL-1.1", "MPL-2.0", "CC0-1.0")),
    ("ISC", "text", ("isc-grant",)),
    ("0BSD", "text", ("0bsd-grant",)),
    ("Unlicense", "text", ("unlicense-grant",)),
    ("Zlib", "text", ("zlib-grant",)),
    ("BSL-1.0", "text", ("boost-grant",)),
    ("Apache-2.0", "header", ("apache-header", "apache-copy")),
    ("GPL-3.0", "header", ("gpl-grant", "gpl-hope")),
    *((name, kind, (f"{name.lower()}-grant", *rest)) for kind, rest in (("header", ("gpl-hope",)), ("part", ()))
      for name in ("GPL-2.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")),
    ("MIT", "part", ("mit-grant",)),
    ("BSD-2-Clause", "part", ("bsd-grant",)),
    ("Apache-2.0", "part", ("apache-header",)),
    ("GPL-3.0", "part", ("gpl-grant",)),
    ("MPL-2.0", "header", ("mpl-header",)),
    ("MIT", "statement", ("mit-statement",)),
    ("MIT", "statement", ("mit-licensed",)),
    ("Apache-2.0", "statement", ("apache-statement",)),
    ("GPL-3.0", "statement", ("gpl-statement",)),
    ("CC-BY-4.0", "statement", ("cc-by",)),
    ("CC-BY-SA-4.0", "statement", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", "statement", ("cc-by-nc",)),
    ("CC0-1.0", "statement", ("cc0",)),
    *((name, "statement", (f"under-{name}",)) for name in NAMES if name not in _STATED),
)

#: Every known sentence holds one of these, so that other texts need no splitting.
_HINT = r"(?i)licen[sc]|copyright|permission|redistribut|warrant|unencumbered|endorse|advertising materials|(?:released|distributed|available|published|provided|covered|shared)\s+under"
#: A tag and its value on one line are one sentence.
_TAG = r"(?im)^(\W*(?:SPDX-)?licen[sc]e)(-identifier)?[ \t]*:[ \t]*(?=.{1,80}$)"
#: Sentences end at a mark before white space, also with closing quotes or brackets in between, or at an empty line.
_END = r"(?<=[.!?:])[\"'”’)\]]*\s+|\n\s*\n"


def _normal(sentence: Column) -> Column:
    words = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " ")
    return F.regexp_replace(F.trim(words), r"^(\d+ |[a-z] )", "")


def sentence_ids(text: str = "text", sentences: dict[str, str] = SENTENCES) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    ids, known = F.array(*map(F.lit, sentences)), F.array(*(_normal(F.lit(s)) for s in sentences.values()))
    none = F.array().cast("array<string>")

    def exact(normal: Column) -> Column:
        return F.array_position(known, normal)

    def named(normal: Column) -> Column:
        stated = F.array_join(F.regexp_extract_all(normal, F.lit(_STATEMENT), F.lit(1)), " | ")
        each = F.array(*(F.when(stated.rlike(pattern), F.lit(_STATED.get(name, f"under-{name}"))) for name, pattern in NAMES.items()))
        return F.when(normal.rlike(_LEAD), F.array_compact(each)).otherwise(none)

    def varied(normal: Column) -> Column:
        return F.coalesce(*(F.when(normal.rlike(pattern), F.lit(name)) for name, pattern in PATTERNS.items()))

    def of_part(part: Column) -> Column:
        """Identifiers of a part, given as the normal forms of the whole and of each line."""
        lines = F.transform(F.filter(F.slice(part, 2, F.size(part)), lambda x: exact(x) > 0),
                            lambda x: F.element_at(ids, exact(x).cast("int")))
        return (F.when(exact(part[0]) > 0, F.array(F.element_at(ids, exact(part[0]).cast("int"))))
                .when(varied(part[0]).isNotNull(), F.array(varied(part[0])))
                .otherwise(F.concat(lines, F.array_except(named(part[0]), lines))))

    tagged = F.regexp_replace(F.col(text), _TAG, "$1$2 is ")
    parts = F.transform(F.split(tagged, _END), lambda part: F.concat(
        F.array(_normal(part)), F.transform(F.split(part, "\n"), _normal)))
    return F.when(F.col(text).rlike(_HINT), F.flatten(F.transform(parts, of_part))).otherwise(none)


def license_matches(ids: Column, rules: tuple = RULES) -> Column:
    """Rules whose sequence occurs in an array of sentence identifiers: the first rule of each licence."""
    match = "array<struct<license:string,evidence:string>>"
    tried = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(kind).alias("evidence"),
                               F.lit("," + ",".join(sequence) + ",").alias("sequence")) for name, kind, sequence in rules))
    joined = F.regexp_replace(F.concat(F.lit(","), F.array_join(ids, ","), F.lit(",")), _WHOLE, ",$1")
    start = F.struct(joined.alias("left"), F.array().cast(match).alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        return F.when(F.contains(state["left"], rule["sequence"]), F.struct(
            F.replace(state["left"], rule["sequence"], F.lit(",")).alias("left"),
            F.when(F.exists(state["found"], lambda m: m["license"] == rule["license"]), state["found"]).otherwise(
                F.concat(state["found"], F.array(F.struct(rule["license"], rule["evidence"])).cast(match))).alias("found"))).otherwise(state)

    return F.when(F.size(ids) > 0, F.reduce(tried, start, apply, lambda state: state["found"])).otherwise(F.array().cast(match))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: licences found, the evidence for each, and the known sentences in order."""
    rows = docs.select(F.col(key).alias("doc_id"), sentence_ids(text).alias("sentences"))
    rows = rows.withColumn("matches", license_matches(F.col("sentences")))
    return rows.select("doc_id", F.size("matches").cast("long").alias("n_licenses"),
                       F.col("matches.license").alias("licenses"), F.col("matches.evidence").alias("evidence"), "sentences")
