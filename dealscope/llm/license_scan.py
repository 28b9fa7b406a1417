"""Licences named in texts, recognised sentence by sentence.

A text is cut into sentences, each is normalised, and sentences known from
licence notices get an identifier.  Rules then match runs of identifiers in
order, the longest first, so that a sentence common to several licences counts
for the one whose notice it stands in.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Texts without any of these cannot hold a known sentence.  Words of a notice may be parted by line breaks and comment marks.
CUE = r"(?i)licen[cs]|permission|redistributi|endorse|software\W+is\W+provided|public\W+domain|creative\W+commons|waived|\bcc0|\bcc[ -]by|spdx"
# A sentence ends at a full stop, at a line without words, and where a notice's list of conditions begins.
# A stop after an abbreviation ends one only before a capital or a figure.
_END = re.compile(
    r"(?<![Ii]nc)(?<![Ll]td)(?<![Cc]orp)(?<![Cc]o)(?<![ ,(]v)[.!](?=\s|$)|[.!](?=\s+[^a-z\d\s]|\s*$)"
    r"|\n[\s/*#;]*\n|(?:(?<=\smet)|(?<=conditions)):(?=\s)"
)
# Comment and list marks before the words of a line.
_MARKS = re.compile(r"^[\s/*#;>%\u2022-]*(?:\(?\w\)\s)?\s*")

# Version numbers and names that licence notices use.
_NAMES = [
    ("Apache-{}", r"apache(?: software)? licen[cs]e,?(?: version| v\.?)? ?(?P<version>[12]\.[01])"),
    ("Apache-{}", r"apache[ -]v?(?P<version>[12]\.[01])"),
    ("AGPL-{}", r"gnu affero general public licen[cs]e,?(?: version| v\.?)? ?(?P<version>3)(?:\.0)?"),
    ("LGPL-{}", r"gnu (?:lesser|library) general public licen[cs]e,?(?: version| v\.?)? ?(?P<version>2\.1|[23])(?:\.0)?"),
    ("GPL-{}", r"gnu general public licen[cs]e,?(?: version| v\.?)? ?(?P<version>[123])(?:\.0)?"),
    ("MPL-{}", r"mozilla public licen[cs]e,?(?: version| v\.?)? ?(?P<version>[12]\.[01])"),
    ("EPL-{}", r"eclipse public licen[cs]e,?(?: version| v\.?| -)? ?(?P<version>[12]\.0)"),
    (
        "CC-{}",
        r"(?:cc|creative commons)[ -](?P<version>(?:by|attribution)(?:[ -](?:nc|noncommercial))?(?:[ -](?:sa|nd|sharealike|noderivatives|noderivs))?)"
        r"(?: (?:(?:international|public) )?licen[cs]e)?(?:[ -]?(?P<number>[1-4]\.0))?(?: (?:international|unported|generic))?(?: public)?(?: licen[cs]e)?",
    ),
    ("CC0-1.0", r"(?:cc0|creative commons zero)(?:[ -]1\.0)?"),
    ("BSD-{}-Clause", r"(?:bsd )?(?P<version>[234])-clause(?: bsd)? licen[cs]e"),
    ("BSD-3-Clause", r"(?:new|revised|modified) bsd licen[cs]e"),
    ("BSD-2-Clause", r"simplified bsd licen[cs]e"),
    ("BSD", r"bsd licen[cs]e"),
    ("MIT", r"(?:mit|expat)(?:/x11)? licen[cs]e"),
    ("ISC", r"isc licen[cs]e"),
    ("Unlicense", r"(?:the )?unlicen[cs]e"),
]
_GRANT = (
    r"(?:this program and the accompanying materials |(?:this|the)? ?(?:\w+ ){0,3}?)(?:is |are )?"
    r"(?:(?:dual-)?(?:licen[cs]ed|released|distributed|published|made available|available|provided) (?:to you )?(?:under|according to)|subject to)"
    r"(?: the)?(?: terms of)?(?: the)?(?: conditions of)?(?: the| an?)? "
)
# What may follow a licence's name; after a grant, also words on where to read it or what it leaves out.
_LATER = r"(?P<later>(?: or|,? or \(at your option\)) any later version)?"
_REMARK = r"(?: licen[cs]e)?(?:[^a-z\d].*)?"
_REST = rf"{_LATER}[^a-z]*(?:licen[cs]e)?(?:,? ?which (?:is available|accompanies) .*)?"
_CC_PARTS = {"attribution": "by", "noncommercial": "nc", "sharealike": "sa", "noderivatives": "nd", "noderivs": "nd"}
# Sentences of full notices, normalised, by identifier.
_SENTENCES = {
    "apache-2": r"(?:\S+ ){0,8}?licen[cs]e[sd] (?:\S+ ){0,6}?under the apache licen[cs]e,? version 2\.0,? \(the \"?licen[cs]e\"?\)"
    r"(?:[;,]? you may not use .* except in compliance with the licen[cs]e)?",
    "may-not-use": r"you may not use this file except in compliance with the licen[cs]e",
    "as-is-basis": r"unless required by applicable law or agreed to in writing, software distributed under the licen[cs]e is distributed on an [\"'`]*as is[\"'`]* basis.*",
    "free-of-charge": r"permission is hereby granted, free of charge, to any person obtaining a copy of this software.*",
    "notice-in-copies": r"the above copyright notice and this permission notice(?: \(including the next paragraph\))? shall be included in all copies.*",
    "as-is": r"(?:the|this) software is provided (?:by .* )?[\"'`]*as is\b.*",
    "use-without-conditions": r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted",
    "use-copy-modify": r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose.*",
    "source-and-binary": r"redistribution and use in source and binary forms.*",
    "keep-in-source": r"redistributions of source code must retain the above copyright notice.*",
    "keep-in-binary": r"redistributions in binary form must reproduce the above copyright notice.*",
    "name-in-advertising": r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment.*",
    "no-endorsement": r"neither the name of .* may be used to endorse or promote products.*",
    "free-software": r"(?:\S+ ){1,6}?is free software[:;,]? you can redistribute it and/or modify it under the terms of "
    r"(?:version \d(?:\.\d)? of )?the gnu (?P<family>affero |lesser |library )?general public licen[cs]e.*",
    "waived-rights": r"to the extent possible under law, .* waived all copyright and related or neighbou?ring rights to .*",
    "public-domain": r"this is free and unencumbered software released into the public domain",
}
# Ordered rules: identifiers that follow each other (others may lie between), and the licence they state.
_RULES = [
    (("apache-2", "as-is-basis"), "Apache-2.0"),
    (("apache-2",), "Apache-2.0"),
    (("source-and-binary", "keep-in-source", "keep-in-binary", "name-in-advertising", "no-endorsement"), "BSD-4-Clause"),
    (("source-and-binary", "keep-in-source", "keep-in-binary", "no-endorsement"), "BSD-3-Clause"),
    (("source-and-binary", "keep-in-source", "keep-in-binary"), "BSD-2-Clause"),
    (("free-of-charge", "notice-in-copies"), "MIT"),
    (("free-of-charge",), "MIT"),
    (("use-without-conditions",), "0BSD"),
    (("use-copy-modify",), "ISC"),
    (("waived-rights",), "CC0-1.0"),
    (("public-domain",), "Unlicense"),
]


class LicenseRules:
    """Compiled sentences and rules.  Make one per task."""

    def __init__(self) -> None:
        self.cue = re.compile(CUE)
        self.names = [(name, re.compile(f"(?:{_GRANT})?(?:{pattern}){_REST}")) for name, pattern in _NAMES]
        self.names += [(name, re.compile(f"{_GRANT}(?:{pattern}){_LATER}{_REMARK}")) for name, pattern in _NAMES]
        self.tag = re.compile(r"spdx-licen[cs]e-identifier: ?([\w.+-]+(?: (?:and|or|with) [\w.+-]+)*)")
        self.sentences = [(name, re.compile(pattern)) for name, pattern in _SENTENCES.items()]
        self.version = re.compile(r"version (\d(?:\.\d)?)((?: of the licen[cs]e)?,? or (?:\(at your option\) )?any later version)?")

    def identify(self, text: str, begin: int, end: int) -> str | None:
        """Identifier of a part of a lower-case text: a notice's sentence, or ``is:`` and the licence that it names."""
        for name, pattern in self.sentences:
            if found := pattern.fullmatch(text, begin, end):
                if name != "free-software":
                    return name
                family = {"affero ": "AGPL", "lesser ": "LGPL", "library ": "LGPL"}.get(found["family"], "GPL")
                version = self.version.search(text, begin, end)
                return f"is:{family}" + (f"-{version[1]}{'+' if version[2] else ''}" if version else "")
        for name, pattern in self.names:
            if found := pattern.fullmatch(text, begin, end):
                parts = found.groupdict()
                version = "-".join(_CC_PARTS.get(part, part) for part in re.split("[ -]", parts.get("version") or "")).upper()
                name = name.format(version) if version else name.replace("-{}", "").replace("{}-", "")
                return "is:" + name + (f"-{parts['number']}" if parts.get("number") else "") + ("+" if parts["later"] else "")
        return None

    def sentence(self, whole: str) -> list[str]:
        """Identifiers found in a sentence: of all of it, of its end from some line on, or of single lines."""
        lines = [" ".join(_MARKS.sub("", line).rstrip(" \t\r/*#").split()) for line in whole.split("\n")]
        lines = [line for line in lines if line]
        original = " ".join(lines).rstrip(" .!")
        # the dotted capital I is the one letter that grows when lowered
        text = original.replace("\u0130", "I").lower().replace("\u201c", '"').replace("\u201d", '"')
        known, begin = [], 0
        for line in lines:
            end = min(begin + len(line), len(text))
            if found := self.tag.search(text, begin, end):
                known.append("is:" + original[found.start(1) : found.end(1)])
            elif found := self.identify(text, begin, len(text)):
                return [*known, found]
            elif found := self.identify(text, begin, end):
                known.append(found)
            begin = end + 1
        return known

    def scan(self, text: str) -> tuple[list[str], list[str]]:
        """Licences of a text in the order found, and the identifiers of all its known sentences."""
        if not self.cue.search(text):
            return [], []
        known = [name for whole in _END.split(text) for name in self.sentence(whole)]
        return self.licences(known), known

    @staticmethod
    def licences(known: list[str]) -> list[str]:
        """Licences that a sequence of sentence identifiers states."""
        found, left = [(i, name[3:]) for i, name in enumerate(known) if name.startswith("is:")], list(enumerate(known))
        for rule, name in _RULES:
            while True:
                used, at = [], 0
                for i, sentence in left:
                    if at < len(rule) and sentence == rule[at]:
                        used.append(i)
                        at += 1
                if at < len(rule):
                    break
                found.append((used[0], name))
                left = [x for x in left if x[0] not in used]
        return list(dict.fromkeys(name for _, name in sorted(found)))


def licenses_of(text: Column | str) -> Column:
    """Struct ``licenses, sentences`` of each text: licences it states and its known sentences, in order.

    Whole texts are read.  A null or empty text, and one without a known
    sentence, has empty lists.
    """

    @F.arrow_udf("struct<licenses: array<string>, sentences: array<string>>")
    def scan(texts: pa.Array) -> pa.Array:
        rules = LicenseRules()
        found = [rules.scan(t.as_py()) if t.is_valid else ([], []) for t in texts]
        lists = [pa.array([f[k] for f in found], pa.list_(pa.string())) for k in (0, 1)]
        return pa.StructArray.from_arrays(lists, ["licenses", "sentences"])

    text = F.col(text) if isinstance(text, str) else text
    return scan(F.when(text.rlike(CUE), text))
