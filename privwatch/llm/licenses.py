"""Licences of documents, recognised sentence by sentence.

Each sentence is normalised and looked up among sentences known from licence
notices.  The identifiers found, in order, are then matched against rules; the
first rule that fits at a place decides the licence and consumes its sentences.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from privwatch.llm.batches import with_columns

_PUBLISHED = r"free software[:;,]? you can redistribute it and/or modify it under the terms of the gnu {}general public license as published by the free software foundation[,;]? "
_OR_LATER = r"either version ([123](?:\.[01])?) of the license,? or \(?at your option\)? any later version"
_ONLY = r"version ([123](?:\.[01])?)"
_UNDER = r"(?:released|licensed|distributed|available|published|provided) under (?:(?:the|an?) )?(?:terms (?:and conditions )?of )?(?:(?:the|an?) )?"
_NUMBER = r"[ ,-]*(?:version |v\.? ?)?"
_LATER = r"(?:\.0)?(?:\+|,? (?:or|and) (?:\(?at your option\)? )?(?:any )?later)"
_DATED = r"license,? version ([123](?:\.[01])?),? \d* ?[a-z]+ (?:19|20)\d\d"
#: How short notices name each kind of GNU licence.
_GNU = {
    "gpl": r"(?:gnu )?(?:general public license|gpl)(?: \(gpl\))?",
    "lgpl": r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)(?: \(lgpl\))?",
    "agpl": r"(?:gnu )?(?:affero general public license|agpl)(?: \(agpl\))?",
}
#: What Creative Commons notices call the parts of a licence's identifier.
_CC_PARTS = {"BY": "(?:by|attribution)", "NC": "(?:nc|non[ -]?commercial)", "ND": "(?:nd|no[ -]?deriv(?:ative)?(?:s| works))", "SA": "(?:sa|share[ -]?alike)"}
CREATIVE_COMMONS = {
    kind: "[ ,/-]+".join(_CC_PARTS[part] for part in kind.split("-")) for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
}
_CC_VERSION = r"(?:[ ,/-]+(?:license,? )?(?:version |v\.? ?)?([1-4]\.[05])|[ -](?:international |public )?license)"

#: Identifier and normalised wording of known sentences; ``(...)`` may vary.
SENTENCES = (
    ("spdx", r"spdx-license-identifier: ?(\(*[a-z0-9][a-z0-9.+-]*\)*(?: (?:or|and|with) \(*[a-z0-9][a-z0-9.+-]*\)*)*)"),
    ("apache-title", r"apache license,? version (2\.0),? january 2004"),
    ("apache-notice", rf"{_UNDER}apache(?: software)?(?: license)?{_NUMBER}(2\.0|1\.1|2)\b"),
    ("apache-compliance", r"you may not use this file except in compliance with the license"),
    ("apache-warranty", r"unless required by applicable law or agreed to in writing,? software distributed under the license is distributed on an \W?as is\W? basis"),
    *((f"{kind}-later", rf"{_UNDER}{name}{_NUMBER}([23](?:\.1)?){_LATER}") for kind, name in _GNU.items()),
    *((f"{kind}-notice", rf"{_UNDER}{name}{_NUMBER}([23](?:\.1)?)(?:\.0)?\b(?!\.\d|{_LATER})") for kind, name in _GNU.items()),
    ("gpl-title", rf"gnu general public {_DATED}"),
    ("lgpl-title", rf"gnu (?:lesser|library) general public {_DATED}"),
    ("agpl-title", rf"gnu affero general public {_DATED}"),
    ("gpl-free", _PUBLISHED.format("") + _OR_LATER),
    ("gpl-only", _PUBLISHED.format("") + _ONLY),
    ("lgpl-free", _PUBLISHED.format("(?:lesser|library) ") + _OR_LATER),
    ("lgpl-only", _PUBLISHED.format("(?:lesser|library) ") + _ONLY),
    ("agpl-free", _PUBLISHED.format("affero ") + _OR_LATER),
    ("agpl-only", _PUBLISHED.format("affero ") + _ONLY),
    ("gpl-warranty", r"distributed in the hope that it will be useful,? but without any warranty"),
    ("mit-notice", rf"{_UNDER}(?:mit|expat)[ -]license"),
    ("mit-grant", r"permission is hereby granted,? free of charge,? to any person obtaining a copy of this software and associated documentation files"),
    ("mit-warranty", r"the software is provided \W?as is\W?,? without warranty of any kind"),
    ("isc-grant", r"permission to use,? copy,? modify,? and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-notice", rf"{_UNDER}([23])[ -]clause (?:\w+ )?bsd(?: license)?"),
    ("bsd-notice", rf"{_UNDER}(?:\w+ )?bsd[ -]([23])[ -]clause"),
    ("bsd-grant", r"redistribution and use in source and binary forms,? with or without modification,? are permitted provided that the following conditions are met"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-endorse", r"neither the name of .{1,200}? may be used to endorse or promote products"),
    ("mpl-notice", r"subject to the terms of the mozilla public license,? (?:version |v)\W{0,2}(2\.0)"),
    ("epl-notice", rf"eclipse public license{_NUMBER}([12]\.0)"),
    ("boost-notice", rf"boost software license{_NUMBER}(1\.0)"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("unlicense", rf"{_UNDER}unlicense"),
    ("zlib-grant", r"permission is granted to anyone to use this software for any purpose,? including commercial applications"),
    *((f"cc-{kind}", rf"\b(?:creative commons|cc)[ ,-]+{wording}{_CC_VERSION}") for kind, wording in CREATIVE_COMMONS.items()),
    *((f"cc-{kind}-link", rf"creativecommons\.org/licenses/{kind.lower()}/([1-4]\.[05])") for kind in CREATIVE_COMMONS),
    ("cc-zero", r"\b(?:cc0|cc[ -]zero|creative commons (?:zero|cc0))(?:,? (?:version |v\.? ?)?1\.0| universal| license|$)"),
    ("cc-zero-link", r"creativecommons\.org/publicdomain/zero/1\.0"),
    ("reserved", r"\ball rights (?:are )?reserved\b"),
)
#: Sentences in order (``?``: may be missing) and their licence; ``{}`` is the part that varies.
RULES = (
    ("spdx", "{}"),
    ("apache-title", "Apache-{}"),
    ("apache-notice apache-compliance? apache-warranty?", "Apache-{}"),
    ("lgpl-notice", "LGPL-{}"),
    ("agpl-notice", "AGPL-{}"),
    *((f"{kind.lower()}-later gpl-warranty?", f"{kind}-{{}}-or-later") for kind in ("GPL", "LGPL", "AGPL")),
    *((f"{kind.lower()}-title", f"{kind}-{{}}-only") for kind in ("GPL", "LGPL", "AGPL")),
    *((f"{kind.lower()}-free gpl-warranty?", f"{kind}-{{}}-or-later") for kind in ("GPL", "LGPL", "AGPL")),
    *((f"{kind.lower()}-only gpl-warranty?", f"{kind}-{{}}-only") for kind in ("GPL", "LGPL", "AGPL")),
    ("gpl-notice gpl-warranty?", "GPL-{}-only"),
    ("mit-notice? mit-grant mit-warranty?", "MIT"),
    ("mit-notice", "MIT"),
    ("isc-grant", "ISC"),
    ("bsd-notice", "BSD-{}-Clause"),
    ("bsd-grant bsd-source bsd-binary bsd-endorse", "BSD-3-Clause"),
    ("bsd-grant bsd-source bsd-binary", "BSD-2-Clause"),
    ("mpl-notice", "MPL-{}"),
    ("epl-notice", "EPL-{}"),
    ("boost-notice", "BSL-{}"),
    ("unlicense", "Unlicense"),
    ("zlib-grant", "Zlib"),
    *((f"cc-{kind} cc-{kind}-link?", f"CC-{kind}-{{}}") for kind in CREATIVE_COMMONS),
    *((f"cc-{kind}-link", f"CC-{kind}-{{}}") for kind in CREATIVE_COMMONS),
    ("cc-zero cc-zero-link?", "CC0-1.0"),
    ("cc-zero-link", "CC0-1.0"),
    ("reserved", "All-Rights-Reserved"),
)
FULL_VERSION = {"2": "2.0", "3": "3.0"}  # GNU and Apache licences are named with both numbers
#: Words of SPDX identifiers that are not in capitals.
SPDX_WORDS = {
    "apache": "Apache", "artistic": "Artistic", "clause": "Clause", "exception": "exception", "later": "later", "only": "only", "or": "or",
    "python": "Python", "ruby": "Ruby", "unlicense": "Unlicense", "vim": "Vim", "zlib": "Zlib", "classpath": "Classpath", "linux": "Linux",
    "syscall": "syscall", "note": "note", "patent": "Patent", "universal": "Universal", "beerware": "Beerware",
}
_NEGATED = re.compile(r"(?:\b(?:not|never|no longer|neither)|n['’]t)(?: (?:be|been|being|currently|yet|itself|made))* $")
_HINTS = ("licen", "permission", "redistribut", "copyright notice", "warranty", "endorse", "free software", "reserved", "creative", "cc", "public domain")
_SENTENCE = re.compile(r"(?:[^.!?]|[.!?](?!\s|$))+", re.S)  # notices go on after a semicolon
_KNOWN = tuple((name, re.compile(wording)) for name, wording in SENTENCES)
_MARKS = re.compile(r"[\s#*/>|-]*[\s]+[\s#*/>|-]*")  # white space with comment marks around it
MATCH = StructType([StructField("license", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])


def known_sentences(text: str) -> list[tuple[str, str, int, int]]:
    """Identifier and varying part of each known wording, in order, with its sentence's start and end."""
    found = []
    for sentence in _SENTENCE.finditer(text):
        plain = sentence[0].lower()
        if not any(hint in plain for hint in _HINTS):
            continue
        plain = _MARKS.sub(" ", plain).replace("licence", "license").strip()
        places: dict[tuple[str, str], int] = {}  # a wording repeated within a sentence counts once
        for name, wording in _KNOWN:
            for match in wording.finditer(plain):
                if _NEGATED.search(plain, max(0, match.start() - 40), match.start()):
                    continue
                places.setdefault((name, (match[1] or "") if wording.groups else ""), match.start())
        exact = {name for name, part in places if part}
        for name, part in sorted(places, key=places.__getitem__):
            if part or name not in exact:
                found.append((name, part, *sentence.span()))
    return found


def spdx_expression(lowered: str) -> str:
    """An SPDX identifier or expression in its usual spelling."""
    named = re.sub("[a-z]+", lambda word: SPDX_WORDS.get(word[0], word[0].upper()), lowered.rstrip("."))
    return named.replace(" or ", " OR ")


def licenses(text: str) -> list[dict]:
    """Licences of a text with the places of their sentences, in order."""
    if not any(hint in text.lower() for hint in _HINTS):
        return []
    sentences, out, at = known_sentences(text), [], 0
    # Many notices open with reserved rights and then grant some: the grant counts.
    following = [*sentences[1:], ("reserved", "", 0, 0)]
    sentences = [a for a, b in zip(sentences, following) if a[0] != "reserved" or b[0] == "reserved" or b[2] > a[3] + 1]
    while at < len(sentences):
        taken = 1
        for order, name in RULES:
            end, version = at, ""
            for step in order.split():
                if end < len(sentences) and sentences[end][0] == step.rstrip("?"):
                    version = version or sentences[end][1]
                    end += 1
                elif not step.endswith("?"):
                    break
            else:
                version = FULL_VERSION.get(version, version) if "GPL" in name or "Apache" in name else version
                version = spdx_expression(version) if order == "spdx" else version
                out.append({"license": name.format(version).rstrip("-"), "start": sentences[at][2], "end": sentences[end - 1][3]})
                taken = end - at
                break
        at += taken
    return out


def recognise_licenses(df: DataFrame, column: str = "text") -> DataFrame:
    """Add ``licenses``: licence, start and end (in characters) of each notice in the text.

    Null, empty and other texts without a notice get an empty array.  An
    existing ``licenses`` column is replaced.
    """
    kind = pa.list_(pa.struct({"license": pa.string(), "start": pa.int32(), "end": pa.int32()}))
    fields = [StructField("licenses", ArrayType(MATCH))]
    return with_columns(df, column, fields, lambda: lambda texts: [pa.array([licenses(t) for t in texts], kind)])
