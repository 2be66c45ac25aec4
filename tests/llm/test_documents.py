"""Toxicity, main text, near copies, licences and surrogates on small made-up rows."""

import random
import re

import numpy as np

from privwatch.llm import near_duplicates
from privwatch.llm.licenses import licenses, recognise_licenses
from privwatch.llm.main_text import extract_main_text, leaf_blocks, trained_field
from privwatch.llm.names import GROUPS, next_names
from privwatch.llm.near_duplicates import near_duplicate_classes, signatures, similar
from privwatch.llm.page_samples import labelled_pages
from privwatch.llm.shingles import shingle_bags
from privwatch.llm.surrogates import replace_personal, shared_surrogates, surrogate
from privwatch.llm.toxicity import fit_toxicity, score_toxicity


def sentence(r: random.Random, words: int) -> list[str]:
    return ["".join(r.choices("abcdefghij", k=4)) for _ in range(words)]


def test_toxic_wording_is_found_in_held_out_texts(spark):
    # Invented words stand for abuse; nothing here is real.
    r, rows = random.Random(1), []
    for i in range(900):
        text = sentence(r, 60)
        if i % 3 == 0:
            text[r.randrange(60)] = r.choice(["zorkle", "zorkling,", "Vexnar!"])
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    rows += [(900, None, 0), (901, "", None), (0, rows[0][1], 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    chain = fit_toxicity(df.select("doc_id", "text"), df.where("doc_id % 2 = 0").select("doc_id", "toxic"))
    scored = score_toxicity(df, chain).where("doc_id % 2 = 1 AND toxic IS NOT NULL").collect()
    assert np.mean([(x.p_toxic > 0.5) == x.toxic for x in scored]) > 0.98
    nothing = fit_toxicity(df.select("doc_id", "text"), df.limit(0))
    assert score_toxicity(df, nothing).where("p_toxic > 0.1").count() == 0


def test_main_text_of_unseen_layouts_and_broken_pages(spark):
    field = trained_field()
    right = total = 0
    for page, article in labelled_pages(150, seed=99):
        blocks = leaf_blocks(page)
        right += sum((t in article) == main for (t, _), main in zip(blocks, field.decode(f for _, f in blocks), strict=True))
        total += len(blocks)
    assert right / total > 0.98
    page = """<body><nav><a href=x>Menu</a></nav><article><h1>Title</h1><p>One &amp;  two<br>three.<p>Next <b>bold text here.</p>
        <script>var a = "</p>";</script></article><footer>&copy; site</footer><p cut"""
    df = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<")], "id int, html string")
    assert [r.text for r in extract_main_text(df, field).orderBy("id").collect()][:3] == ["Title\n\nOne & two three.\n\nNext bold text here.", "", ""]


def test_signatures_estimate_weighted_similarity():
    r = random.Random(5)
    base = sentence(r, 400)
    other = [*base[:300], *sentence(r, 100)]
    text, shingle, count, _ = shingle_bags([" ".join(base), " ".join(other), "a b c d e f g " * 30, "a b c d e f g " * 40])
    s = signatures(4, text, shingle, count)
    assert abs((s[0] == s[1]).mean() - 296 / 496) < 0.16
    assert abs((s[2] == s[3]).mean() - 0.75) < 0.16


def test_near_copies_share_a_class_and_others_do_not(spark):
    r = random.Random(6)
    texts: list[str | None] = []
    for _ in range(30):
        base = sentence(r, 120)
        texts.append(" ".join(base))
        for _ in range(4):  # each differs from the original in one word, more from each other
            copy = list(base)
            copy[r.randrange(120)] = "changed"
            texts.append(" ".join(copy))
        texts.append(" ".join(base[:60] + sentence(r, 60)))  # half in common: no copy
    texts += [None, "", " ", "two words", "two  words", texts[0]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "class long, text string").withColumnRenamed("class", "doc_id")
    found = {x.doc_id: x["class"] for x in near_duplicate_classes(df).collect()}
    text, shingle, count, _ = shingle_bags([t or "" for t in texts])
    bags = [dict(zip(shingle[text == i].tolist(), count[text == i].tolist(), strict=True)) for i in range(len(texts))]
    group = list(range(len(texts)))  # brute force
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            common = sum(min(n, b[s]) for s, n in a.items() if s in b)
            if common and common >= 0.8 * (sum(a.values()) + sum(b.values()) - common):
                group = [group[j] if g == group[i] else g for g in group]
    assert len(set(zip(group, map(found.get, range(len(texts))), strict=True))) == len(set(group)) == len(set(found.values()))
    assert near_duplicate_classes(df).where("is_first").count() == len(set(group))
    assert near_duplicate_classes(df.limit(0)).count() == 0


def test_texts_of_settled_bands_are_compared_in_the_first_round_only(spark, monkeypatch):
    # Made-up texts: pairs of near copies, and texts with nothing in common.
    words = [[f"w{i}x{k}" for k in range(60)] for i in range(20)]
    texts = [" ".join(w) for w in words] + [" ".join([*w[:-1], "other"]) for w in words[:10]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    sizes = []
    monkeypatch.setattr(near_duplicates, "similar", lambda pairs, texts: sizes.append(texts.count()) or similar(pairs, texts))
    classes = near_duplicate_classes(df)
    assert classes.where("is_first").count() == 20
    assert sizes[0] == 30 and max(sizes[1:]) < 10
    # Nor is a text read again for those who only want the classes.
    scans = classes.drop("text")._jdf.queryExecution().executedPlan().toString()
    assert "doc_id:bigint" in scans and "text:string" not in scans


def test_near_copies_are_found_among_texts_that_share_a_long_passage(spark):
    r = random.Random(8)
    passage, texts = sentence(r, 255), []
    for _ in range(150):  # pairs 0.82 similar; other texts only 0.74
        both = sentence(r, 17)
        texts += [" ".join([*passage, *both, *sentence(r, 28)]) for _ in range(2)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x.doc_id: x["class"] for x in near_duplicate_classes(df).collect()}
    assert all(found[i] == found[i + 1] for i in range(0, 300, 2))
    assert len(set(found.values())) == 150


def test_licence_rules_follow_the_order_of_sentences():
    bsd = """Redistribution and use in source and binary forms, with or without
    # modification, are permitted provided that the following conditions are met. Redistributions of source code must
    # retain the above copyright notice. Redistributions in binary form must reproduce the above copyright notice."""

    def names(text: str) -> list[str]:
        return [x["license"] for x in licenses(text)]

    assert names(bsd) == ["BSD-2-Clause"]
    assert names(bsd + " Neither the name of X may be used to endorse or promote products.") == ["BSD-3-Clause"]
    assert names("Text.\nReleased under the MIT License. More. Licensed under the Apache License, Version 2.0.\nEnd") == ["MIT", "Apache-2.0"]
    assert names("A driving licence and the warranty of a car.") == names("") == []


def test_licence_lines_of_every_family_are_known():
    lines = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "All-Rights-Reserved",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Photo: CC-BY-SA 3.0": "CC-BY-SA-3.0",
        "Licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "Licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 2.5 License.": "CC-BY-NC-SA-2.5",
        "An article under the CC BY-NC-ND license.": "CC-BY-NC-ND",
        "Creative Commons Attribution - NoDerivatives 4.0": "CC-BY-ND-4.0",
        "Licensed under CC BY 4.0. To view a copy, visit https://creativecommons.org/licenses/by/4.0/.": "CC-BY-4.0",
        "Dedicated to the public under CC0 1.0.": "CC0-1.0",
        "Copyright 2020 Somebody. All rights reserved. Released under the MIT License.": "MIT",
    }
    header = "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."
    lines |= {header.format("Lesser"): "LGPL-3.0-or-later", header.format("Affero"): "AGPL-3.0-or-later"}
    assert {line: [x["license"] for x in licenses(f"Text before.\n{line}\nText after.")] for line in lines} == {k: [v] for k, v in lines.items()}


def test_licence_texts_with_semicolons_and_bullets():
    gnu = """/* This {} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {}General Public License
 * as published by the Free Software Foundation; {}.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details. */"""
    later = "either version {}\n * of the License, or (at your option) any later version"
    bsd = """Copyright (c) 2001, Somebody
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer{}

* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution.
"""
    endorse = """
* Neither the name of the copyright holder nor the names of its
  contributors may be used to endorse or promote products derived from
  this software without specific prior written permission.
"""

    def names(text: str) -> list[str]:
        return [x["license"] for x in licenses(text)]

    assert names(gnu.format("program", "", later.format(2))) == ["GPL-2.0-or-later"]
    assert names(gnu.format("program", "", "version 2 of the License")) == ["GPL-2.0-only"]
    assert names(gnu.format("library", "Lesser ", later.format("2.1"))) == ["LGPL-2.1-or-later"]
    assert names(bsd.format(".")) == names(bsd.format("; and")) == ["BSD-2-Clause"]
    assert names(bsd.format(".") + endorse) == ["BSD-3-Clause"]
    assert names("Licensed under the MIT License; parts are licensed under the Apache License, Version 2.0.") == ["MIT", "Apache-2.0"]


def test_surrogates_are_consistent_distinct_and_keep_their_form(spark):
    # Every name, number and secret here is invented for the test.
    text = "Mrs Anna Smith, a.b1@mail.example.com, +1 (456) 555-2186, 4111 1111 1111 1111, 42.144.35.254, password=b7db7aa4a5fc."
    rows = [(1, text), (2, "Again Mrs Smith and a.b1@mail.example.com"), (3, None), (4, ""), (5, "Clean: 10:30 on 2024-01-02, v. 2.0.")]
    out = {r.id: r for r in replace_personal(spark.createDataFrame(rows, "id int, text string"), "k").collect()}
    new = out[1].text
    anna, smith = re.match(r"Mrs (\w+) (\w+), ", new).groups()
    assert anna in GROUPS["women"] and smith in GROUPS["families"]
    assert re.fullmatch(r"Mrs \w+ \w+, \w\.\w\d@\w{4}\.\w{7}\.com, \+1 \(\d{3}\) \d{3}-\d{4}, 4\d{3}( \d{4}){3}, [\d.]+, password=[0-9a-f]{12}\.", new)
    assert not any(old in new for old in ("Anna", "Smith", "a.b1@", "456", "4111 1", "42.144", "b7db7"))
    digits = [int(c) for c in re.search(r"4\d{3}( \d{4}){3}", new)[0] if c.isdigit()][::-1]
    assert (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0
    assert out[2].text == f"Again Mrs {new.split()[2][:-1]} and {new.split()[3][:-1]}"
    assert (out[3].text, out[4].text, out[5].text, out[5].n_replaced) == (None, "", rows[4][1], 0)
    many = spark.range(3000).selectExpr("concat('x', id, '@y.com') AS text")
    assert shared_surrogates(many, "k").count() == 0
    assert many.select(surrogate(many.text, "k")).distinct().count() == 3000


def test_surrogates_replace_later_mentions_and_all_phone_formats(spark):
    # Every name and number here is invented for the test.
    rows = [
        (1, "Mrs Anna Smith called. Smith said that Anna's car, SMITH's car and Smithson's stay."),
        (2, "Smith without a title."),
        (3, "Call +14155550123, +33 1 23 45 67 89 or 01 23 45 67 89."),
        (4, "Then Mrs Smith's dog."),
    ]
    out = {r.id: r for r in replace_personal(spark.createDataFrame(rows, "id int, text string"), "k").collect()}
    anna, smith = out[1].text.split()[1:3]
    assert (anna, smith) != ("Anna", "Smith")
    assert out[1].text == f"Mrs {anna} {smith} called. {smith} said that {anna}'s car, {smith.upper()}'s car and Smithson's stay."
    assert (out[1].n_replaced, out[2].text, out[4].text) == (5, rows[1][1], f"Then Mrs {smith}'s dog.")
    assert re.fullmatch(r"Call \+1\d{10}, \+33 \d \d\d \d\d \d\d \d\d or \d\d \d\d \d\d \d\d \d\d\.", out[3].text)
    assert out[3].n_replaced == 3 and not any(old in out[3].text for old in ("4155550123", "23 45 67 89"))


def test_no_surrogate_keeps_its_spelling_and_ordinary_text_stays(spark):
    # Every name, number and secret here is invented for the test.
    secret = "x7" * 130
    rows = [
        (1, "Mr Li met Mr Lo.", 2),
        (2, "12 345 678 people paid 120 000 000 euros for 978-3-16-148410-0 at 1736424000123.", 0),
        (3, "After Mr Will Young left: Will he be back? I gave Will his hat.", 3),
        (4, f"token={secret} and so on", 1),
        (5, "Pay to DE89 3704 0044 0532 0130 00 soon.", 1),
        (6, "Dear Mrs Zyqwa Brontworth, ask Господин Иванов.", 3),
        (7, "word " * 200_000 + "a.b@mail.example.com", 1),
    ]
    df = spark.createDataFrame([(*row[:2], "extra") for row in rows], "id int, text string, n_replaced string")
    for key in ("k", "other"):
        out = {x.id: x for x in replace_personal(df, key).collect()}
        assert {i: out[i].n_replaced for i in out} == {i: n for i, _, n in rows}
        li, lo = re.fullmatch(r"Mr (\w)i met Mr (\w)o\.", out[1].text).groups()
        assert "L" not in (li, lo)
        assert out[2].text == rows[1][1]
        will, young = re.match(r"After Mr (\w+) (\w+) left", out[3].text).groups()
        assert out[3].text == f"After Mr {will} {young} left: Will he be back? I gave {will} his hat."
        assert "x7x7" not in out[4].text and re.fullmatch(r"token=\w{260} and so on", out[4].text)
        assert re.fullmatch(r"Pay to DE\d\d( \d{4}){4} \d\d soon\.", out[5].text)
        assert re.fullmatch(r"Dear Mrs [A-Z][a-z]{3}a [A-Z][a-z]{8}h, ask Господин [А-Я][а-яё]+\.", out[6].text)
        assert out[6].text.split()[-1].rstrip(".") in set(GROUPS["Russian families, men"]) - {"Иванов"}
        assert out[7].text.startswith(rows[6][1][:-20]) and out[7].text != rows[6][1]
    assert replace_personal(df.limit(0), "k").count() == 0


def test_listed_names_stand_in_one_group_and_get_another_name(spark):
    names = [name for group in GROUPS.values() for name in group]
    assert len(set(names)) == len(names)
    assert all(made != name for name, made in next_names("k").items())
    # Unlisted names that differ in their first letters only crowd a small space; still none meet.
    close = [a + b + "mith" for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "bcdfghjklmnpqrstvwxyz"]
    df = spark.createDataFrame([(n,) for n in {*close, *names}], "name string")
    pairs = df.select("name", surrogate(df.name, "k").alias("made")).collect()
    assert len({x.made for x in pairs}) == len(pairs) and all(x.made != x.name for x in pairs)


def test_short_notices_titles_and_identifiers_through_the_table(spark):
    lines = {
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "SPDX-License-Identifier: (Apache-2.0 OR GPL-2.0-or-later)": ["(Apache-2.0 OR GPL-2.0-or-later)"],
        "# SPDX-License-Identifier: BSD-3-Clause\nimport os": ["BSD-3-Clause"],
        "Licensed under the BSD 3-Clause License": ["BSD-3-Clause"],
        "Licensed under GPLv3": ["GPL-3.0-only"],
        "Licensed under the GPLv2+.": ["GPL-2.0-or-later"],
        "Licensed under the LGPL 2.1 or later.": ["LGPL-2.1-or-later"],
        "Licensed under the Apache 2.0 license": ["Apache-2.0"],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": ["GPL-3.0-only"],
        "                                 Apache License\n                           Version 2.0, January 2004": ["Apache-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "This program is made available under the terms of the Eclipse Public License v2.0": ["EPL-2.0"],
        "This is not licensed under the MIT License.": [],
        "It isn't available under the terms of the MIT license; it is licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    }
    rows = [*lines, None, "", "plain words. " * 50_000 + "Licensed under GPLv3"]
    df = spark.createDataFrame([(i, text, "x") for i, text in enumerate(rows)], "id int, text string, licenses string")
    out = {x.id: [found.license for found in x.licenses] for x in recognise_licenses(df).collect()}
    assert out == dict(enumerate([*lines.values(), [], [], ["GPL-3.0-only"]]))
    assert recognise_licenses(df.limit(0)).count() == 0
