"""Spelling groups, manifests and fingerprints against plain Python versions, with odd rows.

All words and rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from privwatch.llm import spelling
from privwatch.llm.fingerprints import fingerprint, likeness
from privwatch.llm.manifest import fold, merkle_manifest, row_digest
from privwatch.llm.spelling import spelling_variants


def edits(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(short == long[:i] + long[i + 1 :] for i in range(len(long)))


@pytest.mark.parametrize("block", [100_000, 40])  # the small one splits halves that many words share
def test_spelling_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    r = random.Random(5)
    words = ["".join(r.choices("abé", k=r.randint(6, 9))) for _ in range(250)] + ["x" * 300, "x" * 299]
    rows = [w for w in words for _ in range(r.choice((1, 2, 3, 30, 400)))] + [None, "", "short", "short"]
    count = {w: n for w, n in Counter(rows).items() if w and len(w) >= 7 and n >= 2}
    near = {w: [v for v in count if edits(w, v)] for w in count}
    form = {}
    for w, n in count.items():
        best = min(near[w], key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= 10 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    df = spark.createDataFrame([(w, "n") for w in rows], "word string, n string")
    got = {tuple(x) for x in spelling_variants(df).collect()}
    assert got == {(w, form[w], root(w), n, len(near[w]), count.get(form[w])) for w, n in count.items()}
    assert spelling_variants(df.limit(0)).count() == 0


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def top(hashes: list[str]) -> str:
    while len(hashes) > 1:
        hashes = [digest(*hashes[i : i + 8]) for i in range(0, len(hashes), 8)]
    return hashes[0]


def test_manifest_roots_and_proofs(spark):
    sizes = {None: 1, "": 8, "de": 9, "en": 600}
    rows = [(i * 3 - 50, lang, None if i % 7 == 0 else "ü" * (i % 5), "x") for lang, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "id long, lang string, text string, root string")  # "root" clashes with a new column
    df = df.withColumn("hash", row_digest("id", "text"))
    got = merkle_manifest(df, "lang", "id").withColumn("folded", fold(F.col("hash"), F.col("steps"))).collect()

    def leaf(i, text):
        return digest(f"{len(str(i))}:{i}", "-" if text is None else f"{len(text.encode())}:{text}")

    subroots = {lang: top([leaf(i, t) for i, of, t, _ in rows if of == lang]) for lang in sizes}
    root = top(list(subroots.values()))
    assert len(got) == len(rows)
    assert all(r.hash == leaf(r.id, r.text) and r.subroot == subroots[r.lang] and r.root == r.folded == root for r in got)
    assert merkle_manifest(df.limit(0), "lang", "id").count() == 0
    alone = merkle_manifest(df.where("lang IS NULL"), "lang", "id").first()
    assert alone.root == alone.subroot == alone.hash and alone.steps == []


def test_fingerprints_tell_the_share_of_common_shingles(spark):
    r = random.Random(3)

    def words(n):
        return ["".join(r.choices("abcdefgh", k=5)) for _ in range(n)]

    pairs = []
    for n in (1, 4, 5, 6, 30, 300, 5000):
        for kept in (0.0, 0.3, 0.7, 1.0):
            a = words(n)
            pairs.append((" ".join(a), " ".join(a[: int(n * kept)] + words(n - int(n * kept)))))
    pairs += [(None, ""), ("", "  \n"), (None, "word"), ("One  two", "one two")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select("a", "b", fingerprint("a").alias("x"), fingerprint("b").alias("y")).withColumn("near", likeness("x", "y")).collect()

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    for row in got:
        a, b = shingles(row.a), shingles(row.b)
        assert abs(row.near - (1.0 if a == b else len(a & b) / len(a | b))) < 0.15
        assert len(row.x) == (256 if a else 0)
        assert (a != b) or row.x == row.y


def test_ordinary_numbers_are_no_personal_data(spark):
    from privwatch.llm.surrogates import replace_personal

    plain = ["12 345 678 people", "120 000 000 euros", "at 1700000000123 ms", "no. 9807915762804490"]
    secret = "token=" + "a1B2" * 100
    df = spark.createDataFrame([(t,) for t in [*plain, secret, "card 4845168114407329", "call 555 123 4567"]], "text string")
    got = [r.text for r in replace_personal(df, "key").collect()]
    assert got[: len(plain)] == plain
    assert secret[-60:] not in got[4] and got[4].startswith("token=")
    assert "4845168114407329" not in got[5] and "555 123 4567" not in got[6]


def test_names_of_the_whole_page_do_not_hide_its_article():
    from privwatch.llm.main_text import trained_field

    field = trained_field(150)
    text = "".join(f"<p>Paragraph {i} tells of something that happened here, at some length.</p>" for i in range(8))
    for name in ("sidebar-right", "header-fixed footer-dark"):
        page = f'<html class="no-ads"><body class="{name}"><nav><a href="/">Home</a></nav><article>{text}</article><footer>© us</footer></body></html>'
        assert field.extract(page).count("\n\n") == 7


def test_manifest_proofs_are_not_stored_per_row(spark):
    df = spark.range(1200).selectExpr("id", "if(id < 520, 'a', 'b') AS lang", "sha2(cast(id AS string), 256) AS hash")
    proven = merkle_manifest(df, "lang", "id")
    assert proven.where(fold(F.col("hash"), F.col("steps")) == F.col("root")).count() == 1200
    stored = [line for line in proven._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Relation" in line]
    assert stored and not any("left#" in line for line in stored)
