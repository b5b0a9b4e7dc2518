"""The source audit against a plain version with Python's whole numbers, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from riskspark.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def made_up_docs() -> list[tuple]:
    rng = random.Random(3)
    words = ["Word", "word", "été", "ÉTÉ", "x", "naïve", "日本", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(None, None, None), ("", "en", ""), ("12 34 _", "en", "empty"), ("only here", "xx", None)]
    for i in range(160):
        text = rng.choice(["-", " ", "9"]).join(rng.choices(words, k=rng.randint(1, 30)))
        rows.append((text, rng.choice(["en", "en", "fr"]), rng.choice(["hot", "hot", "b", "c"])))
    return rows + rows[-3:]


def plain_audit(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    n_docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        n_docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        groups.add((lang, source))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in n_docs[lang].items() if n >= min_docs]
        whole = Counter()
        for other in groups:
            if other[0] == lang:
                whole.update(counts[other])

        def shares(found):
            total = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = shares(counts[lang, source]), shares(whole)
        apart = lambda a, b: (a - b) ** 2 // (a + b)
        pairs = [(-sum(apart(p[t], r[t]) for t in kept), other) for sub, other in groups
                 if sub == lang and other != source for r in [shares(counts[lang, other])]]
        terms = [(-apart(p[t], q[t]), t) for t in kept if counts[lang, source][t] and p[t] > q[t]]
        for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(found, key=lambda f: (f[0], f[1].encode()))[:limit]
            out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def test_audit_equals_the_plain_version(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, source string, n long, item string")
    found = source_audit.audit_sources(docs.repartition(4), min_docs=10, top_terms=3)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_audit(rows, 10, 3)
    assert source_audit.audit_sources(docs.limit(0)).count() == 0


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = "Aa bé-c " * 50
    whole = source_audit.text_terms(text.encode())
    monkeypatch.setattr(source_audit, "PIECE_BYTES", 16)
    assert source_audit.text_terms(text.encode()) == whole == {b"aa": 50, "bé".encode(): 50, b"c": 50}
