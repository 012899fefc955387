"""Text operators against plain versions of themselves.  All texts, secrets among them, are made up for the tests."""

import random
import re
from collections import Counter

import pytest
from tripscope.llm import  secrets


BASE = {"assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        "access": re.compile(r"(AKIA[A-Z0-9]+)"), "hex": re.compile(r"([0-9a-f]+)")}
LENGTH = {"assign": 6, "access": 20, "hex": 24}


def test_base_spans_equal_those_of_plain_patterns(spark):
    draw = random.Random(9)
    pieces = ["password", "Token", "api_key", "APIKEY", "secret", ":", "=", " ", "  ", '"', "'", "é", "\n", "AKIA", "AKIAX",
              "0123456789abcdef", "deadbeef", "ABCDEFGH1234", "a.b-c_d", "x", "/+", "😀"]
    rows = [(i, "".join(draw.choice(pieces) for _ in range(draw.randrange(60)))) for i in range(500)]
    found = spark.createDataFrame(rows, "i int, text string").select("i", secrets.secret_spans("text").alias("spans")).collect()
    seen = Counter()
    for r in found:
        text = rows[r.i][1]
        want = sorted((m.start(), list(BASE).index(kind), m.end()) for kind, p in BASE.items() for m in p.finditer(text) if len(m[1]) >= LENGTH[kind])
        assert [(s.start, list(BASE).index(s.kind), s.end) for s in r.spans if s.kind in BASE] == want, text
        seen.update(s.kind for s in r.spans)
    assert min(seen[k] for k in BASE) > 20
