"""Secrets against plain matching, and in a text that holds very many. All credentials are made up for the test."""

from __future__ import annotations

import random
import re
import time

from strata.llm import secret_spans

ALLOWED = re.compile("|".join(f"(?:{p})" for p in secret_spans.ALLOWED))


def plain(text):
    """Known forms one by one, and each candidate cut by every span that touches it."""
    spans = [(m.start(), 0, m.end()) for m in secret_spans.ASSIGNMENT.finditer(text) if len(m[1]) >= 8]
    spans += [(m.start(), k, m.end()) for k, form in ((1, secret_spans.ACCESS_KEY), (2, secret_spans.HEX_KEY)) for m in form.finditer(text)]
    found = list(spans)
    for m in secret_spans.CANDIDATE.finditer(text):
        free = [not any(s <= i < e for s, _, e in spans) for i in range(*m.span())] + [False]
        while any(free):
            a = free.index(True)
            b = free.index(False, a)
            if secret_spans.looks_random(text[m.start() + a:m.start() + b], ALLOWED):
                found.append((m.start() + a, 3, m.start() + b))
            free[a:b] = [False] * (b - a)
    return sorted(found)


def test_spans_equal_plain_matching():
    rng = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    key = lambda n, of=letters: "".join(rng.choice(of) for _ in range(n))
    make = [lambda: "password = " + key(rng.choice([7, 8, 30])), lambda: "AKIA" + key(16, letters[:26]) + rng.choice(["", "/" + key(40)]), lambda: key(rng.choice([31, 32, 64]), "0123456789abcdef"),
            lambda: key(40), lambda: "plain words", lambda: "é🙂", lambda: "token:" + key(20) + "/AKIA" + key(12, letters[:26])]
    for _ in range(600):
        text = "".join(rng.choice(make)() + rng.choice([" ", "\n", "/", ""]) for _ in range(rng.randrange(6)))
        assert secret_spans.find_secrets(text, ALLOWED) == plain(text)


def test_very_many_secrets_take_seconds():
    rng = random.Random(2)
    text = "\n".join(f"api_key={rng.getrandbits(128):032x}" for _ in range(100_000))
    began = time.monotonic()
    assert len(secret_spans.find_secrets(text, ALLOWED)) == 200_000
    assert time.monotonic() - began < 30
