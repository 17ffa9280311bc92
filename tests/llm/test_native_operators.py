"""URL lists and dialogue perspectives on small rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from strata.llm import perspectives, url_lists


def test_captures_meet_the_entries_of_their_time(spark):
    rng = random.Random(7)
    start = datetime(2024, 1, 1)
    when = lambda: start + timedelta(hours=rng.randrange(24 * 200))
    entries = ["example.com", "a.example.com", "a.example.com/x", "b.org/x/y", "org"]
    changes = list({(e, t): (e, rng.choice(["block", "allow", "remove"]), t) for e in entries for t in [when() for _ in range(8)]}.values())
    urls = ["http://a.example.com/x/1?q=2", "https://A.example.com", "http://example.com:80/x", "http://b.org/x/y/z", "http://c.net/", "", None]
    captures = [(i, rng.choice(urls), when()) for i in range(300)] + [(900, urls[0], None)]
    covers = {urls[0]: {0, 1, 2}, urls[1]: {0, 1}, urls[2]: {0}, urls[3]: {3, 4}}
    found = url_lists.filter_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                                      spark.createDataFrame([*changes, (None, "block", start), ("x.y", "odd", start)], "entry string, action string, listed_at timestamp"))
    rows = {r.page_id: r for r in found.collect()}
    assert len(rows) == len(captures)
    for i, url, at in captures:
        best = None
        for k in covers.get(url, ()):
            past = [c for c in changes if at and c[0] == entries[k] and c[2] <= at]
            last = max(past, key=lambda c: c[2], default=None)
            if last and last[1] != "remove" and (best is None or len(last[0]) > len(best[0])):
                best = last
        assert (rows[i].entry, rows[i].action, rows[i].kept) == ((best[0], best[1], best[1] != "block") if best else (None, None, True))


def test_each_speaker_becomes_the_assistant(spark):
    # a made-up dialogue with a repeated turn, a nameless speaker and an empty turn
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 3, None, "Hm"), (1, 300, "ann", None), (None, 1, "x", "y")]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), turns_per_part=256).collect()
    found = {(r.perspective, r.part): r for r in rows}
    assert set(found) == {("ann", 0), ("ann", 1), ("bob", 0), ("bob", 1)}
    assert found["ann", 0].text == ("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi<|end|>\n<|user name=bob|>\nHello<|end|>\n<|user|>\nHm<|end|>\n")
    for r in rows:
        assert sum(m.n_chars for m in r.mask) == len(r.text)
    trained, at = "", 0
    for m in found["bob", 0].mask:
        trained += found["bob", 0].text[at:at + m.n_chars] if m.trained else ""
        at += m.n_chars
    assert trained == "Hello<|end|>\n"


def test_a_long_dialogue_is_one_text_for_each_speaker(spark):
    fields = "conv_id long, turn long, role string, text string"
    turns = [(1, i, ["system", "ann", "bob"][min(i, 1 + i % 2)], f"said {i}") for i in range(1000)]  # made-up dialogue
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, fields)).collect()
    assert {r.perspective for r in rows} == {"ann", "bob"} and len(rows) == 2
    for r in rows:
        name = lambda speaker: "system" if speaker == "system" else "assistant" if speaker == r.perspective else f"user name={speaker}"
        want = [(f"<|{name(speaker)}|>\n", f"{said}<|end|>\n", speaker == r.perspective) for _, _, speaker, said in turns]
        assert r.text == "".join(head + said for head, said, _ in want)
        assert [tuple(m) for m in r.mask] == [m for head, said, own in want for m in ((len(head), False), (len(said), own))]
    assert perspectives.rotate_perspectives(spark.createDataFrame([], fields)).collect() == []
