"""Licence scans: notices among other lines, inheritance from the nearest directory."""

import textwrap

from rallyscope.llm.licences import (HEADERS, NOTICES, LicenceIndex, NoticeIndex, long_templates,
                                     with_licences)


def test_every_notice_finds_itself_and_prose_finds_none():
    index = NoticeIndex(NOTICES)
    for name, texts in NOTICES.items():
        for text in texts:
            assert index.best_notice(f"some words\n# {text.upper()}\nmore of the license")["licence"] == name
    assert index.best_notice("the licence of the version under which we work is public") is None
    assert index.best_notice(None) is None and index.best_notice("") is None


def test_hints_never_miss_a_close_line():
    index = NoticeIndex(NOTICES)
    for texts in NOTICES.values():
        words = texts[0].split()
        for cut in range(len(words)):
            line = " ".join(words[:cut] + words[cut + 1:])
            assert (index.nearest(line)[1] >= 0.8) == (index.best_notice(line) is not None)


def test_inheritance(spark):
    mit, gpl = NOTICES["MIT"][0], NOTICES["GPL-3.0-only"][0]
    filler = "plain words in a file\n" * 5
    rows = [("r/LICENSE", mit), ("r/a.txt", filler), ("r/x/y/b.txt", filler), ("r/x/COPYING", filler + gpl),
            ("r/x/c.txt", filler), ("r/xx/d.txt", filler), ("r/x/e.txt", filler + mit), ("q/f.txt", None),
            ("g.txt", ""), (None, filler), (None, gpl), ("r/a.txt", filler)]
    files = spark.createDataFrame([(*r, 1) for r in rows], "path string, text string, own int")
    got = [(str(r.path), r.licence["name"], r.licence["source"]) for r in with_licences(files).collect()]
    key = lambda r: (r[0], str(r[1]))
    assert sorted(got, key=key) == sorted([
        ("r/LICENSE", "MIT", None), ("r/a.txt", "MIT", "r"), ("r/a.txt", "MIT", "r"),
        ("r/x/y/b.txt", "GPL-3.0-only", "r/x"), ("r/x/COPYING", "GPL-3.0-only", None),
        ("r/x/c.txt", "GPL-3.0-only", "r/x"), ("r/xx/d.txt", "MIT", "r"), ("r/x/e.txt", "MIT", None),
        ("q/f.txt", None, None), ("g.txt", None, None), ("None", None, None),
        ("None", "GPL-3.0-only", None)], key=key)
    assert with_licences(files.limit(0)).count() == 0


def test_wrapped_headers_and_whole_licence_files():
    filler = "plain words in a file\n" * 30
    for rarity, highest in ((None, 1.0), ({"the": 0.2, "of": 0.2, "license": 1.5, "and": 0.2}, 6.0)):
        index = LicenceIndex(NOTICES, rarity, highest)
        for name, texts in long_templates(NOTICES).items():
            for text in texts:
                wrapped = "\n".join("# " + line for line in textwrap.wrap(text, 70))
                assert index.best(f"Copyright (c) 2020 A. Person\n{wrapped}\n{filler}")["licence"] == name
        assert index.best(filler + "the licence of the version under which we work is public") is None
        assert index.best(None) is None and index.best("") is None and index.best("license") is None
    assert {"GPL-3.0-only", "GPL-3.0-or-later", "Apache-2.0"} <= HEADERS.keys()
