from __future__ import annotations

import random
import re
import time
from collections import Counter

from samples import DOCS, ODD_TEXTS
from shopflake.llm.license_templates import TEMPLATES
from shopflake.llm.licenses import THRESHOLD, Scanner, find_licenses


def _pairs(text):
    words = re.findall(r"[a-z0-9]+", text.lower())
    return list(zip(words, words[1:], strict=False))


def _best(text, template):
    """The highest coefficient of any window, by trying them all."""
    a, b = _pairs(text), _pairs(template)
    size = min(len(a), len(b))
    return max((2 * (Counter(a[k:k + size]) & Counter(b)).total() / (size + len(b))
                for k in range(len(a) - size + 1)), default=0)


def test_every_template_is_found_inside_a_long_text():
    scanner, filler = Scanner(TEMPLATES, THRESHOLD), "some other words stand here " * 50
    for name, text in TEMPLATES:
        found = scanner.scan(filler + text.upper().replace(" ", "\n  ") + " " + filler)
        assert [(f[0], f[1]) for f in found] == [(name, 1.0)]
        assert found[0][2] == 250


def test_edited_texts_match_trying_all_windows():
    rng = random.Random(4)
    for name, text in TEMPLATES:
        scanner = Scanner([(name, text)], THRESHOLD)
        for _ in range(20):
            words = [w if rng.random() > 0.08 else "changed" for w in text.split()]
            edited = "before it " * rng.randint(0, 5) + " ".join(words)
            found = scanner.scan(edited)
            best = _best(edited, text)
            assert bool(found) == (best >= THRESHOLD)
            assert not found or found[0][1] <= best


def test_notices_get_their_own_licence_and_not_a_neighbour():
    gnu = ("{} is free software; you can redistribute it and/or modify it under the terms of the "
           "GNU {} as published by the Free Software Foundation; either version {} of the License, "
           "or (at your option) any later version.")
    cc = "This work is licensed under the Creative Commons Attribution{} License."
    bsd = next(t for name, t in TEMPLATES if name == "BSD-2-Clause")
    names = ("Neither the name of Example University nor the names of its contributors may be used "
             "to endorse or promote products derived from this software without specific prior "
             "written permission.")
    notices = {
        "GPL-2.0": gnu.format("Foo", "General Public License", 2),
        "GPL-3.0": gnu.format("Foo", "General Public License", 3),
        "LGPL-2.0": gnu.format("This library", "Library General Public License", 2),
        "LGPL-2.1": gnu.format("This library", "Lesser General Public License", 2.1),
        "LGPL-3.0": gnu.format("This library", "Lesser General Public License", 3),
        "AGPL-3.0": gnu.format("This program", "Affero General Public License", 3),
        "BSD-2-Clause": bsd,
        "BSD-3-Clause": f"{bsd} 3. {names}",
        "BSD-4-Clause": f"""{bsd} 3. All advertising materials mentioning features or use of this
            software must display the following acknowledgement: This product includes software
            developed by Example University. 4. {names}""",
        "CC-BY-4.0": cc.format(" 4.0 International"),
        "CC-BY-3.0": cc.format(" 3.0 Unported"),
        "CC-BY-SA-4.0": cc.format("-ShareAlike 4.0 International"),
        "CC-BY-NC-4.0": cc.format("-NonCommercial 4.0 International"),
        "CC-BY-ND-4.0": cc.format("-NoDerivatives 4.0 International"),
        "CC-BY-NC-SA-3.0": cc.format("-NonCommercial-ShareAlike 3.0 Unported"),
        "CC-BY-NC-ND-4.0": cc.format("-NonCommercial-NoDerivatives 4.0 International"),
    }
    scan = Scanner(TEMPLATES, THRESHOLD).scan
    for name, notice in notices.items():
        assert [f[0] for f in scan(f"Some text. {notice} More text.")] == [name]


def test_reserved_rights_above_a_licence_are_no_licence():
    scan = Scanner(TEMPLATES, THRESHOLD).scan
    bsd = next(t for name, t in TEMPLATES if name == "BSD-3-Clause")
    lines = "Copyright 2020 Example University. All rights reserved. Copyright 2021 Foo. All rights reserved. "
    assert [f[0] for f in scan(lines + bsd)] == ["BSD-3-Clause"]
    assert [f[0] for f in scan(lines + "other words " * 60 + bsd)] == ["Proprietary"] * 2 + ["BSD-3-Clause"]
    assert [f[0] for f in scan(bsd + lines)] == ["BSD-3-Clause"] + ["Proprietary"] * 2


def test_repeated_phrases_take_time_in_proportion():
    scan, begun = Scanner(TEMPLATES, THRESHOLD).scan, time.monotonic()
    assert scan("the software or " * 64_000) == []
    assert len(scan("Licensed under the MIT License. " * 2000)) == 2000
    assert time.monotonic() - begun < 10


def test_odd_rows(spark):
    docs = spark.createDataFrame([("k", i, t, 1) for i, t in enumerate(ODD_TEXTS)], DOCS)
    assert find_licenses(docs).count() == 0
    notice = [("k", None, "x. Released under the MIT License.", 1)] * 2
    got = find_licenses(spark.createDataFrame(notice, DOCS)).collect()
    assert [tuple(r) for r in got] == [(None, "MIT", 1.0, 1, 5)] * 2
    assert find_licenses(docs, templates=[]).count() == 0
