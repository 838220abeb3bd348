"""Licence notices are recognized in wordings that were not trained on, and ordinary text is left alone."""

import random

from hourglass.llm import licenses


def test_notices_in_unseen_documents(spark):
    rng = random.Random(3)
    vocabulary = ["the", "of", "and", "under", "this", "version", "work", "free", "use", "2", "terms", *(f"word{i}" for i in range(200))]
    plain = lambda: " ".join(rng.choices(vocabulary, k=rng.randrange(5, 60))).capitalize() + "."
    notices = {"Licensed under the Apache License, Version 2.0.": "apache-2.0", "Released under the MIT License.": "mit",
               "This file is released under the MIT license": "mit", "licensed UNDER cc by-nc 4.0": "cc-by-nc-4.0",
               "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0", "(c) 2020 X. All rights reserved.": "reserved"}
    rows, want = [], set()
    for i in range(400):
        lines = [plain() for _ in range(rng.randrange(1, 6))]
        if i % 4 == 0:
            notice = rng.choice(list(notices))
            at = rng.randrange(len(lines) + 1)
            lines.insert(at, notice if i % 8 else notice + " " + plain())
            want.add((i, at, notices[notice]))
        rows.append((i, "\n".join(lines), "x"))
    rows += [(None, "All rights reserved", "x"), (900, None, "x"), (901, "", "x"), (902, "!!\n\n", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string")
    fitted = licenses.fit(docs)
    got = {(r.doc_id, r.paragraph, r.family) for r in licenses.find_licenses(docs, fitted).collect()}
    assert (None, 0, "reserved") in got
    got.discard((None, 0, "reserved"))
    assert len(got - want) <= 2 and len(want - got) <= 0.05 * len(want), (got - want, want - got)
    assert licenses.find_licenses(docs.limit(0), fitted).count() == 0


def test_notices_wrapped_over_lines(spark):
    header = ["This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by",
              "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version."]
    mit = ["Permission is hereby granted, free of", "charge, to any person obtaining a copy", "of this software and associated", "documentation files"]
    rng = random.Random(5)
    plain = lambda: " ".join(f"word{rng.randrange(200)}" for _ in range(rng.randrange(5, 60)))
    texts = {1: header, 2: ["/*", *(f" * {line}" for line in header), " */", "int main() {"], 3: [*(plain() for _ in range(9)), *header, *(plain() for _ in range(9))],
             4: ["Copyright 2020 X. All rights reserved.", "", *header], 5: [plain(), "Released under the MIT License.", plain()], 6: [plain(), *mit, plain()],
             7: ["This work is licensed under the GNU", "", "General Public License, version 3."]}
    want = {(1, 1, "gpl-3.0"), (2, 2, "gpl-3.0"), (3, 10, "gpl-3.0"), (4, 0, "reserved"), (4, 3, "gpl-3.0"), (5, 1, "mit"), (6, 1, "mit")}
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()] + [(100 + i, plain()) for i in range(200)], "doc_id long, text string")
    found = licenses.find_licenses(docs, licenses.fit(docs)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == sorted(want)


GNU = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
       "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
NOTICES = {
    GNU.format("General", "2"): "gpl-2.0", GNU.format("General", "3"): "gpl-3.0", GNU.format("Lesser General", "2.1"): "lgpl-2.1",
    GNU.format("Lesser General", "3"): "lgpl-3.0", GNU.format("Affero General", "3"): "agpl-3.0",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "cc-by-nc-sa-4.0",
    "Content licensed under CC BY-ND 4.0": "cc-by-nd-4.0", "Text is licensed under CC BY 3.0.": "cc-by-3.0", "Licensed under CC BY 4.0": "cc-by-4.0",
    "Licensed under CC BY 2.5": None, "Licensed under the Apache Software License, Version 1.1": "apache-1.1",
    "Licensed under the Apache License, Version 2.0 (the License)": "apache-2.0", "Licensed under the Apache License, Version 1.0": None,
    "This tool is not licensed under the MIT License": None, "You need a license to fish here": None, "The MIT is in Cambridge": None,
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the "
    "above copyright notice and this permission notice appear in all copies.": "isc",
    "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License)": "mpl-1.1",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
}


def test_related_licences_are_told_apart(spark):
    rng = random.Random(8)
    plain = [(100 + i, " ".join(f"word{rng.randrange(200)}" for _ in range(rng.randrange(5, 60)))) for i in range(300)]
    docs = spark.createDataFrame([*enumerate(NOTICES), *plain], "doc_id long, text string")
    found = {r.doc_id: r.family for r in licenses.find_licenses(docs, licenses.fit(docs)).collect()}
    assert found == {i: f for i, f in enumerate(NOTICES.values()) if f}
