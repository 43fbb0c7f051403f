"""Licence families with near-equal wording, and what hosts have in common."""

import numpy as np

from parcelscope.llm import licenses, url_filter
from tests.llm.test_text_operators import documents, sentence

GNU = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
HEADERS = [
    (GNU.format(""), "gpl"), (GNU.format("Lesser "), "lgpl"), (GNU.format("Affero "), "agpl"),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee "
     "is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all "
     "copies.", "isc"),
    ("This program and the accompanying materials are made available under the\nterms of the Eclipse Public "
     "License 2.0 which is available at the address below.", "epl"),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.", "mpl"),
    ("Licensed under CC BY 4.0.", "cc-by"), ("Licensed under CC BY-ND 4.0.", "cc-by-nd"),
    ("Licensed under CC BY-SA 4.0.", "cc-by-sa"), ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
    ("Licensed under CC BY-NC-SA 4.0.", "cc-by-nc-sa"),
    ("// SPDX-License-Identifier: MIT", "mit"), ("# SPDX-License-Identifier: Apache-2.0", "apache"),
    ("SPDX-License-Identifier: GPL-2.0-only", "gpl"), ("SPDX-License-Identifier: LGPL-3.0-or-later", "lgpl"),
    ("SPDX-License-Identifier: BSD-3-Clause", "bsd"),
    # Licences that the library doesn't know, with the wording of known ones.
    ("Distributed under the Sunflower Public License 2.0.", None),
    ("SPDX-License-Identifier: Zlib", None), ("Released under the Sunflower License.", None),
]


def test_each_licence_header_gets_its_own_family(spark):
    rng = np.random.default_rng(8)
    rows = [(k, "\n".join(sentence(rng, 12) for _ in range(4)), "a") for k in range(40)]
    rows += [(100 + k, f"{sentence(rng, 9)}\n\n{text}\n\n{sentence(rng, 9)}", "a")
             for k, (text, _) in enumerate(HEADERS)]
    got = {(r.doc_id, r.family) for r in licenses.find_licenses(documents(spark, rows)).collect()}
    assert got == {(100 + k, family) for k, (_, family) in enumerate(HEADERS) if family}


def test_a_notice_deep_in_a_text_of_many_short_lines_is_found(spark):
    lines = [f"w{k % 50}" for k in range(30_000)]
    lines[20_998:21_002] = ["", *HEADERS[5][0].split("\n"), ""]
    got = licenses.find_licenses(documents(spark, [(1, "\n".join(lines), "a")])).collect()
    assert [(r.paragraph, r.family) for r in got] == [(20_999, "mpl")]


def test_addresses_share_no_domain_and_ports_no_reputation_of_their_own(spark):
    labelled = [("http://10.0.3.4/", 0, 60), ("http://good.net/", 1, 60), ("http://bad.github.io/", 0, 60),
                ("http://a.bad.co.uk/", 0, 60), ("http://fine.co.uk/", 1, 60)]
    urls = [(url, good) for url, good, n in labelled for _ in range(n)]
    asked = ["http://99.8.3.4/", "http://10.0.3.4:81/", "http://me@good.net:8080/x", "http://new.github.io/",
             "http://b.bad.co.uk/"]
    pages = spark.createDataFrame(list(enumerate([u for u, _ in urls] + asked)), "page_id long, url string")
    outcomes = spark.createDataFrame([(k, g) for k, (_, g) in enumerate(urls)], "page_id long, good int")
    mean = {r.host: r["mean"] for r in url_filter.judge_urls(pages, outcomes, []).collect()}
    assert mean["10.0.3.4:81"] == mean["10.0.3.4"] < mean["99.8.3.4"]
    assert mean["me@good.net:8080"] == mean["good.net"]
    assert mean["b.bad.co.uk"] < mean["fine.co.uk"]
    assert mean["bad.github.io"] < mean["new.github.io"]
