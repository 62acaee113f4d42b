"""Pages and notices in these tests are made up."""

import numpy as np
import pytest

from nearmiss.llm.licenses import candidate_blocks, license_notices, match_block
from nearmiss.llm.page_text import page_blocks, page_texts
from tests.llm.rows import documents, empty, odd_texts


def test_article_without_its_surroundings():
    html = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class='cookie-notice'>OK?</div>"
        "<article><h1>Big &amp; small</h1><script>var x='</p>'</script><p>One <b>two</b>\n three<br>four<p>Five&nbsp;six</p>"
        "<section id=comments><p>First!</p></section><div class=adorned>Kept</div></article><footer>&copy;</footer></body></html>"
    )
    assert page_blocks(html) == [(False, t) for t in ("Big & small", "One two three four", "Five six", "Kept")]


STORY = "<h1>Title</h1><p>A story of some length that the page is about.</p>"
TEXTS = ["Title", "A story of some length that the page is about."]


@pytest.mark.parametrize(
    "html",
    [
        f"<div class='layout has-sidebar'><article>{STORY}</article><div class='sidebar'>Links</div></div>",
        f"<main class='content with-sidebar'>{STORY}</main>",
        f"<div>Top</div><div class='sidebar-right ads'><article>{STORY}</article><div class=comments><article>Me too!</article></div></div>",
        f"<main><p>By Ann</p><div class='menu'><article>{STORY}</article></div></main>",
        f"<article class='post comments open'>{STORY}<div class=comment>No!</div></article>",
        f"<article>{STORY}</article><div class='related'><article>{'Another story. ' * 9}</article></div>",
        f"<div>{STORY}</div><div class='related'><article>Another one.</article></div>",
        f"<article></article><div class='menu'>Home</div><div>{STORY}</div>",
        f"<article><header>{STORY}</header></article><header>Site</header>",
    ],
)
def test_no_class_name_around_an_article_drops_it(html):
    assert [text for _, text in page_blocks(f"<body class='menu'><nav>Home</nav>{html}<footer>End</footer></body>")] == TEXTS


def test_headers_in_articles_go_only_if_other_pages_repeat_them(spark):
    banner = "the daily example brings you all the news of the day"
    rows = [
        (i, f"http://h.example/{i}", f"<article><header>{banner}</header><header>Title {i}</header><p>Text {i}</p></article>", 1, "x")
        for i in range(3)
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, content int, text string")
    assert {r.page_id: r.text for r in page_texts(pages).collect()} == {i: f"Title {i}\nText {i}" for i in range(3)}
    assert page_texts(pages.limit(0)).count() == 0


def test_shared_runs_go_from_unmarked_pages(spark):
    shared = "home news sport weather jobs cars homes travel and more"
    rows = [(i, f"http://h.example/{i}", f"<div>{shared}</div><div>{' '.join(f'w{i}x{k}' for k in range(9))}</div>") for i in range(4)]
    same = "<article><p>" + "an article that other pages repeat word for word stays whole" + "</p></article>"
    rows += [(10, "http://h.example/a", same), (11, "http://h.example/b", same), (12, None, None), (13, "odd", "")]
    got = {r.page_id: r for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == 8
    assert all(got[i].text == " ".join(f"w{i}x{k}" for k in range(9)) for i in range(4))
    assert got[10].text == got[11].text == same[12:-14] and got[10].n_chars == len(same) - 26
    assert got[12].text == got[13].text == ""


def test_copies_of_an_unmarked_page_keep_their_text(spark):
    text = "one page that was fetched three times and has nothing in common with others"
    rows = [(i, "http://h.example/a", f"<div>{text}</div>") for i in (1, 1, 2)] + [(None, "http://h.example/b", "<div></div>")]
    got = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r.text for r in got) == ["", text, text, text]


def test_shared_words_equal_a_plain_search(spark):
    rng = np.random.default_rng(0)
    rows, want = [], {}
    for host in range(30):
        tokens, page = rng.integers(0, 3, 60), np.sort(rng.integers(0, 4, 60))
        seen = {}
        for i in range(56):
            if page[i] == page[i + 4]:
                seen.setdefault(tuple(tokens[i : i + 5]), []).append(i)
        shared = np.zeros(60, bool)
        for at in seen.values():
            if len({page[i] for i in at}) > 1:
                for i in at:
                    shared[i : i + 5] = True
        for k in set(page.tolist()):
            html = "".join(f"<div>{t}</div>" for t in tokens[page == k])
            rows.append((host * 4 + k, f"http://h{host}.example/{k}", html))
            want[host * 4 + k] = "\n".join(map(str, tokens[(page == k) & ~shared]))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_texts(pages, length=5).collect()} == want


def test_rare_repeats_go_from_large_hosts(spark):
    rows = [
        (i, "http://h.example/", f"<p>{' '.join(f'b{i // 2}x{k}' for k in range(9))}</p><p>only here {i}</p>") for i in range(1500)
    ]
    got = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.text == f"only here {r.page_id}" for r in got) and len(got) == 1500


def test_short_notices_in_any_wording_and_company(spark):
    texts = {
        "Copyright 2019 Ann. Copyright 2020 Bob. Copyright 2021 Cy. Released under the MIT License.": ["MIT"],
        "so it went on and on " * 15 + "released under the MIT License and on": ["MIT"],
        "Licensed under the MIT License": ["MIT"],
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "Distributed under the GNU Lesser General Public License v3.": ["LGPL-3.0"],
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
        "A: licensed under Apache 2.0. B: licensed under the BSD 3-Clause License. C: MIT License.": ["Apache-2.0", "BSD-3-Clause", "MIT"],
        "Licensed under the Apache License 1.1. A license from MIT in 2.0 parts.": [],
    }
    found = license_notices(documents(spark, list(texts))).collect()
    assert [sorted(r.license for r in found if r.doc_id == i) for i in range(len(texts))] == list(texts.values())


def test_license_notices(spark):
    texts = [
        "Some prose here.\nReleased under the MIT License.\nMore prose.",
        "Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0.",
        "This work is licensed under the GNU General Public License, version 3.",
        "My driving license expired, which is no notice.",
        *odd_texts(),
    ]
    found = license_notices(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "MIT"), (1, "Apache-2.0"), (1, "CC-BY-NC-4.0"), (2, "GPL-3.0")]
    assert next(texts[0][r.start : r.end] for r in found if r.doc_id == 0) == "Released under the MIT License"


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""


def commented(text):
    return "\n".join(f" * {line}" for line in text.split("\n"))


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        (MIT, ["MIT"]),
        (f"Copyright (c) 2020 Ann\n\n{commented(MIT)}\n\nimport this", ["MIT"]),
        (f"{BSD}\n\n1. Keep this.", ["BSD-3-Clause"]),
        (commented(APACHE), ["Apache-2.0"]),
        (f"{MIT}\n\nCopyright 2021 Bob\n\n{MIT}", ["MIT", "MIT"]),
        ("Many people dislike the MIT License.", []),
        ("He prefers the Apache License 2.0 to others.", []),
        ("This is not released under the MIT License.", []),
        ("Dual-licensed under the MIT License and the Apache License 2.0.", ["Apache-2.0", "MIT"]),
        ("a word " * 5000 + "\nReleased under the MIT License", ["MIT"]),
    ],
)
def test_wrapped_repeated_mentioned_and_denied_licenses(text, licenses):
    found = [f["license"] for a, b in candidate_blocks(text) for f in match_block(text[a:b], 0.1, 0.1)]
    assert sorted(found) == licenses


def test_no_documents_and_clashing_columns(spark):
    assert license_notices(empty(spark)).count() == 0
    rows = documents(spark, ["Released under the MIT License."]).withColumnRenamed("extra", "license")
    assert license_notices(rows).first().license == "MIT"
