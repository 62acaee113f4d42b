"""License notices in documents, recognised by how a known wording compresses them.

Sentences with license vocabulary are joined to candidate blocks. Each block is
compressed once plainly and once with every template as a raw Zstandard
dictionary. The larger the saving, the more of the template's wording the block
shares. A long template is confirmed if its words occur in the block in order
with few missing, as often as it does. Short notices are worded in many ways,
so each place that names a license is compressed on its own: the templates of
that license must save most, and the exact words must grant it rather than
mention or deny it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Common wordings of license notices, by SPDX identifier.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "GPL-2.0": [
        "licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3."],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["dedicated to the public domain under CC0 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "all-rights-reserved": ["All rights reserved."],
}
#: Words that identify a license in a short notice, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache 2.0"],
    "GPL-3.0": ["GNU General Public License 3"],
    "GPL-2.0": ["GNU General Public License 2"],
    "LGPL-3.0": ["GNU Lesser General Public License 3"],
    "AGPL-3.0": ["GNU Affero General Public License 3"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC0-1.0": ["CC0 1.0"],
    "all-rights-reserved": ["All rights reserved"],
}
#: Words that may stand inside a name, and those that lead up to it or end it.
_INSIDE = frozenset("license software international public version v".split())
_LEADING = frozenset("licensed released distributed available dedicated subject to the public domain under terms of a".split())
_ENDING = frozenset(("license", "international"))
SHORT_WORDS = 12
CUES = "(?i)licen[sc]e|copyright|redistribut|permission is|public domain|creative commons|rights reserved|warranty"
_CUE = re.compile(CUES)
#: Line ends may be wrapped text or comments, so only empty lines end a sentence.
_EMPTY_LINE = r"\n[\s#*/;-]*\n"
_SENTENCE = re.compile(rf"\S.*?(?:(?<!\sv)[.!?](?=\s)|(?={_EMPTY_LINE})|\Z)", re.DOTALL)
_BREAK = re.compile(rf"[.!?:;,()]|{_EMPTY_LINE}")
#: Sentences of more characters are cut down to so many around each word of the vocabulary.
LONG_SENTENCE, AROUND = 3000, 600
_GRANTS = re.compile(r"(?:\w+-)?licensed|released|distributed|available|dedicated|subject|terms")
_DENIALS = frozenset("not no never neither nor isn aren wasn without".split())
_WORD = re.compile(r"[\w.+-]*\w")


def _plain(word: str) -> str:
    """A word in lower case, versions in one form: ``v2.0`` and ``2`` are equal."""
    return re.sub(r"^v?(\d+)(?:\.0)?$", r"\1", word.lower())


def candidate_blocks(text: str) -> list[tuple[int, int]]:
    """Offsets of runs of sentences with license vocabulary; one sentence between two such ones belongs to the run."""
    found: list[tuple[int, int]] = []
    last = -3
    for i, sentence in enumerate(_SENTENCE.finditer(text)):
        start, end = sentence.span()
        if end - start > LONG_SENTENCE:
            for cue in _CUE.finditer(text, start, end):
                low, high = max(start, cue.start() - AROUND), min(end, cue.end() + AROUND)
                if found and low <= found[-1][1]:
                    found[-1] = (found[-1][0], high)
                else:
                    found.append((low, high))
        elif _CUE.search(text, start, end):
            if i <= last + 2:
                found[-1] = (found[-1][0], end)
            else:
                found.append((start, end))
            last = i
    return found


@cache
def _compressors() -> tuple[zstandard.ZstdCompressor, list[tuple[str, list[str], int, zstandard.ZstdCompressor]]]:
    settings = {"level": 19, "write_content_size": False, "write_dict_id": False}
    plain, known = zstandard.ZstdCompressor(**settings), []
    for name, wordings in TEMPLATES.items():
        for wording in wordings:
            content = zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words = [_plain(w) for w in _WORD.findall(wording)]
            size = len(plain.compress(wording.encode()))
            known.append((name, words, size, zstandard.ZstdCompressor(dict_data=content, **settings)))
    return plain, known


@cache
def _names() -> list[tuple[str, list[str]]]:
    return [(name, [_plain(w) for w in _WORD.findall(words)]) for name, each in NAMES.items() for words in each]


def named_licenses(words: list[str]) -> list[tuple[str, range]]:
    """Licenses named in a list of plain words, each with the words of its notice."""
    found = []
    for name, wanted in _names():
        for first in (i for i, w in enumerate(words) if w == wanted[0]):
            at, k = first + 1, 1
            while k < len(wanted) and at < len(words) and (words[at] == wanted[k] or words[at] in _INSIDE):
                k += words[at] == wanted[k]
                at += 1
            if k == len(wanted):
                while first and words[first - 1] in _LEADING:
                    first -= 1
                while at < len(words) and words[at] in _ENDING:
                    at += 1
                found.append((name, range(first, at)))
    return found


def _begins(block: str, words: list[tuple[str, int, int]], i: int) -> bool:
    """Whether a word begins a clause, or a line with a capital."""
    gap = block[words[i - 1][2] if i else 0 : words[i][1]]
    return not i or bool(_BREAK.search(gap)) or ("\n" in gap and block[words[i][1]].isupper())


def _grants(block: str, words: list[tuple[str, int, int]], hit: range, after_notice: bool) -> bool:
    """Whether the words around a license's name grant it: by a verb, or by standing alone like a label."""
    before = [w for w, _, _ in words[max(0, hit[0] - 3) : hit[0]]]
    if _DENIALS & set(before):
        return False
    if any(_GRANTS.fullmatch(w) for w in (*before, *(words[i][0] for i in hit))):
        return True
    return _begins(block, words, hit[0]) or (after_notice and before[-1] in ("and", "or"))


def short_notices(block: str, words: list[tuple[str, int, int]], least_share: float) -> list[tuple]:
    """Short notices that templates of their license compress best, and whose words grant it."""
    plain, known = _compressors()
    nothing = len(plain.compress(b""))
    options, last = [], None
    for name, hit in sorted(named_licenses([w for w, _, _ in words]), key=lambda x: x[1][0]):
        first = hit[0]
        while first > max(0, hit[0] - 3) and not _begins(block, words, first):
            first -= 1
        notice = block[words[first][1] : words[hit[-1]][2]].encode()
        size = len(plain.compress(notice))
        savings = sorted(
            ((size - len(c.compress(notice)), n == name, w) for n, w, _, c in known if len(w) < SHORT_WORDS), reverse=True
        )
        saved, best, wanted = savings[0]
        if best and saved >= least_share * (size - nothing) and _grants(block, words, hit, last == hit[0] - 2):
            own = Counter(words[i][0] for i in hit)
            missing, extra = (Counter(wanted) - own).total(), (own - Counter(wanted)).total()
            options.append((missing + extra, -len(hit), name, saved / (size - nothing), missing, extra, list(hit)))
            last = hit[-1]
    return options


def match_block(block: str, least_saving: float, most_missing: float, least_share: float = 0.25) -> list[dict]:
    """Licenses whose wording a block has, best first; a word serves one license only."""
    plain, known = _compressors()
    data = block.encode()
    size = len(plain.compress(data))
    ranked = sorted(
        (((size - len(c.compress(data))) / own, len(words), name, words) for name, words, own, c in known), reverse=True
    )
    words = [(_plain(m[0]), m.start(), m.end()) for m in _WORD.finditer(block)]
    free = [w for w, _, _ in words]
    options = short_notices(block, words, least_share)
    for saving, _, name, wanted in ranked:
        if saving < least_saving:
            break
        if name in NAMES and len(wanted) < SHORT_WORDS:
            continue
        # What lies before and after one copy of the wording may hold more copies.
        stretches = [(0, len(free))]
        while stretches:
            low, high = stretches.pop()
            runs = SequenceMatcher(None, free[low:high], wanted, autojunk=False).get_matching_blocks()
            hit = [low + r.a + k for r in runs for k in range(r.size)]
            missing = len(wanted) - len(hit)
            if hit and missing <= most_missing * len(wanted):
                extra = hit[-1] - hit[0] + 1 - len(hit)
                if extra <= max(1, most_missing * len(wanted)):
                    options.append((missing + extra, -len(wanted), name, saving, missing, extra, hit))
                    stretches += [(low, hit[0]), (hit[-1] + 1, high)]
    found, used = [], set()
    for _, _, name, saving, missing, extra, hit in sorted(options):
        if not used & set(hit):
            used |= set(range(hit[0], hit[-1] + 1))
            found.append(
                {"license": name, "start": words[hit[0]][1], "end": words[hit[-1]][2], "saving": saving,
                 "n_missing": missing, "n_extra": extra}
            )
    return found


def license_notices(documents: DataFrame, *, least_saving: float = 0.1, most_missing: float = 0.1) -> DataFrame:
    """Find license notices in all documents.

    Returns one row per notice: ``doc_id``, ``license``, ``start`` and ``end``
    in code points, ``saving`` (bytes that the template saves, as a share of its
    own compressed size or, for short notices, of the notice's), and
    ``n_missing`` and ``n_extra`` words against the template.

    Null, empty and unlicensed texts give no rows. Very long texts are read
    whole, block by block. Repeated rows give repeated notices. Only ``doc_id`` and ``text`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("doc_id", pa.int64()), ("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
             ("saving", pa.float64()), ("n_missing", pa.int64()), ("n_extra", pa.int64())]
        )
        for batch in batches:
            rows = [
                found | {"doc_id": doc_id, "start": start + found["start"], "end": start + found["end"]}
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
                for start, end in candidate_blocks(text)
                for found in match_block(text[start:end], least_saving, most_missing)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return documents.select("doc_id", "text").where(F.col("text").rlike(CUES)).mapInArrow(
        run, "doc_id long, license string, start long, end long, saving double, n_missing long, n_extra long"
    )


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices of the whole ``documents`` table, one row per notice."""
    return license_notices(spark.read.parquet(f"{source_dir}/documents.parquet"))
