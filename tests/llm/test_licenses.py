import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from certkeep.llm import licenses
from certkeep.llm.license_rules import CLAUSES, LICENSE_NAMES, LICENSE_RULES
from certkeep.llm.licenses import scan_licenses
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

# Abridged license notices with a fictitious copyright holder.
BSD = [
    "# Copyright (c) 2020 Nobody Example. All rights reserved.\n#\n",
    "# Redistribution and use in source and binary\n# forms are permitted on these conditions:\n",
    "# 1. Redistributions of source code must retain this notice.\n",
    "# 2. Redistributions in binary form must reproduce this notice.\n",
    "# 3. No name may be used to endorse or\n# promote products derived from this.\n",
    '# THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS".\n',
]
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of it.\n"
    "The above copyright notice and this permission notice shall be included in all copies.\n"
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
)
GPL = (
    "You can redistribute it under the terms of the GNU General Public License as published by\n"
    "the Free Software Foundation; either version 2 of the License, or any later version.\n"
    "It comes WITHOUT ANY WARRANTY. See the GNU General Public License for more details."
)
CASES = {
    "".join(BSD): (["BSD-3-Clause", "All-Rights-Reserved"], "permissive"),
    "".join(BSD[1:4] + BSD[5:]): (["BSD-2-Clause"], "permissive"),
    "".join(reversed(BSD[1:])): ([], "unknown"),
    MIT: (["MIT"], "permissive"),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    "Licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Under the GNU Lesser General Public License, version 3.": (
        ["LGPL-3.0"],
        "weak_copyleft",
    ),
    "Subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "RELEASED UNDER THE MIT LICENCE!!": (["MIT"], "permissive"),
    "SPDX-License-Identifier: MIT OR Apache-2.0": (["Apache-2.0", "MIT"], "permissive"),
    "MIT License. Photos: CC BY-NC 4.0.": (["CC-BY-NC-4.0", "MIT"], "non_commercial"),
    "Creative Commons Attribution-ShareAlike 3.0": (["CC-BY-SA"], "copyleft"),
    "All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "This file is not covered by the MIT License.": ([], "unknown"),
    "Nothing here is in the public domain.": ([], "unknown"),
    "The Apache 2 web server crashed.": ([], "unknown"),
    "We compared the MIT License with the GNU General Public License, version 3.": (
        [],
        "unknown",
    ),
    "This poem is in the public domain.": (["Public-Domain"], "public_domain"),
    f"{MIT} The logo is licensed under CC BY-SA 4.0.": (
        ["MIT", "CC-BY-SA-4.0"],
        "copyleft",
    ),
    "Ask us for a licence.": ([], "unknown"),
    "Er kommt mit dem Rad, as is usual.": ([], "none"),
    f"{generate_text(0, 200_000)}.\nApache License, Version 2.0": (
        ["Apache-2.0"],
        "permissive",
    ),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], "none")),
}
# License texts shipped with Debian, and the SPDX IDs that differ from their filenames.
SYSTEM_TEXTS = Path("/usr/share/common-licenses")
SPDX_IDS_BY_FILENAME = {"Artistic": "Artistic-1.0", "BSD": "BSD-3-Clause"}


def reference_sentence_ids(text: str | None) -> list[str]:
    ids = []
    for sentence in re.split(licenses.SENTENCE_END_PATTERN, text or ""):
        if re.search(licenses.LEGAL_KEYWORD_PATTERN, sentence):
            words = re.findall(
                r"[^\W_]+|[:©]", sentence.lower().replace("licenc", "licens")
            )
            normalized = f" {' '.join(words)} "
            clause_ids = [
                k
                for k, c in CLAUSES.items()
                if re.search(licenses.clause_pattern(c), normalized)
            ]
            clause_ids += ["DENIAL"] if re.search(licenses.DENIAL, normalized) else []
            granted = [
                n.license
                for n in LICENSE_NAMES
                if re.search(licenses.grant_pattern(n), normalized)
            ]
            ids += clause_ids[:1] or granted or ["UNKNOWN"]
    return ids


def find_match_end(steps: list[str], ids: list, start: int) -> int | None:
    """Match a rule's steps from ``start``, each as early as possible; return the end index or None."""
    if not steps:
        return start
    for pos in range(
        start, len(ids) if steps[0].startswith("...") else min(start + 1, len(ids))
    ):
        if ids[pos] is None:
            break
        if ids[pos] == steps[0].strip(".?") and (
            end := find_match_end(steps[1:], ids, pos + 1)
        ):
            return end
    return find_match_end(steps[1:], ids, start) if steps[0].endswith("?") else None


def reference_licenses(ids: list) -> set[str]:
    detected = set()
    for rule in LICENSE_RULES:
        for start in range(len(ids)):
            if end := find_match_end(rule.sentences.split(), ids, start):
                ids = [*ids[:start], *[None] * (end - start), *ids[end:]]
                detected.add(rule.license)
    return detected


def assert_matches_reference(row) -> None:
    assert row.sentence_ids == reference_sentence_ids(row.text)
    assert set(row.licenses) == reference_licenses(row.sentence_ids)


@pytest.mark.skipif(
    not SYSTEM_TEXTS.is_dir(), reason="needs the system's licence texts"
)
def test_full_license_texts_map_to_spdx_ids(documents):
    paths = [path for path in sorted(SYSTEM_TEXTS.iterdir()) if not path.is_symlink()]
    spdx_ids = [
        SPDX_IDS_BY_FILENAME.get(path.name, re.sub(r"-\d$", r"\g<0>.0", path.name))
        for path in paths
    ]
    texts = [path.read_text() for path in paths]

    rows = sorted(
        scan_licenses(documents(enumerate([*texts, "\n\n".join(texts)]))).collect()
    )

    granted = [set(row.licenses) - {"All-Rights-Reserved"} for row in rows]
    assert granted == [*({spdx_id} for spdx_id in spdx_ids), set(spdx_ids)]
    assert [row.license for row in rows[:-1]] == spdx_ids
    for row in rows:
        assert_matches_reference(row)


def test_detects_license_notices(documents):
    docs = documents([(None, text) for text in CASES] * 2).withColumn(
        "licenses", F.lit("clash")
    )
    rows = scan_licenses(docs).collect()
    assert len(rows) == 2 * len(CASES)
    for row in rows:
        assert (row.licenses, row.category) == CASES[row.text], row.sentence_ids
        assert row.license == next(iter(row.licenses), None)
        assert_matches_reference(row)
    mit_sentence_ids = next(row.sentence_ids for row in rows if row.text == MIT)
    assert mit_sentence_ids == ["MIT_GRANT", "KEEP_NOTICE", "NO_WARRANTY"]


def test_empty_table(documents):
    assert scan_licenses(documents([])).collect() == []


def test_long_repeated_license_name_prefixes_and_suffixes_are_fully_scanned(documents):
    # Synthetic pathological inputs.
    prefix = "the terms of " * 10_000
    suffix = " license only" * 10_000
    expected = {
        f"{prefix}copyright": [],
        f"Released under {prefix}MIT License.": ["MIT"],
        f"License: {prefix}MIT{suffix}": ["MIT"],
        f"MIT{suffix} at last": [],
    }
    rows = scan_licenses(documents(enumerate(expected))).collect()
    assert {row.text: row.licenses for row in rows} == expected
