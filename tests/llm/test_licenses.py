"""License detection tests. All files and copyright holders are fictional."""

import math
import textwrap
from itertools import product

import pytest

from tests.llm.support import uses_python, with_conflicting_columns
from tests.support.compare import collect_rows
from tests.support.rows import make_df
from tripmart.llm.license_templates import LICENSE_TEMPLATES
from tripmart.llm.licenses import match_templates, scan_licenses

MIT = f"MIT License\n\nCopyright (c) 2021 Example Ltd\n\n{max(LICENSE_TEMPLATES['MIT'], key=len)}"
LONG_LICENSE = (
    "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n"
    + "Further terms follow.\n\n" * 500
)
GPL_HEADER = """
/* Copyright (C) 2009 Example Ltd
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version. */
int main() { return 0; }
"""
BSD_CLAUSES = (
    "Copyright (c) 2011 Example Ltd. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "3. Neither the name of A. B. Example Inc. nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.",
)
BSD_WARRANTY = (
    max(LICENSE_TEMPLATES["BSD-2-Clause"], key=len).split("distribution. ")[-1].upper()
)
GNU_GRANT = (
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation; either version {}, or (at your option) any later version."
)
CREATIVE_COMMONS_GRANT = (
    "This work is licensed under a Creative Commons Attribution-{} License."
)
HEADERS = {
    "BSD-2-Clause": (*BSD_CLAUSES[:-1], BSD_WARRANTY),
    "BSD-3-Clause": (*BSD_CLAUSES, BSD_WARRANTY),
    "AGPL-3.0": (GNU_GRANT.format("Affero General", "3"),),
    "GPL-3.0": (GNU_GRANT.format("General", "3"),),
    "LGPL-2.1": (GNU_GRANT.format("Lesser General", "2.1"),),
    "CC-BY-NC-SA-4.0": (
        CREATIVE_COMMONS_GRANT.format("NonCommercial-ShareAlike 4.0 International"),
    ),
    "CC-BY-ND-3.0": (CREATIVE_COMMONS_GRANT.format("NoDerivs 3.0 Unported"),),
    "Unlicense": LICENSE_TEMPLATES["Unlicense"][:1],
}


def make_files_df(spark, *rows):
    return make_df(spark, "doc_id bigint, repo string, path string, text string", *rows)


def test_match_score_is_tf_idf_cosine_similarity(spark):
    passages = make_df(
        spark, "passage int, text string", (1, "a b z"), (2, "a"), (3, "z")
    )
    rare_idf = 1 + math.log(3 / 2)
    squared_norm = 1 + 2 * rare_idf**2
    assert collect_rows(match_templates(passages, {"X": ["a b"], "W": ["a c"]})) == [
        (1, "X", pytest.approx(math.sqrt(squared_norm / (squared_norm + 2)))),
        (2, "W", pytest.approx(1 / math.sqrt(squared_norm))),
    ]


def test_every_template_matches_its_own_license(spark):
    pairs = [
        (name, text) for name, texts in LICENSE_TEMPLATES.items() for text in texts
    ]
    files = make_files_df(
        spark,
        *(
            (i, "r", f"{i}.txt", f"Intro.\n{text}\nBody.")
            for i, (_, text) in enumerate(pairs)
        ),
    )
    assert collect_rows(scan_licenses(files), "doc_id", "license") == [
        (i, name) for i, (name, _) in enumerate(pairs)
    ]


def test_distinguishes_versions_and_restrictions_within_license_family(spark):
    cc_prefix = "This work is licensed under a Creative Commons"
    cases = [
        (f"{cc_prefix} Attribution-ShareAlike 3.0 Unported License.", "CC-BY-SA-3.0"),
        (
            f"{cc_prefix} Attribution-NonCommercial-NoDerivs 2.5 Generic License.",
            "CC-BY-NC-ND-2.5",
        ),
        (
            f"{cc_prefix} Attribution-NonCommercial-NoDerivatives 4.0 International License.",
            "CC-BY-NC-ND-4.0",
        ),
        ("Photo licensed under CC BY 2.0.", "CC-BY-2.0"),
        (GPL_HEADER.replace("version 2", "version 1"), "GPL-1.0"),
        (GPL_HEADER.replace("GNU General", "GNU Library General"), "LGPL-2.0"),
        (
            "// Distributed under the Boost Software License, Version 1.0.\n#pragma once",
            "BSL-1.0",
        ),
    ]
    result = scan_licenses(
        make_files_df(
            spark, *((i, "r", f"{i}.txt", text) for i, (text, _) in enumerate(cases))
        )
    )
    assert collect_rows(result, "doc_id", "license") == [
        (i, name) for i, (_, name) in enumerate(cases)
    ]


def test_distinguishes_licenses_in_hard_wrapped_headers(spark):
    code = "".join(f"value{i} = step{i}()\n" for i in range(150))
    cases = []
    for name, width, comment_prefix, is_spaced, surrounding_code in product(
        HEADERS, (24, 48, 66, 78), ("", "# ", " * "), (False, True), ("", code)
    ):
        paragraphs = (
            textwrap.indent(textwrap.fill(text, width), comment_prefix)
            for text in HEADERS[name]
        )
        header = (f"\n{comment_prefix}\n" if is_spaced else "\n").join(paragraphs)
        cases.append((f"{surrounding_code}{header}\n{surrounding_code}", name))
    result = scan_licenses(
        make_files_df(
            spark, *((i, "r", f"{i}.txt", text) for i, (text, _) in enumerate(cases))
        )
    )
    assert collect_rows(result, "doc_id", "license") == [
        (i, name) for i, (_, name) in enumerate(cases)
    ]


def test_detects_notice_interrupted_by_unrelated_text(spark):
    text = f"Copyright Example\n{' '.join(map(str, range(200)))}\nReleased under the MIT License"
    assert collect_rows(
        scan_licenses(make_files_df(spark, (1, "r", "a.txt", text))), "license"
    ) == [("MIT",)]


def test_inline_notice_takes_precedence_over_nearest_license_file(spark, no_broadcast):
    cases = [
        ("a", "LICENSE", MIT, "MIT", "LICENSE"),
        ("a", "src/deep/x.py", "print(1)", "MIT", "LICENSE"),
        ("a", "src/y.c", GPL_HEADER, "GPL-2.0", "src/y.c"),
        ("a", "src/license.py", "check_license()", "MIT", "LICENSE"),
        (
            "a",
            "lib/COPYING.txt",
            "Licensed under the Apache License, Version 2.0.",
            "Apache-2.0",
            "lib/COPYING.txt",
        ),
        ("a", "lib/LICENSE-OTHER", "Ask us first.", "NOASSERTION", "lib/LICENSE-OTHER"),
        (
            "a",
            "./lib//in/z.py",
            "She lost her driving licence in May.",
            "Apache-2.0",
            "lib/COPYING.txt",
        ),
        ("a", "library/z.py", "", "MIT", "LICENSE"),
        ("a", "vendor/LICENCE", "Ask us first.", "NOASSERTION", "vendor/LICENCE"),
        ("a", "vendor/v.py", "", "NOASSERTION", "vendor/LICENCE"),
        ("b", "long/COPYING", LONG_LICENSE, "LGPL-3.0", "long/COPYING"),
        (
            "b",
            "both",
            "All rights reserved.\na\nb\nc\nThis is released under the MIT License.",
            "MIT",
            "both",
        ),
        ("b", "src/x.py", "", None, None),
        (
            "b",
            "essay",
            "word " * 200_000 + "end. Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "essay",
        ),
    ]
    result = scan_licenses(
        make_files_df(spark, *((i, *case[:3]) for i, case in enumerate(cases)))
    )
    assert collect_rows(result, "doc_id", "license", "license_path") == [
        (i, *case[3:]) for i, case in enumerate(cases)
    ]
    assert not uses_python(result)


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "LICENSE", MIT), *[(2, None, "x", None)] * 2, (3, "", "x", "")]
    rows += [(4, None, None, ""), (None, "r", None, MIT)]
    files = with_conflicting_columns(
        make_files_df(spark, *rows), "license", "folder", "file"
    )
    expected = [(1, "MIT"), (2, "MIT"), (2, "MIT"), (3, None), (4, None), (None, "MIT")]
    assert collect_rows(scan_licenses(files), "doc_id", "license") == expected
    assert scan_licenses(make_files_df(spark)).isEmpty()
