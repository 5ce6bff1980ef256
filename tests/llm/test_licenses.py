import random
import textwrap

import pytest

from courtline.llm.license_templates import (
    TEMPLATES,
    LicenseTemplate,
    load_license_text,
)
from courtline.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpora import (
    make_dirty_corpus_df,
    index_by_id,
    make_corpus_df,
    make_edge_case_corpus,
    make_text,
)

BSD_2_CLAUSE = """\
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

    1. Redistributions of source code must retain the above copyright notice,
       this list of conditions and the following disclaimer.

    2. Redistributions in binary form must reproduce the above copyright
       notice, this list of conditions and the following disclaimer in the
       documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""


def test_each_template_matches_its_own_license(spark):
    rows = index_by_id(
        scan_licenses(
            make_corpus_df(spark, enumerate(template.text for template in TEMPLATES))
        )
    )
    actual = [
        (rows[doc_id].license, rows[doc_id].category, rows[doc_id].dice)
        for doc_id in range(len(TEMPLATES))
    ]
    assert actual == [
        (template.license, template.category, 1.0) for template in TEMPLATES
    ]


def test_detects_notices_in_edge_case_documents(spark):
    mit_grant = next(
        template.text
        for template in TEMPLATES
        if template.text.startswith("Permission is hereby")
    )
    header = textwrap.indent(
        textwrap.fill(mit_grant.replace("any person", "anyone"), 70), " * "
    )
    notice_docs = {
        101: f"{make_text(1, 9000)}\nRELEASED under the MIT licence\n{make_text(2, 9000)}",
        102: f"/* Made-up file\n *\n{header}\n *\n */\n{make_text(3, 400)}",
        103: "Copyright 2020 Nobody. All rights reserved. Licensed under CC BY-NC 4.0.",
        104: "The player was released under the terms of the deal, and all rights were sold.",
    }
    rows = index_by_id(
        scan_licenses(
            make_dirty_corpus_df(spark, make_edge_case_corpus() | notice_docs)
        )
    )
    assert {doc_id: row.licenses for doc_id, row in rows.items() if row.licenses} == {
        101: ["MIT"],
        102: ["MIT"],
        103: ["CC-BY-NC-4.0"],
    }
    assert 0.9 < rows[102].dice < 1
    assert (rows[103].license, rows[103].category) == ("CC-BY-NC-4.0", "non_commercial")
    assert set(rows) == {*make_edge_case_corpus(), *notice_docs}
    assert tuple(rows[0]) == (0, None, None, [], None)


def test_notice_matches_only_the_named_license(spark):
    wrapped_notice = (
        "This work is licensed under the\nGNU General Public License, version 3."
    )
    expected_by_text = {
        "This work is licensed under the EUPL.": [],
        "This work is licensed under the GNU General Public License, version 1.": [],
        "SPDX-License-Identifier:": [],
        "// SPDX-License-Identifier: GPL-2.0-only\nint main;": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License v3.": ["GPL-3.0"],
        "This page is licensed under CC BY-NC-ND 4.0.": ["CC-BY-NC-ND-4.0"],
        f"{make_text(1, 40)}. {wrapped_notice} {make_text(2, 40)}": ["GPL-3.0"],
    }
    rows = index_by_id(
        scan_licenses(make_corpus_df(spark, enumerate(expected_by_text)))
    )
    assert {
        text: rows[doc_id].licenses for doc_id, text in enumerate(expected_by_text)
    } == expected_by_text


def test_detects_multi_paragraph_licenses_and_inline_notices(spark):
    # The copyright holders and the sentences around the licenses are synthetic.
    third_clause = (
        "3. Neither the name of Nobody Ltd nor the names of its contributors may be used to endorse or promote\n"
        "products derived from this software without specific prior written permission.\n\nTHIS SOFTWARE IS"
    )
    bsd_3_clause = BSD_2_CLAUSE.replace("THIS SOFTWARE IS", third_clause)
    expected_by_text = {
        f"Copyright (c) Nobody\n\n{BSD_2_CLAUSE}": ["BSD-2-Clause"],
        f"{make_text(1, 3000)}\n\n{BSD_2_CLAUSE}\n{make_text(2, 3000)}": [
            "BSD-2-Clause"
        ],
        f"{make_text(1, 3000)}\n\n{bsd_3_clause}\n{make_text(2, 3000)}": [
            "BSD-3-Clause"
        ],
        f"{bsd_3_clause}\n{BSD_2_CLAUSE}": ["BSD-2-Clause", "BSD-3-Clause"],
        "Copyright 2020 Nobody and friends, released under the MIT License, see the file beside this one.": [
            "MIT"
        ],
        "Copyright 2020 by Nobody and friends, all rights reserved": [
            "All-Rights-Reserved"
        ],
        "The talk compared the GNU General Public License, version 3, with some older and shorter texts.": [],
    }
    rows = index_by_id(
        scan_licenses(make_corpus_df(spark, enumerate(expected_by_text)))
    )
    assert [rows[doc_id].licenses for doc_id in range(len(expected_by_text))] == list(
        expected_by_text.values()
    )
    assert rows[0].dice == rows[1].dice == 1.0


def test_detects_realistic_license_files_and_headers(spark):
    # The copyright holders and the text around the licenses are synthetic.
    copyright_notice = "Copyright (c) 2020 Nobody.\nAll rights reserved.\n\n"
    apache_text = load_license_text("Apache-2.0").split("APPENDIX")[0]
    lgpl_header = (
        load_license_text("LGPL-2.1")
        .split("<name of author>")[1]
        .split("You should have received")[0]
    )
    multi_license_text = (
        f"Released under the MIT License.\n{apache_text}\n{BSD_2_CLAUSE}"
    )
    agpl_text = (
        load_license_text("GPL-3.0")
        .replace("GNU G", "GNU Affero G")
        .replace("29 June", "19 November")
    )
    expected_by_text = {
        copyright_notice + BSD_2_CLAUSE: ("permissive", "BSD-2-Clause"),
        copyright_notice: ("proprietary", "All-Rights-Reserved"),
        apache_text: ("permissive", "Apache-2.0"),
        textwrap.indent(copyright_notice + lgpl_header, " * "): (
            "copyleft",
            "LGPL-2.1",
        ),
        **{
            load_license_text(name): ("copyleft", name)
            for name in ("GPL-1.0", "GPL-2.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0")
        },
        agpl_text: ("copyleft", "AGPL-3.0"),
        f"{make_text(1, 3000)}\n{load_license_text('CC0-1.0')}{make_text(2, 3000)}": (
            "public_domain",
            "CC0-1.0",
        ),
        f"{make_text(1, 3000)}\n{textwrap.indent(load_license_text('MPL-2.0'), '# ')}": (
            "copyleft",
            "MPL-2.0",
        ),
        load_license_text("LGPL-3.0")
        + load_license_text("GPL-3.0"): ("copyleft", "GPL-3.0", "LGPL-3.0"),
        multi_license_text: ("permissive", "Apache-2.0", "BSD-2-Clause", "MIT"),
        "Licensed under the terms\nof the MIT license.": ("permissive", "MIT"),
        "<!-- SPDX-License-Identifier: LGPL-2.1-or-later -->": ("copyleft", "LGPL-2.1"),
        "SPDX-License-Identifier: MIT-0": (None, None),
        "SPDX-License-Identifier: BSD-3-Clause-No-Nuclear-License": (None, None),
    }
    rows = index_by_id(
        scan_licenses(make_corpus_df(spark, enumerate(expected_by_text)))
    )
    actual = [
        (row.category, row.license, *sorted({*row.licenses} - {row.license}))
        for _, row in sorted(rows.items())
    ]
    assert actual == list(expected_by_text.values())


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_bound_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(0)
    corpus = {
        doc_id: " ".join(rng.choices("abcd", k=rng.randrange(20)))
        for doc_id in range(400)
    }
    templates = [
        LicenseTemplate(f"L{n}", "permissive", " ".join(rng.choices("abcd", k=n)))
        for n in range(2, 16)
    ]
    rows = index_by_id(
        scan_licenses(make_corpus_df(spark, corpus), templates, threshold)
    )
    expected = {
        doc_id: brute_force.match_licenses(text, templates, threshold)
        for doc_id, text in corpus.items()
    }
    assert {
        doc_id: (row.license, row.dice, row.licenses) for doc_id, row in rows.items()
    } == expected


def test_handles_empty_corpus(spark):
    assert scan_licenses(make_corpus_df(spark, {})).collect() == []
