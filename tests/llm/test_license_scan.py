import math
from functools import cache

import pytest

from tests.llm import corpus, plainly
from tipsmith.llm import queries
from tipsmith.llm.license_notices import NOTICES
from tipsmith.llm.license_scan import ScanSettings, scan_licenses

# Synthetic notices of 44, 9 and 2 words.
LONG, SHORT = (
    " ".join(f"{stem}{i}" for i in range(n)) for stem, n in (("long", 44), ("short", 9))
)
TEMPLATES = {
    "long": [LONG],
    "short": [SHORT],
    "tiny": ["No Copying"],
    "blank": ["--", None],
}


@cache
def shingles(text, length=None):
    words = plainly.tokenize_words(text)
    return set(plainly.make_ngrams(words, length or min(5, len(words))))


def compute_containment(text, template):
    template_shingles = shingles(template)
    return len(template_shingles & shingles(text, len(min(template_shingles)))) / len(
        template_shingles
    )


def test_detects_notices_at_any_offset_only_when_containment_meets_threshold(spark):
    def embed_notice(seed, notice, n_words_before):
        return f"{corpus.generate_text(seed, n_words_before)} {notice}. {corpus.generate_text(seed + 1, 30)}"

    long_words = LONG.split()
    rows = [
        (offset, embed_notice(offset, LONG.upper(), offset))
        for offset in range(0, 140, 3)
    ]
    rows += [
        (200, embed_notice(1, " ".join(long_words[:36]), 7)),
        (201, embed_notice(2, " ".join(long_words[:35]), 7)),
        (202, embed_notice(3, LONG.replace("long20", "other"), 50)),
        (
            203,
            " ".join(
                [*long_words[:24], corpus.generate_text(4, 400), *long_words[20:]]
            ),
        ),
        (204, f"{SHORT}\nno copying! {corpus.generate_text(6, 30_000)} {SHORT}"),
        (204, "no copying"),
    ]
    actual = scan_licenses(
        corpus.make_docs_df(spark, rows + corpus.make_edge_case_rows()), TEMPLATES
    ).collect()
    assert len(actual) == len(rows + corpus.make_edge_case_rows())
    expected = {
        offset: [("long", 1.0, offset, offset + 44)] for offset in range(0, 140, 3)
    }
    expected |= {200: [("long", 0.8, 7, 43)], 202: [("long", 35 / 40, 50, 94)]}
    matches_by_id = {
        row.doc_id: row.matches for row in actual if row.matches and row.doc_id != 204
    }
    assert {
        doc_id: [tuple(match) for match in matches]
        for doc_id, matches in matches_by_id.items()
    } == expected
    duplicate_id_licenses = sorted(row.licenses for row in actual if row.doc_id == 204)
    assert duplicate_id_licenses == [["short", "tiny"], ["tiny"]]


def test_query_matches_brute_force_template_comparison(spark, larger_dir):
    actual = dict(
        queries.declared_licenses(spark, larger_dir).drop("matches").collect()
    )
    expected = {
        doc_id: (
            sorted(
                name
                for name, templates in NOTICES.items()
                if any(
                    compute_containment(text, template) >= 0.8 for template in templates
                )
            )
            if "licens" in text.lower() or "rights" in text.lower()
            else []
        )
        for doc_id, text in corpus.read_fixture_rows(larger_dir)
    }
    assert actual == expected
    assert sum(map(bool, actual.values())) > 20


def make_gnu_header(title, version):
    return f"""# This file is part of Frob. Frob is free software: you can redistribute it
        # and/or modify it under the terms of the {title} as published by the Free Software
        # Foundation, either version {version} of the License, or (at your option) any later
        # version.
        # Frob is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        # without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
        # See the {title} for more details. You should have received a copy of the {title} along
        # with Frob. If not, see <https://www.gnu.org/licenses/>."""


def test_standard_notices_match_only_their_own_license(spark):
    # The program names and copyright holders are fictional.
    bsd = """Copyright 2020 Example Ltd. All rights reserved. Redistribution and use in source and
        binary forms, with or without modification, are permitted provided that the following
        conditions are met: * Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. * Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer
        in the documentation and/or other materials provided with the distribution."""
    third_clause = """* Neither the name of Example Ltd. nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission."""
    affero = make_gnu_header("GNU Affero General Public License", "3")
    expected = {
        affero: ["AGPL-3.0"],
        make_gnu_header("GNU Lesser General Public License", "3"): ["LGPL-3.0"],
        make_gnu_header("GNU Lesser General Public License", "2.1"): ["LGPL-2.1"],
        make_gnu_header("GNU General Public License", "2"): ["GPL-2.0"],
        make_gnu_header("GNU General Public License", "3"): ["GPL-3.0"],
        bsd: ["BSD-2-Clause"],
        f"{bsd} {third_clause}": ["BSD-3-Clause"],
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": [
            "CC-BY-NC-SA-4.0"
        ],
        "Photo: CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "(c) 2020. All rights reserved.\nSPDX-License-Identifier: BSD-3-Clause": [
            "BSD-3-Clause"
        ],
        "(c) Example. All rights reserved.": ["Proprietary"],
        "Released under the MIT License. CC BY 4.0": ["CC-BY-4.0", "MIT"],
        f"{affero}\nSPDX-License-Identifier: GPL-3.0-only": ["AGPL-3.0", "GPL-3.0"],
    }
    result_df = scan_licenses(
        corpus.make_docs_df(spark, enumerate(expected)), NOTICES
    ).orderBy("doc_id")
    assert [row.licenses for row in result_df.collect()] == list(expected.values())


@pytest.mark.parametrize(
    "n_shingles, window", [(1, 4), (4, 16), (40, 128), (5000, 16384)]
)
def test_lsh_band_count_meets_false_negative_bound_at_minimum_similarity(
    n_shingles, window
):
    n_shared = math.ceil(0.8 * n_shingles)
    similarity = n_shared / (window + n_shingles - n_shared)
    n_bands = ScanSettings().n_bands(n_shingles, window)
    assert (1 - similarity**2) ** n_bands <= 1e-6 < (1 - similarity**2) ** (n_bands - 1)


def test_handles_empty_documents_or_templates(spark):
    assert scan_licenses(corpus.make_docs_df(spark, []), TEMPLATES).collect() == []
    assert scan_licenses(corpus.make_docs_df(spark, [(1, LONG)]), {}).collect() == [
        (1, [], [])
    ]
