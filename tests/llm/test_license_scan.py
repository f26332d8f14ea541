"""Licence notices are found whole, edited and repeated; other text is left alone."""

import os

from hypothesis import given
from hypothesis import strategies as st

from petrostar.llm.license_scan import LicenseScanner, align, document_licenses, longest_ascent, scan_licenses
from petrostar.llm.license_templates import TEMPLATES
from petrostar.llm.tables import read_table

SCANNER = LicenseScanner(TEMPLATES)


@given(st.lists(st.integers(0, 12), max_size=12))
def test_longest_ascent_has_the_greatest_length(values):
    best = [1] * len(values)
    for i, v in enumerate(values):
        best[i] = max([1] + [best[j] + 1 for j in range(i) if values[j] < v])
    got = [values[i] for i in longest_ascent(values)]
    assert len(got) == max(best, default=0) and got == sorted(set(got))


@given(st.lists(st.sampled_from("abcdef"), max_size=15), st.lists(st.sampled_from("abcdef"), max_size=15))
def test_alignment_is_ordered_and_true(text, template):
    pairs = align(text, template)
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


def test_every_notice_is_found_in_other_text_and_again():
    for name, notice in TEMPLATES:
        text = f"Some words of the author under this and that. {notice}\nmore of the text " * 2
        found = [m for m in SCANNER.scan(text) if m[0] == name]
        assert len(found) == 2 and all(m[1] >= 0.8 for m in found), name


def test_edited_notice_and_clean_text():
    notice = dict(TEMPLATES[::-1])["ISC"].replace("any purpose", "every purpose").replace("hereby ", "").upper()
    assert [m[0] for m in SCANNER.scan("x " * 50_000 + notice)] == ["ISC"]
    assert SCANNER.scan("the license of the software is under this version and the terms of the copy " * 200) == []


def test_related_licences_are_told_apart():
    def found(text):
        return {m[0] for m in SCANNER.scan(f"Some text. {text} More text with 3 or 4 words.")}

    gpl = "This work is licensed under the GNU {}General Public License, {}."
    assert found(gpl.format("", "version 3")) == found(gpl.format("", "v3")) == {"GPL-3.0"}
    assert found("This work is licensed under version 3 of the GNU General Public License.") == {"GPL-3.0"}
    header = next(text for name, text in TEMPLATES if name == "GPL-3.0" and "redistribute" in text)
    for other in (gpl.format("", "version 2"), gpl.format("Lesser ", "version 3"), gpl.format("Affero ", "version 3"),
                  header.replace("version 3", "version 2"), header.replace("GNU", "GNU Lesser")):
        assert "GPL-3.0" not in found(other), other
    for terms in ("BY", "BY-NC", "BY-ND", "BY-SA", "BY-NC-SA", "BY-NC-ND"):
        assert found(f"Licensed under CC {terms} 4.0.") == {f"CC-{terms}-4.0"}


def test_short_forms():
    for text, name in (("# SPDX-License-Identifier: MIT", "MIT"), ("Apache License v2.0", "Apache-2.0"),
                       ("photo: CC BY 3.0", "CC-BY-3.0"), ("SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"),
                       ("SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"), ("CC BY-NC 3.0", "CC-BY-NC-3.0")):
        assert [m[0] for m in SCANNER.scan(f"Some text. {text}\nMore text.")] == [name], text


def test_any_number_of_templates():
    scanner = LicenseScanner([(f"L{i}", f"Shared under the terms of licence number{i}.") for i in range(200)])
    found = scanner.scan("Shared under the terms of licence number3. And: shared under the terms of licence number199.")
    assert sorted(m[0] for m in found) == ["L199", "L3"]


def test_odd_rows(spark):
    mit = "Released under the MIT License."
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, mit, "x"), (3, mit, None), (3, mit, None)],
                                 "doc_id BIGINT, text STRING, license STRING")
    assert sorted((r.doc_id or 0, r.license) for r in scan_licenses(docs).collect()) == [(0, "MIT"), (3, "MIT"), (3, "MIT")]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    marks = {"MIT License": "MIT", "GNU General Public License, version 3": "GPL-3.0", "CC BY-NC 4.0": "CC-BY-NC-4.0",
             "Apache License, Version 2.0": "Apache-2.0", "All rights reserved.": "LicenseRef-All-Rights-Reserved"}
    docs = read_table(spark, folder, "documents").collect()
    want = {(d.doc_id, name) for d in docs for mark, name in marks.items() if mark in (d.text or "")}
    assert {(r.doc_id, r.license) for r in document_licenses(spark, folder).collect()} == want
