"""Test license matching against dense cosine similarity, and inheritance in a synthetic tree."""

import math
import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tallymark.llm import jobs, licenses
from tallymark.llm.license_matching import PassageSearch, TemplateIndex
from tallymark.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    LONG_TEXT,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

MIT = "Released under the MIT License."
GPL = "GNU GENERAL PUBLIC LICENSE\r\nVersion 2, June 1991\r\n\r\n" + random_text(1, 500)
CODE = "\n".join(
    f"{random_text(n, 1)} = call({random_text(-n, 3)})" for n in range(600)
)
INDEX = TemplateIndex(TEMPLATES)


def make_files_df(spark, records):
    return with_conflicting_columns(
        spark.createDataFrame(records, "doc_id long, path string, text string")
    )


def get_license_template(name):
    return max((text for key, text in TEMPLATES if key == name), key=len)


def test_sparse_cosine_matches_dense_cosine():
    texts = ["license a b a", "license b c", "license c c d"]
    term_counts = [
        Counter([*text.split(), *pairwise(text.split())])
        for text in [*texts, "license a b c"]
    ]
    terms = list(sum(term_counts, Counter()))
    idf = [
        1 + math.log(3 / sum(term in tf for tf in term_counts[:3])) for term in terms
    ]
    tfidf = (
        np.array([[tf[t] and 1 + math.log(tf[t]) for t in terms] for tf in term_counts])
        * idf
    )
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    similarities = tfidf[:3] @ tfidf[3]
    actual = TemplateIndex(list(zip("xyz", texts))).nearest("License: a, b, c")
    assert actual == ("xyz"[similarities.argmax()], pytest.approx(similarities.max()))


def test_each_template_matches_its_own_license():
    index = TemplateIndex(TEMPLATES)
    assert all(index.nearest(text) == (name, 1) for name, text in TEMPLATES)
    with pytest.raises(ValueError, match="does not read like"):
        TemplateIndex([("odd", "no cue in here")])


def test_detects_notices_anywhere_in_text(spark):
    def make_source_with_header(name):
        header = f"Copyright 2031 Quill Works\nAll rights reserved.\n\n{get_license_template(name)}"
        return re.sub("(?m)^", "# ", header) + "\n" + random_text(2, 300)

    expected = {
        f"{LONG_TEXT}\n{MIT}": "MIT",
        "This work is licensed under the GNU General Public Licence, version 3.": "GPL-3.0",
        "Licensed under the GNU Lesser General Public License version 2.1": "LGPL-2.1",
        "// SPDX-License-Identifier: Apache-2.0\nint main;": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY-SA 3.0": "CC-BY-SA-3.0",
        f"{random_text(3)}. {MIT} {random_text(4)}.": "MIT",
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
        "Name: quill\nLicense: BSD-3-Clause\nVersion: 2.0": "BSD-3-Clause",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": (
            "CC-BY-4.0"
        ),
        "This project is licensed under the\nQuill Works Internal Use Terms.": None,
        "Text is available under the sofa. License: lost. This project is licensed.": None,
        "Copyright 2031 Quill. All rights reserved.": RIGHTS_RESERVED,
        "She lost her driving license under the sofa.": None,
        **{
            make_source_with_header(name): name
            for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "AGPL-3.0")
        },
    }
    result_df = licenses.detect_licenses(
        make_files_df(spark, [(n, f"{n}.c", text) for n, text in enumerate(expected)])
    )
    assert [row.license for row in sorted(result_df.collect())] == list(
        expected.values()
    )


@pytest.mark.parametrize(
    "expression",
    [
        "Apache-1.1",
        "LGPL-2.1+",
        "MIT AND GPL-3.0-only",
        "(GPL-2.0 WITH Linux-syscall-note) OR BSD-3-Clause",
    ],
)
def test_spdx_expression_is_returned_verbatim(expression):
    text = f"/* SPDX-License-Identifier: {expression} */\nint main;"
    actual = TemplateIndex(TEMPLATES).notices(text, licenses.MIN_SIMILARITY)
    assert actual == [(3, text.index(" */"), expression, 1.0)]


def detect_license_names(text, index=INDEX):
    return [notice.license for notice in index.notices(text, licenses.MIN_SIMILARITY)]


def test_detects_multi_paragraph_template_above_code():
    template = "\n\n".join(
        ["Permission is granted.", *(random_text(n, 40) for n in range(11))]
    )
    index = TemplateIndex([*TEMPLATES, ("Long", template)])
    (notice,) = index.notices(f"{template}\n{CODE}", licenses.MIN_SIMILARITY)
    assert notice == (0, len(template) + 1, "Long", 1.0)


def test_earlier_fuzzy_match_precedes_later_exact_match():
    header = get_license_template("Zlib").replace("this software", random_text(6, 70))
    first, second = INDEX.notices(f"{header}\n{CODE}\n# {MIT}", licenses.MIN_SIMILARITY)
    assert (first.license, second.license) == ("Zlib", "MIT")
    assert first.similarity < second.similarity - 0.15


def test_notice_spans_paragraphs_without_license_keywords():
    holders_pattern = r"the copyright\s+holders? (and|or) contributors"
    license_text = re.sub(
        holders_pattern, "THE AUTHOR", get_license_template("BSD-3-Clause")
    )
    multi_paragraph_text = re.sub(
        r"(?<=[.:]) (?=Redistributions|Neither|This)", "\n\n", license_text
    )
    assert detect_license_names(
        f'"""All rights reserved.\n\n{multi_paragraph_text}\n"""\n{CODE}'
    ) == ["BSD-3-Clause"]


def test_handles_negations_and_license_versions():
    expected = {
        "This project is not licensed under the MIT License.": [],
        f"It is no longer\nlicensed under the ISC License. {MIT}": ["MIT"],
        "Licensed under the Apache License, Version 1.1": ["Apache-1.1"],
        "Licensed under the Apache License,\nVersion 3.0": ["NOASSERTION"],
        "Licensed under the Eclipse Public License 1.0": ["EPL-1.0"],
        "Licensed under the GPLv3": ["GPL-3.0"],
        "Released under the LGPL v2.1.": ["LGPL-2.1"],
        get_license_template("MPL-2.0"): ["MPL-2.0"],
    }
    assert {text: detect_license_names(text) for text in expected} == expected


def test_window_search_matches_exhaustive_search(monkeypatch):
    def iter_all_spans(search):
        for start, stop in combinations(range(len(search.offsets)), 2):
            if any(start <= cue < stop for cue in search.cues):
                words = search.words[search.offsets[start] : search.offsets[stop]]
                yield start, stop, INDEX.cosines(words)

    def add_noise(text):
        separators = [" "] * 60 + ["\n", "\n\n", ". ", " quill "]
        sampled_words = [word for word in text.split() if rng.random() < 0.97]
        return "".join(word + rng.choice(separators) for word in sampled_words)

    rng = random.Random(3)
    passages = (
        [text for _, text in TEMPLATES[:40]]
        + [random_text(n, 5 * n) for n in range(20)]
        + [MIT] * 5
    )
    texts = [add_noise(" ".join(rng.choices(passages, k=4))) for _ in range(25)]
    actual = [INDEX.notices(text, licenses.MIN_SIMILARITY) for text in texts]
    monkeypatch.setattr(PassageSearch, "runs", iter_all_spans)
    assert actual == [INDEX.notices(text, licenses.MIN_SIMILARITY) for text in texts]
    assert sum(map(len, actual)) > 25


def test_bundled_notices_do_not_override_primary_license(spark):
    primary_notice = re.sub(
        r"(?<=[.:]) (?=Redistributions|Neither|This)",
        "\n\n* ",
        get_license_template("BSD-3-Clause"),
    )
    bundled_notices = [
        get_license_template("Apache-2.0"),
        MIT,
        get_license_template("Zlib"),
        MIT,
    ]
    text = f"\n\n{random_text(5)}\n\n".join(
        [f"All rights reserved.\n\n{primary_notice}", *bundled_notices]
    )
    result_df = licenses.detect_licenses(
        make_files_df(spark, [(1, "LICENSE", text), (2, "x.c", ""), (3, "y.c", MIT)])
    )
    expected = [("BSD-3-Clause", ["Apache-2.0", "MIT", "Zlib"])] * 2 + [("MIT", [])]
    assert [
        (row.license, row.other_licenses) for row in sorted(result_df.collect())
    ] == expected


@pytest.mark.parametrize("is_huge", [False, True])
def test_files_inherit_from_nearest_license_file(spark, request, tmp_path, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    cases = {
        "a/LICENSE": (MIT, "MIT", "license_file", "a/LICENSE"),
        "a/b/COPYING.GPL": (GPL, "GPL-2.0", "license_file", "a/b/COPYING.GPL"),
        "a/b/LICENSE-MIT": (MIT, "MIT", "license_file", "a/b/LICENSE-MIT"),
        "a/b/c//d/deep.c": ("", "GPL-2.0", "inherited", "a/b/COPYING.GPL"),
        "a/b/own.c": (MIT, "MIT", "header", "a/b/own.c"),
        "a/bc/license.py": (None, "MIT", "inherited", "a/LICENSE"),
        "a/odd/licence.md": (
            "Ask me.",
            "NOASSERTION",
            "license_file",
            "a/odd/licence.md",
        ),
        "a/odd/x.c": ("x", "NOASSERTION", "inherited", "a/odd/licence.md"),
        "ab/x.c": ("x", None, None, None),
        "top.c": ("x", None, None, None),
        **{
            f"/a/{n % 9}/{n}.c": ("x", "MIT", "inherited", "a/LICENSE")
            for n in range(60)
        },
    }
    files_df = make_files_df(
        spark, [(1, path, case[0]) for path, case in cases.items()]
    )
    files_df.write.parquet(f"{tmp_path}/files")
    result_df = jobs.file_licenses(spark, f"{tmp_path}/files")
    result_df = result_df.select("path", "license", "origin", "stated_in")
    assert_same_rows(
        rows(result_df), [(path, *case[1:]) for path, case in cases.items()]
    )


def test_files_inherit_from_all_license_files_in_directory(spark):
    text_by_path = {"LICENSE-APACHE": get_license_template("Apache-2.0")}
    text_by_path |= {"LICENSE-DATA": "Licensed under CC BY-NC 4.0."}
    text_by_path |= {
        f"LICENSE-{n}": f"{MIT}\n\n{get_license_template('Zlib')}" for n in range(50)
    } | {"a/x.c": ""}
    result_df = licenses.detect_licenses(
        make_files_df(spark, [(1, path, text) for path, text in text_by_path.items()])
    )
    (inherited_row,) = rows(
        result_df.filter("origin = 'inherited'").select("license", "other_licenses")
    )
    assert inherited_row == ("Apache-2.0", ["CC-BY-NC-4.0", "MIT", "Zlib"])


def test_edge_case_files_with_root_license(spark):
    records = [(doc_id, "x/same.txt", text) for doc_id, text in EDGE_CASE_DOCUMENTS]
    result_df = licenses.detect_licenses(
        make_files_df(spark, [*records, (20, "LICENSE", MIT), (21, None, "x")])
    )
    expected = [(doc_id, "MIT", 1.0) for doc_id, _ in EDGE_CASE_DOCUMENTS]
    expected += [(20, "MIT", 1.0), (21, None, None)]
    assert_same_rows(
        rows(result_df.select("doc_id", "license", "similarity")), expected
    )


def test_empty_input(spark):
    assert rows(licenses.detect_licenses(make_files_df(spark, []))) == []
