import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowhouse.llm.license_templates import TEMPLATES
from stowhouse.llm.licenses import scan_licenses
from stowhouse.llm.queries import scan_folder_licenses
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    text,
)

LICENSE_NOTICES = dict(reversed(TEMPLATES))


def files(spark, rows):
    return make_documents_df(spark, rows).withColumn("path", F.col("source"))


def make_license_header(name):
    notice = (
        LICENSE_NOTICES[name]
        .replace("This program", "Gadget")
        .replace("copyright holder", "Gadget project")
    )
    return "\n".join(
        f"# {line}"
        for line in [
            "Copyright 2020 Gadget Ltd.",
            "All rights reserved.",
            "",
            *textwrap.wrap(notice),
        ]
    )


def test_detects_wrapped_and_modified_headers_at_any_position(spark):
    names = [
        "MIT",
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "ISC",
        "MPL-2.0",
        "GPL-2.0",
        "GPL-3.0",
        "AGPL-3.0",
    ]
    rows = [
        (n, f"{text(n, 500 * n)}\n{make_license_header(name)}\n{text(-n, 50)}", "a.py")
        for n, name in enumerate(names)
    ]
    rows += [
        (20, "x\n// SPDX-License-Identifier: LGPL-2.1", "b.c"),
        (21, "Licensed under CC BY-NC 4.0.", "c.md"),
    ]
    rows += [
        (22, "The license of the software is that of the work.\nThe.\nOf the.", "d.md")
    ]
    result = collect_by_doc_id(scan_licenses(files(spark, rows)))
    assert [result[row[0]].license for row in rows] == [
        *names,
        "LGPL-2.1",
        "CC-BY-NC-4.0",
        None,
    ]


def test_inherits_from_nearest_recognized_license_file(spark):
    cases = {
        "r/LICENSE": (LICENSE_NOTICES["MIT"], "MIT", "r/LICENSE"),
        "r/a.py": ("code", "MIT", "r/LICENSE"),
        "r/own.py": (LICENSE_NOTICES["ISC"], "ISC", "r/own.py"),
        "r/v/COPYING.txt": (LICENSE_NOTICES["GPL-3.0"], "GPL-3.0", "r/v/COPYING.txt"),
        "r/v/LICENSE": (LICENSE_NOTICES["GPL-3.0"], "GPL-3.0", "r/v/LICENSE"),
        "r/v/x/y/b.py": (None, "GPL-3.0", "r/v/COPYING.txt"),
        "r/vv/LICENSE": ("unreadable", "MIT", "r/LICENSE"),
        "r/vv/c.py": ("", "MIT", "r/LICENSE"),
        "other/d.py": ("code", None, None),
    }
    result = scan_licenses(
        files(spark, [(n, cases[path][0], path) for n, path in enumerate(cases)])
    ).collect()
    assert {row.path: (row.license, row.declared_in) for row in result} == {
        path: case[1:] for path, case in cases.items()
    }
    assert all((row.origin == "own") == (row.declared_in == row.path) for row in result)


def test_edge_case_rows_inherit_root_license_unless_path_is_null(spark):
    rows = [*edge_case_rows(), (1, "Some terms of my own", "LICENSE")]
    result = scan_licenses(
        files(spark, rows), [("Mine", "some terms of my own")]
    ).collect()
    assert len(result) == len(rows)
    assert all(row.license == (None if row.path is None else "Mine") for row in result)


def test_empty_table(spark):
    assert scan_licenses(files(spark, [])).collect() == []


def test_returns_all_declared_licenses(spark):
    mit_notice = "\n".join(textwrap.wrap(LICENSE_NOTICES["MIT"]))
    cases = {
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Made-up-note) AND LGPL-2.1+ */": [
            "GPL-2.0",
            "LGPL-2.1",
        ],
        "SPDX-License-Identifier: GPL-1.0": None,
        f"{mit_notice}\nSPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0", "MIT"],
        f"{mit_notice}\n{make_license_header('MPL-2.0')}": ["MIT", "MPL-2.0"],
        f"{text(1, 40)}. Released under the MIT License. {text(2, 40)}.": ["MIT"],
        f"{text(1, 40)}. This gadget is released under the\nApache License, Version 2.0. {text(2, 9)}": [
            "Apache-2.0"
        ],
        "Copyright 2020 Gadget Ltd. All rights reserved.": ["LicenseRef-Proprietary"],
        make_license_header("BSD-3-Clause"): ["BSD-3-Clause"],
        make_license_header("AGPL-3.0"): ["AGPL-3.0"],
    }
    result = collect_by_doc_id(
        scan_licenses(
            files(spark, [(n, content, "a.py") for n, content in enumerate(cases)])
        )
    )
    assert [result[n].licenses for n in range(len(cases))] == list(cases.values())


def test_cosine_similarity_of_edited_notices_matches_dense_tfidf(spark):
    def count_terms(content):
        words = re.findall(r"[^\W_]+", content.lower())
        return Counter([*words, *pairwise(words)])

    doc_freq = Counter(
        term for _, template in TEMPLATES for term in count_terms(template)
    )

    def tfidf_vector(content):
        idf = {
            term: 1 + math.log((1 + len(TEMPLATES)) / (1 + doc_freq[term]))
            for term in count_terms(content)
        }
        weights = {
            term: (1 + math.log(term_freq)) * idf[term]
            for term, term_freq in count_terms(content).items()
        }
        return np.array([weights.get(term, 0) for term in doc_freq]) / math.hypot(
            *weights.values()
        )

    notices = [
        re.findall(r"\w+", template)
        for _, template in TEMPLATES
        if "SPDX" not in template
    ]
    edited_notices = [
        " ".join(replace_random_words(words, n, len(words) // words_per_edit))
        for n, words in enumerate(notices)
        for words_per_edit in (4, 7, 15)
    ]
    similarities = (
        np.array(list(map(tfidf_vector, edited_notices)))
        @ np.array([tfidf_vector(template) for _, template in TEMPLATES]).T
    )
    result = collect_by_doc_id(
        scan_licenses(
            files(
                spark,
                [(n, content, "a.py") for n, content in enumerate(edited_notices)],
            )
        )
    )
    for n, scores in enumerate(similarities):
        assert result[n].score == (
            pytest.approx(scores.max()) if scores.max() >= 0.7 else None
        )
        assert result[n].license in {
            None,
            *(
                TEMPLATES[best_index][0]
                for best_index in np.flatnonzero(scores > scores.max() - 1e-9)
            ),
        }
    assert 30 < sum(0.7 <= scores.max() < 0.99 for scores in similarities)


def test_scans_directory_with_two_license_files(spark, tmp_path):
    file_contents = {
        "LICENSE-MIT": LICENSE_NOTICES["MIT"],
        "LICENSE-GPL": LICENSE_NOTICES["GPL-2.0"],
        "src/a b.py": "code",
        "src/own.py": LICENSE_NOTICES["ISC"],
    }
    (tmp_path / "src").mkdir()
    for name, content in file_contents.items():
        (tmp_path / name).write_text(content)
    result = {
        row.path.rpartition("/")[2]: row[-2:]
        for row in scan_folder_licenses(spark, str(tmp_path)).collect()
    }
    assert (result["a b.py"], result["own.py"]) == (
        (["GPL-2.0", "MIT"], True),
        (["ISC"], False),
    )
