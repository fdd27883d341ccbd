import math
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path, PurePosixPath

import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, table, to_tuples
from tocsin.llm import licenses

FILE_SCHEMA = "doc_id bigint, path string, text string"
MIT_TEXT = (
    f"MIT License\n\nCopyright (c) 2020 Some Holder\n\n{licenses.NOTICES['MIT'][-1]}"
)
GPL_HEADER = """\
# Copyright (C) 2019 Some Holder. All rights reserved.
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.

import sys
"""
# Maps each path to the file's text and its expected license, origin and license path.
FILES = {
    "tree/LICENSE": (MIT_TEXT, "MIT", "own", "tree/LICENSE"),
    "tree/a.py": ("print(1)", "MIT", "inherited", "tree/LICENSE"),
    "tree/deep/er/b.py": (None, "MIT", "inherited", "tree/LICENSE"),
    "tree//./c.py": ("", "MIT", "inherited", "tree/LICENSE"),
    "tree/license.py": (
        "def check_license(user): return user.has_permission",
        "MIT",
        "inherited",
        "tree/LICENSE",
    ),
    "tree/gpl.py": (GPL_HEADER, "GPL-2.0", "own", "tree/gpl.py"),
    "tree/tag.c": (
        "// SPDX-License-Identifier: LGPL-3.0\nint x;",
        "LGPL-3.0",
        "own",
        "tree/tag.c",
    ),
    "tree/long.txt": (
        f"{generate_text(1, 100_000)}\nLicenced under CC BY-NC 4.0",
        "CC-BY-NC-4.0",
        "own",
        "tree/long.txt",
    ),
    "tree/lib/COPYING": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache-2.0",
        "own",
        "tree/lib/COPYING",
    ),
    "tree/lib/x/d.py": ("pass", "Apache-2.0", "inherited", "tree/lib/COPYING"),
    "tree/library/e.py": ("pass", "MIT", "inherited", "tree/LICENSE"),
    "tree/odd/LICENSE.md": (
        "Do as you please.",
        "NOASSERTION",
        "own",
        "tree/odd/LICENSE.md",
    ),
    "tree/odd/f.py": ("pass", "NOASSERTION", "inherited", "tree/odd/LICENSE.md"),
    "dual/LICENSE-MIT": (
        "Licensed under the MIT License.",
        "MIT",
        "own",
        "dual/LICENSE-MIT",
    ),
    "dual/LICENSE-ISC": (
        "Licensed under the ISC License.",
        "ISC",
        "own",
        "dual/LICENSE-ISC",
    ),
    "dual/g.py": ("pass", "ISC", "inherited", "dual/LICENSE-ISC"),
    "bare/h.py": ("pass", None, None, None),
    "bare/i.py": (
        "Copyright 2021 Some Holder. All rights reserved.",
        licenses.ALL_RIGHTS_RESERVED,
        "own",
        "bare/i.py",
    ),
    None: ("pass", None, None, None),
}
LONG_HEADER = "Copyright 2020 Some Holder\n" * 20 + licenses.NOTICES["MIT"][-1].replace(
    " ", "\n"
)
# Near-identical notices that differ by version or qualifier, plus one that spans many lines.
NOTICE_CASES = {
    "SPDX-License-Identifier: LGPL-2.1": "LGPL-2.1",
    "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
    "SPDX-License-Identifier: Apache-1.1": "NOASSERTION",
    "SPDX-License-Identifier: Zlib": "NOASSERTION",
    "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
    "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
    "Licensed under CC BY-ND 3.0.": "NOASSERTION",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    GPL_HEADER.replace("version 2", "version 4"): "NOASSERTION",
    GPL_HEADER.replace("GNU", "GNU Library"): "LGPL-2.0",
    LONG_HEADER: "MIT",
}
FILES |= {
    f"tree/{n}.c": (text, name, "own", f"tree/{n}.c")
    for n, (text, name) in enumerate(NOTICE_CASES.items())
}
UNKNOWN_LICENSE_TEXT = f"Made-up Licence\n\n{generate_text(2, 200)}\n\nIt suits works licensed under the Apache License, Version 2.0."
FILES["other/LICENSE"] = (UNKNOWN_LICENSE_TEXT, "NOASSERTION", "own", "other/LICENSE")


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(n, path, text) for n, (path, (text, *_)) in enumerate(FILES.items())]
    duplicate_rows = [(None, f"tree/crowd/{n % 300}.py", "pass") for n in range(600)]
    result = licenses.scan_licenses(
        with_conflicting_columns(table(spark, rows + duplicate_rows, FILE_SCHEMA))
    )
    return to_tuples(
        result.select("doc_id", "path", "license", "origin", "license_path")
    )


@pytest.mark.parametrize("path", FILES)
def test_file_uses_own_license_or_inherits_from_nearest_ancestor(scanned, path):
    assert [row[2:] for row in scanned if row[1] == path] == [FILES[path][1:]]


def test_preserves_duplicate_rows_with_null_ids(scanned):
    assert [row[2] for row in scanned if row[0] is None] == ["MIT"] * 600


def test_template_score_is_tfidf_cosine_similarity(spark):
    templates = table(
        spark,
        [("A", "red fox"), ("B", "red hen"), (None, "red"), ("C", None)],
        "license string, text string",
    )
    passages = table(
        spark, [(1, "Red fox, red!"), (2, "blue")], "passage bigint, text string"
    )
    repeated_tf = rare_idf = 1 + math.log(2)
    cosine = (repeated_tf + 2 * rare_idf**2) / math.sqrt(
        (repeated_tf**2 + 2 * rare_idf**2 + 1) * (1 + 2 * rare_idf**2)
    )
    assert_same_rows(
        licenses.match_templates(passages, templates, min_cosine=0.1),
        [(1, "A", cosine)],
    )


def test_identifies_system_license_files(spark):
    license_dir = Path("/usr/share/common-licenses")
    spdx_ids = {
        name: name
        for name in "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
    }
    spdx_ids |= {
        name: f"{name}.0" for name in "GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-3".split()
    }
    spdx_ids |= {"Artistic": "Artistic-1.0", "BSD": "BSD-3-Clause"}
    if not all((license_dir / name).exists() for name in spdx_ids):
        pytest.skip("This system has no folder of common licences.")
    rows = [
        (0, f"{name}/LICENSE", (license_dir / name).read_text()) for name in spdx_ids
    ]
    actual = licenses.scan_licenses(table(spark, rows, FILE_SCHEMA)).select(
        "path", "license"
    )
    assert_same_rows(
        actual, [(f"{name}/LICENSE", spdx_id) for name, spdx_id in spdx_ids.items()]
    )


def test_cosines_and_inheritance_match_brute_force_on_random_trees(spark):
    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def to_unit_vector(text):
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(4 / doc_freqs.get(term, 4)))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def detect_license(path, text):
        vector = to_unit_vector(text)
        cosines = {
            name: sum(
                vector.get(term, 0) * weight
                for term, weight in template_vectors[name].items()
            )
            for name in templates
        }
        name = max(cosines, key=cosines.get)
        fallback = ("NOASSERTION", None, path) if path.endswith("LICENSE") else None
        return (name, cosines[name], path) if cosines[name] >= 0.7 else fallback

    rng = random.Random(8)
    words = generate_text(1, 14).split()
    templates = {
        name: " ".join(["license", *rng.choices(words, k=9)]) for name in "ABCD"
    }
    doc_freqs = Counter(
        term for text in templates.values() for term in count_terms(text)
    )
    template_vectors = {name: to_unit_vector(text) for name, text in templates.items()}
    files = {}
    for _ in range(250):
        path = "/".join(
            [
                *rng.choices("abc", k=rng.randint(1, 4)),
                rng.choice(["LICENSE", *"tuvwxyz"]),
            ]
        )
        text = " ".join(
            [
                rng.choice(list(templates.values())),
                *rng.choices(words, k=rng.randrange(25)),
            ]
        )
        files[path] = text if rng.random() < 0.5 else "nothing"
    detected = {path: detect_license(path, text) for path, text in files.items()}
    expected = []
    for path in files:
        candidates = [
            detected[path],
            *[
                detected.get(f"{parent}/LICENSE")
                for parent in PurePosixPath(path).parents
            ],
        ]
        expected.append((path, *next(filter(None, candidates), [None] * 3)))

    files_df = table(spark, [(0, *file) for file in files.items()], FILE_SCHEMA)
    actual = licenses.scan_licenses(
        files_df, table(spark, list(templates.items()), "license string, text string")
    )
    assert_same_rows(
        actual.select("path", "license", "cosine", "license_path"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert licenses.scan_licenses(table(spark, [], FILE_SCHEMA)).count() == 0
