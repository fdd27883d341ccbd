"""Detect the license that applies to each file in a collection of source trees.

License notices found anywhere in a file, as well as full license files, are matched against templates by cosine
similarity of sparse TF-IDF vectors. A file that declares no license inherits one from the nearest ancestor directory
containing a license file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_remove,
    array_size,
    array_union,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    first,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tocsin.llm.groups import BROADCAST_ROWS, salted_join_totals
from tocsin.sources import store

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
UNKNOWN_LICENSE = "NOASSERTION"
SPDX_TAG = "SPDX-License-Identifier:"

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[\w.-]+)?(\.(txt|md|rst|lesser))?$"
)
NOTICE_KEYWORD_PATTERN = r"(?i:licen[cs]|copyright|rights reserved|permission|redistribut|public domain|creative commons|\bcc[ -]?(by|0))"
# Licenses in a family may differ in little more than a version or qualifier, yet grant very different rights.
VERSION_PATTERN = r"(?i)(?:\b(?:version|v)\W*|\p{L}-|gplv|\b(?=\d\.\d|\d.clause))(\d(?:\.[1-9]\d*)?)(?:\.0)?(?!\d)"
QUALIFIER_PATTERNS = [
    r"\bnc\b|non.?commercial",
    r"\bnd\b|no.?deriv",
    r"\bsa\b|share.?alike",
    r"\blgpl|(lesser|library)\W+general",
    r"\bagpl|affero",
]

# The conditions and disclaimer shared by the BSD licenses, plus the BSD-3-Clause non-endorsement clause.
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
BSD_DISCLAIMER = (
    "This software is provided by the copyright holders and contributors as is and any express or implied warranties, "
    "including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, "
    "incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of "
    "substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any "
    "theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising "
    "in any way out of the use of this software, even if advised of the possibility of such damage."
)
# The name, version and date in the title of each GNU license.
GNU_TITLES = {
    "AGPL-3.0": ("Affero General Public", "3", "19 November 2007"),
    "GFDL-1.2": ("Free Documentation", "1.2", "November 2002"),
    "GFDL-1.3": ("Free Documentation", "1.3", "3 November 2008"),
    "GPL-1.0": ("General Public", "1", "February 1989"),
    "GPL-2.0": ("General Public", "2", "June 1991"),
    "GPL-3.0": ("General Public", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public", "3", "29 June 2007"),
}
# Full names of the Creative Commons licenses, keyed by abbreviation.
CREATIVE_COMMONS_TITLES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
# Standard notices, titles and (where short) full texts of common licenses, keyed by SPDX identifier.
NOTICES = {
    **{
        identifier: [
            f"Licensed under the GNU {name} License, version {version}.",
            f"GNU {name} License, Version {version}, {date}",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{name} License as published by the Free Software Foundation, either version {version} of the License, or "
            "(at your option) any later version.",
        ]
        for identifier, (name, version, date) in GNU_TITLES.items()
    },
    **{
        f"CC-{abbrev}-4.0": [
            f"Licensed under CC {abbrev} 4.0.",
            f"Creative Commons {name} 4.0 International License.",
        ]
        for abbrev, name in CREATIVE_COMMONS_TITLES.items()
    },
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License, Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at. Unless required by applicable law or "
        "agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, without "
        "warranties or conditions of any kind, either express or implied.",
    ],
    "Artistic-1.0": ["The Artistic License"],
    "Artistic-2.0": ["The Artistic License 2.0"],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        f"{BSD_CONDITIONS} {BSD_DISCLAIMER}",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        BSD_ENDORSEMENT,
        f"{BSD_CONDITIONS} {BSD_ENDORSEMENT} {BSD_DISCLAIMER}",
    ],
    "CC0-1.0": [
        "Dedicated to the public domain under CC0 1.0 Universal.",
        "CC0 1.0 Universal",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MIT": [
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ],
    "MPL-1.1": [
        "Licensed under the Mozilla Public License, version 1.1.",
        "Mozilla Public License, Version 1.1",
    ],
    "MPL-2.0": [
        "Mozilla Public License, Version 2.0",
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
}


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Build (license, text) templates from NOTICES, each license's SPDX tag, and a bare tag for unknown licenses."""
    templates = [
        (name, text)
        for name, notices in NOTICES.items()
        for text in [*notices, f"{SPDX_TAG} {name}"]
    ]
    names, texts = [
        lit(list(column))
        for column in zip(*templates, (UNKNOWN_LICENSE, SPDX_TAG), strict=True)
    ]
    return spark.range(1, numPartitions=1).select(
        inline(arrays_zip(names, texts)).alias("license", "text")
    )


def extract_license_variant(text_col: str) -> Column:
    """Hash the first version number in the text together with a match flag for each of QUALIFIER_PATTERNS."""
    return F.hash(
        regexp_extract(text_col, VERSION_PATTERN, 1),
        *[col(text_col).rlike(f"(?i){pattern}") for pattern in QUALIFIER_PATTERNS],
    )


def match_priority(license_id: Column, cosine: Column) -> Column:
    """Build a sort key where lowest is best: known licenses, then unknown ones, then a bare "All rights reserved"."""
    rank = (
        when(license_id == ALL_RIGHTS_RESERVED, 2)
        .when(license_id == UNKNOWN_LICENSE, 1)
        .otherwise(0)
    )
    return struct(
        rank.alias("rank"),
        (-coalesce(cosine, lit(0.0))).alias("distance"),
        license_id.alias("license"),
    )


def term_frequencies(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the sublinear ``frequency`` of each ``term``, a hashed unigram or bigram of words and version numbers."""
    normalized_text = replace(lower("text"), lit("licence"), lit("license"))
    words = texts.select(
        *keys,
        regexp_extract_all(normalized_text, lit(r"\p{L}+|\d+(?:\.\d+)*+"), 0).alias(
            "words"
        ),
    )
    next_words = F.slice("words", 2, size("words"))
    bigrams = array_compact(
        zip_with(
            "words",
            next_words,
            lambda word, next_word: concat(word, lit(" "), next_word),
        )
    )
    return (
        words.select(*keys, explode(concat("words", bigrams)).alias("term"))
        .groupBy(*keys, xxhash64("term").alias("term"))
        .agg((1 + log(count("*"))).alias("frequency"))
    )


def match_templates(
    passages: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best ``license`` and ``cosine`` for each ``passage`` whose ``text`` scores at least ``min_cosine``.

    IDF is computed over the licenses, so terms that distinguish them carry the most weight and a match is independent
    of the rest of the input. Out-of-vocabulary terms get the same IDF as terms found in every license: they lower the
    score, but a copyright holder's name cannot dominate it. A passage that only matches templates of a different
    variant (see ``extract_license_variant``) is reported as an unknown license, NOASSERTION.
    """
    templates = (
        templates.select("license", "text")
        .dropna()
        .distinct()
        .withColumn("template", xxhash64("text"))
    )
    n_licenses = templates.select("license").distinct().count()
    keys = ["license", "template", "known_edition"]
    template_terms = term_frequencies(
        templates.withColumn("known_edition", extract_license_variant("text")), keys
    )
    idf = template_terms.groupBy("term").agg(
        (1 + log(n_licenses / count_distinct("license"))).alias("rarity")
    )
    weight = col("frequency") * coalesce("rarity", lit(1.0))
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("license", "template")))
    postings = (
        template_terms.join(idf, "term")
        .select("term", "rarity", *keys, (weight / norm).alias("unit"))
        .checkpoint()
    )
    idf = postings.select("term", "rarity").distinct()
    template_vectors = postings.drop("rarity")
    if postings.count() <= BROADCAST_ROWS:
        idf = broadcast(idf)
        template_vectors = broadcast(template_vectors)

    passage_terms = term_frequencies(
        passages.withColumn("edition", extract_license_variant("text")),
        ["passage", "edition"],
    )
    known_terms = collect_list(
        when(col("rarity").isNotNull(), struct("term", "weight"))
    )
    license_id = when(col("edition") == col("known_edition"), col("license")).otherwise(
        UNKNOWN_LICENSE
    )
    best_match = F.min(match_priority(license_id, col("cosine")))
    return (
        passage_terms.join(idf, "term", "left")
        .withColumn("weight", weight)
        .groupBy("passage", "edition")
        .agg(sqrt(F.sum(F.pow("weight", 2))).alias("norm"), known_terms.alias("terms"))
        .select("passage", "edition", "norm", inline("terms"))
        .join(template_vectors, "term")
        .groupBy("passage", "edition", *keys)
        .agg(
            F.round(F.sum(col("weight") * col("unit") / col("norm")), 9).alias("cosine")
        )
        .filter(col("cosine") >= min_cosine)
        .groupBy("passage")
        .agg(
            best_match["license"].alias("license"),
            (-best_match["distance"]).alias("cosine"),
        )
    )


def detect_declared_licenses(
    files: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best ``license`` and ``cosine``, by ``match_priority``, for each ``file`` that declares a license.

    Each line containing a notice keyword is a candidate passage. So is the header from the first such line to the end
    of its paragraph, with and without leading copyright lines. License files are also matched in full, but their line
    and header candidates stop at the first paragraph that mentions a license: that paragraph is the title, and later
    ones may refer to other licenses.
    """
    should_scan = col("is_license_file") | col("text").rlike(NOTICE_KEYWORD_PATTERN)
    candidate_files = (
        files.filter(should_scan).select("file", "is_license_file", "text").checkpoint()
    )
    paragraphs = col("paragraphs")
    title_pos = array_position(
        transform(paragraphs, lambda paragraph: paragraph.rlike("(?i)licen[cs]")), True
    ).cast("int")
    candidate_paragraphs = when(
        col("is_license_file") & (title_pos > 0), F.slice(paragraphs, 1, title_pos)
    ).otherwise(paragraphs)
    keyword_lines = F.filter(
        split("paragraph", r"\r?\n"), lambda line: line.rlike(NOTICE_KEYWORD_PATTERN)
    )
    anchors = ["(?m)^", "(?m)^(?!.*(?i:copyright))"]
    headers = [
        regexp_extract("paragraph", f"{anchor}.*?{NOTICE_KEYWORD_PATTERN}(?s).*", 0)
        for anchor in anchors
    ]
    headers.append(regexp_extract("paragraph", SPDX_TAG, 0))
    passages = (
        candidate_files.withColumn("paragraphs", split("text", r"\n[^\p{L}\d\n]*\n"))
        .select("file", explode(candidate_paragraphs).alias("paragraph"))
        .filter(col("paragraph").rlike(NOTICE_KEYWORD_PATTERN))
        .select(
            "file",
            explode(array_remove(array_union(keyword_lines, array(headers)), "")).alias(
                "text"
            ),
        )
        .unionByName(
            candidate_files.filter(col("is_license_file")).select("file", "text")
        )
        .groupBy("file", xxhash64("text").alias("passage"))
        .agg(first("text").alias("text"))
        .checkpoint()
    )

    # The same notice appears in many files, so deduplicate passages to score each only once.
    unique_passages = passages.groupBy("passage").agg(
        first("text").alias("text"), count("*").alias("n_rows")
    )
    matches = unique_passages.drop("text").join(
        match_templates(unique_passages, templates, min_cosine), "passage", "left"
    )
    best_match = F.min(match_priority(col("license"), col("cosine")))
    return (
        salted_join_totals(
            passages.drop("text"),
            matches,
            ["passage"],
            by="file",
            wanted=col("license").isNotNull(),
        )
        .groupBy("file")
        .agg(
            best_match["license"].alias("license"),
            (-best_match["distance"]).alias("cosine"),
        )
    )


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.7
) -> DataFrame:
    """Resolve the ``license``, ``cosine`` and ``license_path`` for each row of ``files`` (doc_id, path, text).

    ``origin`` is ``own`` or ``inherited``; all four columns are null when no license applies. A license file that
    matches no template propagates NOASSERTION to its subtree, because its terms override those of ancestor
    directories. Ties are broken alphabetically by license and path.

    Texts are never truncated. A null or empty text declares no license, and a file without a path inherits none.
    Duplicate rows and rows with null ids are preserved, other columns are ignored, and empty input returns no rows.
    Paths are slash-separated and should start with the name of their source tree. ``templates`` (license, text)
    replaces the built-in templates and may contain full license texts.
    """
    spark = files.sparkSession
    store.ensure_checkpoint_dir(spark)
    path_parts = array_remove(array_remove(split("path", "/"), ""), ".")
    keyed_files = files.select(
        "doc_id",
        "path",
        "text",
        xxhash64("doc_id", "path", "text").alias("file"),
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias(
            "directory"
        ),
        col("path").rlike(LICENSE_FILE_PATTERN).alias("is_license_file"),
    )
    declared_licenses = detect_declared_licenses(
        keyed_files,
        build_standard_templates(spark) if templates is None else templates,
        min_cosine,
    )
    own_license = coalesce("license", when(col("is_license_file"), UNKNOWN_LICENSE))
    own_match = when(
        own_license.isNotNull(), struct(own_license.alias("license"), "cosine", "path")
    )
    file_licenses = (
        keyed_files.drop("text")
        .join(declared_licenses, "file", "left")
        .withColumn("own", own_match)
        .checkpoint()
    )

    ranked_match = struct(match_priority(col("own.license"), col("own.cosine")), "own")
    directory_licenses = (
        file_licenses.filter(col("is_license_file"))
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.min(ranked_match)["own"].alias("inherited"))
    )
    ancestors = (
        file_licenses.groupBy("directory")
        .agg(count("*").alias("n_files"))
        .withColumn("depth", explode(sequence(lit(0), array_size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, col("depth")))
    )
    ancestor_totals = (
        ancestors.groupBy("ancestor")
        .agg(count("*").alias("n_rows"))
        .join(directory_licenses, "ancestor", "left")
    )
    has_inherited_license = col("inherited").isNotNull()
    inherited_licenses = (
        salted_join_totals(
            ancestors,
            ancestor_totals,
            ["ancestor"],
            by="directory",
            wanted=has_inherited_license,
            how="left",
        )
        .groupBy("directory", col("n_files").alias("n_rows"))
        .agg(
            max_by("inherited", when(has_inherited_license, col("depth"))).alias(
                "inherited"
            )
        )
    )

    effective_license = coalesce("own", "inherited")
    return salted_join_totals(
        file_licenses, inherited_licenses, ["directory"], by="file", how="left"
    ).select(
        "doc_id",
        "path",
        effective_license["license"].alias("license"),
        effective_license["cosine"].alias("cosine"),
        when(col("own").isNotNull(), "own")
        .when(has_inherited_license, "inherited")
        .alias("origin"),
        effective_license["path"].alias("license_path"),
    )
