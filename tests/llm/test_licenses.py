import random
from itertools import pairwise

from tallypress.llm.license_rules import (
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LICENSE_CATEGORIES,
    LicenseRule,
)
from tallypress.llm.licenses import PROSE, scan_licenses
from tests.builders import to_multiset
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    index_by_doc_id,
    documents,
    no_documents,
    odd_documents,
)

# Standard license notices with fictional copyright holders.
BSD = """/* Copyright (c) 2020 Example Ltd
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. The name of the author may not be used to endorse or promote products
 *    derived from this software.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a\ncopy of this software. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
GPL = """# This program is free software: you can redistribute it and/or modify it under the terms of the
# GNU Lesser General Public License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.
#
# This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at the usual place."""
ALL_RIGHTS_RESERVED = "Copyright 2020 Example Ltd. All Rights Reserved."

CASES = {
    BSD: (["BSD-2-Clause"], "permissive", 0),
    BSD + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive", 0),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive", 0),
    MIT_NOTICE + MIT_GRANT: ([], "unknown", 2),
    GPL: (["LGPL-2.1-or-later"], "weak_copyleft", 0),
    "Released under the MIT Licence.": (["MIT"], "permissive", 0),
    "a | b |\nLicensed under CC BY-NC 4.0.\nc | d": (
        ["CC-BY-NC-4.0"],
        "noncommercial",
        0,
    ),
    "Available under the Creative Commons Attribution-ShareAlike License 3.0; see more.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
        0,
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
        0,
    ),
    "Licensed under GPLv2": (["GPL-2.0"], "copyleft", 0),
    "SPDX-License-Identifier: GPL-2.0+": (["GPL-2.0-or-later"], "copyleft", 0),
    "SPDX-License-Identifier: Apache-2.0 AND GPL-3.0-only": (
        ["Apache-2.0", "GPL-3.0"],
        "copyleft",
        0,
    ),
    "SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["MIT", "Apache-2.0"],
        "permissive",
        0,
    ),
    "/* SPDX-License-Identifier: (GPL-2.0-or-later OR MIT) */": (
        ["GPL-2.0-or-later", "MIT"],
        "permissive",
        0,
    ),
    "SPDX-License-Identifier: GPL-3.0 AND (MIT OR ISC)": (
        ["GPL-3.0", "MIT", "ISC"],
        "copyleft",
        0,
    ),
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": (
        ["Apache-2.0"],
        "permissive",
        0,
    ),
    "SPDX-License-Identifier: MIT AND LicenseRef-House": (["MIT"], "permissive", 1),
    f"{ALL_RIGHTS_RESERVED}\nLicensed under the MIT License.": (
        ["MIT"],
        "permissive",
        0,
    ),
    f"// {ALL_RIGHTS_RESERVED}\n// SPDX-License-Identifier: Apache-2.0": (
        ["Apache-2.0"],
        "permissive",
        0,
    ),
    f"{ALL_RIGHTS_RESERVED} A story. Its icons are under the MIT License.": (
        ["All-Rights-Reserved", "MIT"],
        "proprietary",
        0,
    ),
    "Licensed under the MIT License for non-commercial use only.": ([], "unknown", 1),
    "Licensed under the MIT License to members of the club.": ([], "unknown", 1),
    "Licensed under the Apache License 2.0 with Commons Clause.": ([], "unknown", 1),
    "It cannot be licensed under the MIT License.": ([], "unknown", 1),
    "It isn't licensed under the MIT License.": ([], "unknown", 1),
    "No part of this work is released into the public domain.": ([], "unknown", 1),
    "This work is released into the public domain.": (
        ["Public-Domain"],
        "public_domain",
        0,
    ),
    "CC BY-NC 4.0": (["CC-BY-NC-4.0"], "noncommercial", 0),
    "Except where otherwise noted, it is under a Creative Commons Attribution 4.0 International license.": (
        ["CC-BY-4.0"],
        "permissive",
        0,
    ),
    "// Licensed under the MIT License\nint main;": (["MIT"], "permissive", 0),
    APACHE: (["Apache-2.0"], "permissive", 0),
    "The code is under the MIT License and the pictures under CC BY-NC 4.0.": (
        [],
        "unknown",
        1,
    ),
    "Licensed under the Apache License, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
        0,
    ),
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
        0,
    ),
    "// SPDX-License-Identifier: MIT\nint main;": (["MIT"], "permissive", 0),
    "Released under the MIT License. Text. All rights reserved.": (
        ["MIT", "All-Rights-Reserved"],
        "proprietary",
        0,
    ),
    "This is not licensed under the MIT License.": ([], "unknown", 1),
    "Their driving licence had run out.": ([], "unknown", 1),
    "Copyright 2020 Example Ltd": ([], "none", 0),
    "Er kam mit dem Rad.": ([], "none", 0),
    f"{LONG_TEXT}\nAll rights reserved.": (["All-Rights-Reserved"], "proprietary", 0),
}


def test_detects_licenses_from_sentence_sequences(spark):
    actual = index_by_doc_id(
        scan_licenses(documents(spark, list(CASES))), "licenses", "terms", "n_unmatched"
    )
    assert actual == dict(enumerate(CASES.values()))


def reference_match_licenses(sentence_ids: list[str]) -> tuple[list[str], int]:
    def find_match_end(pattern: list[str], position: int) -> int | None:
        if not pattern:
            return position
        is_match = position < len(tokens) and tokens[position] in pattern[0].rstrip(
            "?"
        ).split("|")
        match_end = find_match_end(pattern[1:], position + 1) if is_match else None
        return (
            find_match_end(pattern[1:], position)
            if match_end is None and pattern[0].endswith("?")
            else match_end
        )

    tokens = list(sentence_ids)
    for rule in LICENSE_RULES:
        for start in range(len(sentence_ids)):
            if (end := find_match_end(rule.sentences.split(), start)) is not None:
                tokens[start:end] = [rule]
    licenses = [token.license for token in tokens if isinstance(token, LicenseRule)]
    return list(dict.fromkeys(licenses)), len(tokens) - len(licenses) - tokens.count(
        "prose"
    )


def test_random_sentence_sequences_match_python_reference(spark):
    sentences = {
        "mit_grant": MIT_GRANT,
        "mit_notice": MIT_NOTICE,
        "mit_warranty": "The software is provided as is, without warranty of any kind. ",
        "no_liability": "In no event shall the authors be liable. ",
        "rights_reserved": "All rights reserved. ",
        "under_GPL-3.0": "Licensed under GPLv3. ",
        "gnu_warranty": "It is distributed in the hope that it will be useful, but without any warranty. ",
        "unknown": "Their licence had run out. ",
        "prose": "The river was quiet. ",
    }
    rng = random.Random(1)
    sequences = [rng.choices(list(sentences), k=rng.randrange(9)) for _ in range(1000)]
    expected = {}
    for doc_id, sequence in enumerate(sequences):
        matcher_input = [
            name
            for previous, name in pairwise(["", *sequence])
            if name != "prose" or previous == "rights_reserved"
        ]
        expected[doc_id] = [
            name for name in sequence if name != "prose"
        ], *reference_match_licenses(matcher_input)
    scanned_df = scan_licenses(
        documents(
            spark, ["".join(map(sentences.get, sequence)) for sequence in sequences]
        )
    )
    assert (
        index_by_doc_id(scanned_df, "sentence_ids", "licenses", "n_unmatched")
        == expected
    )


def test_supports_custom_sentence_patterns_and_rules(spark):
    sentence_patterns = [
        ("grant", "house license applies"),
        ("limit", "no redistribution"),
    ]
    rules = [
        LicenseRule("House-Strict", "proprietary", "grant unknown? limit"),
        LicenseRule("House", "permissive", "grant"),
    ]
    docs_df = documents(
        spark,
        [
            "The house licence applies.",
            "The house license applies! No warranty. No redistribution.",
        ],
    )
    assert index_by_doc_id(
        scan_licenses(docs_df, sentences=sentence_patterns, rules=rules),
        "licenses",
        "sentence_ids",
    ) == {
        0: (["House"], ["grant"]),
        1: (["House-Strict"], ["grant", "unknown", "limit"]),
    }


def test_rules_reference_only_known_sentence_ids_and_categories():
    referenced_ids = {
        name
        for rule in LICENSE_RULES
        for element in rule.sentences.split()
        for name in element.rstrip("?").split("|")
    }
    assert referenced_ids <= {PROSE, *dict(SENTENCE_PATTERNS)} and {
        rule.terms for rule in LICENSE_RULES
    } == set(LICENSE_CATEGORIES)


def test_scan_licenses_handles_edge_case_rows(spark):
    scanned_df = scan_licenses(odd_documents(spark))
    assert to_multiset(scanned_df, "doc_id", "terms", "_sequence") == to_multiset(
        [(row[0], "none", "_sequence") for row in EDGE_CASE_ROWS]
    )
    assert scan_licenses(no_documents(spark)).collect() == []
