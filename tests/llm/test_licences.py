"""Tests for licence detection. All copyright holders in the notices are fictional."""

import re

import pytest

from plantbook.llm import queries
from plantbook.llm.licences import scan_licences
from tests.llm.support import documents, prose
from tests.support import get_physical_plan, records, values

BSD_HEADER = """/*
 * Copyright (c) 2019 Example Works, Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice and this list.\n"
BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice and this list.\n"
ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software must say so.\n"
ENDORSEMENT_CLAUSE = " * 4. No name may be used to endorse or promote products\n *    derived from this software.\n"
WARRANTY_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY. IN NO EVENT SHALL THE AUTHORS BE LIABLE.\n'
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy, to use it:\n#\n"
MIT_CONDITION = "# The above copyright notice and this permission notice shall be included in all copies.\n"
GNU = """This library is free software: you can redistribute it and/or modify it under the terms of the GNU {}General
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version. It comes WITHOUT ANY WARRANTY. See the GNU General Public License for more details."""
GPL_TEXT = """GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 Example Works.
Everyone is permitted to copy and distribute verbatim copies of this license document. You may combine it with a work
licensed under the GNU Affero General Public License. But first, please read <https://example.org/why-not-lgpl.html>."""
MPL_NOTICE = """This file is subject to the Mozilla Public License Version 1.1. You may obtain a copy of the License.
Portions created by Example Works are Copyright (C) 1998. All Rights Reserved."""
PYTHON_LICENCE_TEXT = """Example Works hereby grants Licensee a nonexclusive, royalty-free, world-wide license to reproduce, analyze,
test and use it, provided that "Copyright (c) 2001 Example Works; All Rights Reserved" is kept. GPL-compatible? Yes."""

COPYRIGHT_NOTICE = "Copyright 2001 Example Works. All rights reserved.\n\nAdditional copyrights may follow.\n\n"
USE_RESTRICTION_CLAUSE = " * 5. This software is not licensed for use on ships.\n"
BSD_GRANT = BSD_HEADER.partition("reserved.")[2]

NOTICES = {
    COPYRIGHT_NOTICE
    + BSD_GRANT
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + ENDORSEMENT_CLAUSE
    + WARRANTY_DISCLAIMER: (["BSD-3-Clause"], "permissive"),
    COPYRIGHT_NOTICE + MIT_GRANT + MIT_CONDITION: (["MIT"], "permissive"),
    COPYRIGHT_NOTICE
    + "The icons are under the MIT License.": (
        ["All-Rights-Reserved", "MIT"],
        "proprietary",
    ),
    BSD_HEADER
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + ENDORSEMENT_CLAUSE
    + USE_RESTRICTION_CLAUSE
    + WARRANTY_DISCLAIMER: (["BSD-Variant"], "unrecognised"),
    BSD_HEADER
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + USE_RESTRICTION_CLAUSE
    + WARRANTY_DISCLAIMER: (["BSD-Variant"], "unrecognised"),
    BSD_HEADER
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + ADVERTISING_CLAUSE
    + WARRANTY_DISCLAIMER: (["BSD-Variant"], "unrecognised"),
    "It was previously distributed under the GPL. Released under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    "Formerly licensed under the MIT License, it is now under the GPL.": (
        ["MIT", "GPL"],
        "copyleft",
    ),
    "License: MIT. If you link it with software that is licensed under the GPLv2, say so.": (
        ["MIT"],
        "permissive",
    ),
    GPL_TEXT: (["GPL-3.0"], "copyleft"),
    f"{GPL_TEXT}\n\n{GNU.format('Lesser ', '2.1')}": (
        ["GPL-3.0", "LGPL-2.1-or-later"],
        "copyleft",
    ),
    "Permission to use, copy, modify, and distribute this software and its documentation.": (
        ["HPND"],
        "permissive",
    ),
    MPL_NOTICE: (["MPL-1.1"], "copyleft"),
    PYTHON_LICENCE_TEXT: (["PSF-2.0"], "permissive"),
    "Apache License, Version 2.0\n\nHow to apply the Apache License to your work.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Text: CC BY. Photo: CC BY-NC 4.0": (["CC-BY", "CC-BY-NC-4.0"], "restricted"),
    "Copyright The Example Authors. All rights reserved. Released under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    BSD_HEADER
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + WARRANTY_DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    BSD_HEADER
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + ENDORSEMENT_CLAUSE
    + WARRANTY_DISCLAIMER: (["BSD-3-Clause"], "permissive"),
    BSD_HEADER
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + ADVERTISING_CLAUSE
    + ENDORSEMENT_CLAUSE: (["BSD-4-Clause"], "permissive"),
    (BSD_HEADER + BINARY_CLAUSE + SOURCE_CLAUSE).replace("All rights reserved.", ""): (
        [],
        "unrecognised",
    ),
    "MIT License\n\n© 2021 A. Nobody\n\n"
    + MIT_GRANT
    + MIT_CONDITION
    + WARRANTY_DISCLAIMER: (["MIT"], "permissive"),
    MIT_GRANT + WARRANTY_DISCLAIMER: (["MIT-0"], "permissive"),
    MIT_CONDITION + MIT_GRANT: ([], "unrecognised"),
    GNU.format("", "3"): (["GPL-3.0-or-later"], "copyleft"),
    GNU.format("Lesser ", "2.1"): (["LGPL-2.1-or-later"], "copyleft"),
    "Released under the AGPLv3.": (["AGPL-3.0"], "copyleft"),
    "// SPDX-License-Identifier: GPL-2.0+": (["GPL-2.0-or-later"], "copyleft"),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    "// SPDX-License-Identifier: BSD-3-Clause": (["BSD-3-Clause"], "permissive"),
    "This form is subject to the terms of the Mozilla Public\nLicence, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Shared under a Creative Commons Attribution-ShareAlike 3.0 licence.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Photo: CC BY-NC-ND 4.0": (["CC-BY-NC-ND-4.0"], "restricted"),
    "https://creativecommons.org/licenses/by/4.0/": (["CC-BY-4.0"], "permissive"),
    "Available under CC0 1.0.": (["CC0-1.0"], "public_domain"),
    "Code under the MIT license. Pictures: all rights\nreserved.": (
        ["MIT", "All-Rights-Reserved"],
        "proprietary",
    ),
    "TOUS DROITS RÉSERVÉS": (["All-Rights-Reserved"], "proprietary"),
    "This is not licensed under the GPL.": ([], "unrecognised"),
    "The MIT License is popular.": ([], "unrecognised"),
    "Wir kommen mit dem Zug. Seats are reserved.": ([], "none"),
}

SAMPLE_LINES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = records(
        scan_licences(documents(spark, list(enumerate(NOTICES)))).orderBy("doc_id")
    )
    return dict(zip(NOTICES, rows))


@pytest.mark.parametrize("notice", NOTICES, ids=range(len(NOTICES)))
def test_detects_licences_and_category(scanned, notice):
    assert (scanned[notice]["licences"], scanned[notice]["category"]) == NOTICES[
        notice
    ], scanned[notice]


def test_reports_out_of_order_sentences_as_unexplained(scanned):
    assert scanned[MIT_CONDITION + MIT_GRANT]["unexplained"] == [
        "MIT_CONDITION",
        "MIT_GRANT",
    ]
    assert (
        scanned[BSD_HEADER + SOURCE_CLAUSE + BINARY_CLAUSE + WARRANTY_DISCLAIMER][
            "unexplained"
        ]
        == []
    )


def test_detects_sample_licences_without_python_udfs_or_shuffle(spark, sample_folder):
    folder = sample_folder("sf0.1")
    texts = values(queries.read_table(spark, folder, "documents"), "doc_id", "text")
    expected = [
        (doc_id, sorted(name for line, name in SAMPLE_LINES.items() if line in text))
        for doc_id, text in texts
    ]
    result_df = queries.document_licences(spark, folder)
    assert values(result_df, "doc_id", "sort_array(licences)") == expected
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_repetitive_text_does_not_cause_stack_overflow(spark):
    rows = [
        (1, "License: MIT. " + "Without any warranty. " * 30_000),
        (2, "a copyright " + "c " * 90_000),
    ]
    assert values(scan_licences(documents(spark, rows)), "doc_id", "licences") == [
        (1, ["MIT"]),
        (2, []),
    ]


def test_handles_null_empty_long_and_duplicate_input(spark):
    long_sentence = (
        prose(1, 200_000).replace(".", "") + " licensed under the ISC license"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, long_sentence),
        (None, "License: MIT"),
        (None, "License: MIT"),
    ]
    actual = values(
        scan_licences(documents(spark, rows)), "doc_id", "licences", "category"
    )
    assert actual == [
        (1, [], "none"),
        (2, [], "none"),
        (3, ["ISC"], "permissive"),
        *[(None, ["MIT"], "permissive")] * 2,
    ]
    assert scan_licences(documents(spark, [])).count() == 0
