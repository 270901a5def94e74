"""Tests for license detection. Notices use standard license wording with fictional copyright holders."""

import pytest

from feedgauge.llm.licenses import LicenseRule, scan_licenses
from tests.llm.corpus import documents, generate_text

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:\n"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice, and this list.\n"
BSD_BINARY = " * 2. Redistributions in binary form must reproduce the above copyright notice in the documentation.\n"
BSD_ENDORSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.\n"""
BSD_HEADER = "/* Copyright (c) 2020 Example Inc. All rights reserved.\n *\n"
MIT = """Permission is hereby granted, free of charge, to any person obtaining
a copy of this software, to deal in it without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies."""
GPL = """# This program is free software; you can redistribute it and/or modify it under the terms of the
# GNU General Public License as published by the Free Software Foundation; either version 2 of the
# License, or (at your option) any later version."""
BSD_ADVERTISE = """ * 3. All advertising materials mentioning features or use of this software must display the
 *    following acknowledgement: This product includes software developed by Example.\n"""
AS_IS = '\n\nTHE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""
ISC_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies."
ZLIB = """Copyright (c) 2020 Example. All rights reserved. This software is provided 'as-is', without any express or
implied warranty. Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original."""
BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
to use it, all subject to the following:

The copyright notices in the Software and this entire statement must be included in all copies."""

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    ("LICENCED UNDER THE APACHE LICENCE,\nVERSION 2.0", ["Apache-2.0"], "permissive"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "© 2021 Example. All rights reserved.",
        ["LicenseRef-All-Rights-Reserved"],
        "reserved",
    ),
    (
        "// SPDX-License-Identifier: LGPL-2.1-or-later",
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    ("Distributed under GPLv3+.", ["GPL-3.0-or-later"], "copyleft"),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "Licensed under the MIT license or the Apache License 2.0.",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "Released under the MIT License. Photos are licensed under CC BY-ND 4.0.",
        ["CC-BY-ND-4.0", "MIT"],
        "restricted",
    ),
    ("Released under the MIT License. " * 3, ["MIT"], "permissive"),
    (BSD_HEADER + BSD_GRANT + BSD_SOURCE + BSD_BINARY, ["BSD-2-Clause"], "permissive"),
    (
        BSD_HEADER + BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_ENDORSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_BINARY + BSD_SOURCE, [], "unknown"),
    (
        BSD_HEADER + BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_ADVERTISE + BSD_ENDORSE,
        ["BSD-4-Clause"],
        "permissive",
    ),
    (MIT, ["MIT"], "permissive"),
    (MIT + AS_IS, ["MIT"], "permissive"),
    (MIT.partition(", subject")[0] + AS_IS, ["MIT-0"], "permissive"),
    ("SPDX-License-Identifier: MIT-0", ["MIT-0"], "permissive"),
    (ISC_GRANT + ISC_NOTICE + AS_IS, ["ISC"], "permissive"),
    (ISC_GRANT + AS_IS, ["0BSD"], "permissive"),
    (ZLIB, ["Zlib"], "permissive"),
    (BOOST, ["BSL-1.0"], "permissive"),
    (
        "Distributed under the Boost Software License, Version 1.0.",
        ["BSL-1.0"],
        "permissive",
    ),
    (
        "This program is made available under the terms of the Eclipse Public License v1.0.",
        ["EPL-1.0"],
        "copyleft",
    ),
    (
        "The contents of this file are subject to the Mozilla Public License Version 1.1.",
        ["MPL-1.1"],
        "copyleft",
    ),
    (
        "Use of this software is governed by the Business Source License 1.1.",
        ["BUSL-1.1"],
        "restricted",
    ),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    ("This page is not licensed under the MIT License.", [], "unknown"),
    ("The MIT License is short.", [], "unknown"),
    (
        f"{generate_text(1, 50_000)}\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    (generate_text(2), [], "none"),
    ("", [], "none"),
    (None, [], "none"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    return (
        scan_licenses(documents(spark, enumerate(text for text, _, _ in CASES)))
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_license_notices(scanned, number):
    assert (scanned[number].licenses, scanned[number].terms) == CASES[number][1:]


def test_sentence_ids_preserve_text_order(spark):
    text = f"{BSD_HEADER}{BSD_GRANT}Plain words. {BSD_SOURCE}Ask us about a licence."
    sentence_ids = scan_licenses(documents(spark, [(1, text)])).first().sentence_ids
    assert sentence_ids == [
        "COPYRIGHT",
        "RESERVED",
        "BSD-GRANT",
        "BSD-SOURCE",
        "UNKNOWN",
    ]


def test_supports_custom_sentence_patterns_and_rules(spark):
    sentence_patterns = {
        "STAFF": " licensed to staff ",
        "NO-RESALE": " no permission to resell ",
    }
    docs = documents(spark, [(1, "Licensed to staff. No permission to resell!")])
    row = scan_licenses(
        docs,
        sentence_patterns,
        [LicenseRule("House-1", "restricted", "STAFF NO-RESALE ")],
    ).first()
    assert (row.licenses, row.terms) == (["House-1"], "restricted")
