"""Tests for license detection. Notices and copyright holders are fictional; clauses come from the public licenses."""

import re

from sparkspread.llm.licenses import scan_licenses
from tests.llm.corpus import create_corpus_df, edge_case_documents, generate_text
from tests.support import values

BSD_GRANT = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice and this list.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NON_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
WARRANTY_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED "AS IS" AND ANY EXPRESS OR IMPLIED\nWARRANTIES OF ANY KIND ARE DISCLAIMED.'
MIT = """Copyright (c) 2020 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it.
The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
GPL_HEADER = """# This program is free software: you can redistribute it and/or modify it under the terms of the GNU
# {} Public License as published by the Free Software Foundation, either version {} of the License."""


def run_license_scan(spark, texts) -> dict:
    rows = values(
        scan_licenses(create_corpus_df(spark, "documents", enumerate(texts))),
        "doc_id",
        "licenses",
        "category",
    )
    return {
        text: (",".join(licenses), category)
        for text, (_, licenses, category) in zip(texts, rows, strict=True)
    }


def test_detects_licenses_across_notice_variants(spark):
    expected = {
        "Released under the MIT License.": ("MIT", "permissive"),
        "RELEASED\n // under   the mit licence": ("MIT", "permissive"),
        'Licensed under the Apache License, Version 2.0 (the "License").': (
            "Apache-2.0",
            "permissive",
        ),
        "// SPDX-License-Identifier: BSD-3-Clause": ("BSD-3-Clause", "permissive"),
        "This work is licensed under the GNU General Public License, version 3.": (
            "GPL-3.0",
            "copyleft",
        ),
        "License: GPLv2+": ("GPL-2.0", "copyleft"),
        "Distributed under the GPL.": ("GPL", "copyleft"),
        GPL_HEADER.format("Lesser General", "2.1"): ("LGPL-2.1", "weak-copyleft"),
        GPL_HEADER.format("Affero General", "3"): ("AGPL-3.0", "copyleft"),
        "This form is subject to the terms of the Mozilla Public License, v. 2.0.": (
            "MPL-2.0",
            "weak-copyleft",
        ),
        "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "restricted"),
        "Available under a Creative Commons Attribution-ShareAlike licence.": (
            "CC-BY-SA",
            "copyleft",
        ),
        "Published under CC BY 3.0": ("CC-BY-3.0", "permissive"),
        "Released under CC0.": ("CC0-1.0", "public-domain"),
        "Licensed under the GPL v3. Released under MIT. Released under MIT.": (
            "GPL-3.0,MIT",
            "copyleft",
        ),
        "© 2021 Example. All rights\nreserved.": ("", "reserved"),
        "This map is in the public domain.": ("", "public-domain"),
        "It is not licensed under the MIT License.": ("", "unknown"),
        "Licensed under the Apache License, Version 2.5.": ("", "unknown"),
        "Licensed under Mitchell's own terms.": ("", "unknown"),
        "She studied at MIT and lived near Apache Junction.": ("", "none"),
    }
    assert run_license_scan(spark, list(expected)) == expected


def test_full_license_text_requires_clauses_in_order(spark):
    extra_clause = " * 3. Redistribution for profit is forbidden.\n"
    expected = {
        MIT: ("MIT", "permissive"),
        f"All rights reserved. {BSD_GRANT}{BSD_SOURCE_CLAUSE}{BSD_BINARY_CLAUSE}{BSD_NON_ENDORSEMENT_CLAUSE}{WARRANTY_DISCLAIMER}": (
            "BSD-3-Clause",
            "permissive",
        ),
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + WARRANTY_DISCLAIMER: ("BSD-2-Clause", "permissive"),
        BSD_GRANT
        + BSD_BINARY_CLAUSE
        + BSD_SOURCE_CLAUSE
        + WARRANTY_DISCLAIMER: ("", "unknown"),
        BSD_GRANT + BSD_SOURCE_CLAUSE + WARRANTY_DISCLAIMER: ("", "unknown"),
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + extra_clause
        + WARRANTY_DISCLAIMER: ("", "unknown"),
        f"{generate_text(1, 50_000)}\n{MIT}\n{generate_text(2, 50)}": (
            "MIT",
            "permissive",
        ),
    }
    assert run_license_scan(spark, list(expected)) == expected


def test_scan_lists_sentences_in_order_without_python_udfs_or_shuffle(spark):
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", f"concat('{MIT} Ask for a licence.', id) AS text"
    )
    scanned_df = scan_licenses(docs_df)
    assert values(scanned_df, "sentences") == [
        (["copyright", "mit-grant", "mit-notice", "unknown"],)
    ]
    assert not re.search(
        "Python|Pandas|Arrow|Exchange",
        scanned_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_edge_case_documents_have_no_license(spark):
    rows = edge_case_documents(0)
    assert values(
        scan_licenses(create_corpus_df(spark, "documents", rows)).drop("doc_id")
    ) == [([], "none", [])] * len(rows)
    assert scan_licenses(create_corpus_df(spark, "documents")).collect() == []
