"""Test license detection. All copyright holders are fictional."""

import textwrap
from importlib.resources import files
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickwake.llm import queries
from clickwake.llm.known_licenses import (
    ALL_RIGHTS_RESERVED,
    load_known_licenses,
    read_license_texts,
)
from clickwake.llm.licenses import canonicalize_text, scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, read_documents
from tests.support import collect_sorted_rows

LICENSE_TEXTS_DIR = files("clickwake.llm") / "license_texts"
MIT, BSD, MPL = (
    (LICENSE_TEXTS_DIR / f"{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause", "MPL-2.0")
)
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def test_matches_reformatted_but_not_reworded_licenses(documents):
    mit_variant = (
        MIT.replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace(" and this", " & this")
    )
    cases = {
        MIT: ("MIT", "text"),
        f"The MIT License (MIT)\r\n\r\nCopyright © 2021 Ada Example\r\n\r\n{MIT.upper()}": (
            "MIT",
            "text",
        ),
        textwrap.indent(textwrap.fill(mit_variant, 31), " * "): ("MIT", "text"),
        f"Copyright (c) 1999, Example Ltd\nAll rights reserved.\n\n{BSD.replace('1.', '*')}": (
            "BSD-3-Clause",
            "text",
        ),
        f"{textwrap.indent(MPL, '// ')}\nint main() {{}}": ("MPL-2.0", "paragraph"),
        f"{generate_text(1)}\n# SPDX-License-Identifier: Apache-2.0\n{generate_text(2)}": (
            "Apache-2.0",
            "line",
        ),
        f"{generate_text(1, 100_000)}\nReleased under the MIT licence": ("MIT", "line"),
        "ALL RIGHTS RESERVED": (ALL_RIGHTS_RESERVED, "text"),
        MIT.replace("hereby granted", "hereby not granted"): (None, None),
        MIT[:-30]: (None, None),
        "This is not released under the MIT License.": (None, None),
        "Copyright 2020 Ada Example": (None, None),
    }
    result = collect_sorted_rows(scan_licenses(documents(enumerate(cases))))
    assert [(row.license, row.scope) for row in result] == list(cases.values())
    assert len({row.canonical_sha256 for row in result[:3]}) == 1


def test_allows_custom_copyright_holder_but_not_modified_terms(documents):
    bsd_with_holder = BSD.replace(
        "the copyright holder nor", "Example Ltd. nor"
    ).replace("THE COPYRIGHT HOLDERS", "EXAMPLE LTD")
    cases = {
        f"Copyright (c) 2011, Example Ltd\nAll rights reserved.\n\n{bsd_with_holder}": "BSD-3-Clause",
        bsd_with_holder.replace(
            "THE COPYRIGHT HOLDER OR CONTRIBUTORS", "ADA EXAMPLE"
        ): "BSD-3-Clause",
        f"Copyright Example Foundation and others\n\n{MIT}": "MIT",
        f"{MIT}\nCopyright holders forbid any sale.": None,
        bsd_with_holder.replace("IN NO EVENT", "IN ANY EVENT"): None,
        bsd_with_holder.replace("Example Ltd.", generate_text(1, 40)): None,
    }
    assert [
        row.license
        for row in collect_sorted_rows(scan_licenses(documents(enumerate(cases))))
    ] == list(cases.values())


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="the system ships no licence texts"
)
def test_matches_long_licenses_by_digest_with_or_without_appendix(documents):
    spdx_ids = {
        name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")
    } | {"Artistic": "Artistic-1.0-Perl"}
    spdx_ids |= {
        name: f"{name}.0-only"
        for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    spdx_ids |= {name: f"{name}-only" for name in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1")}
    full_texts = {
        (SYSTEM_LICENSES_DIR / filename).read_text(): spdx_id
        for filename, spdx_id in spdx_ids.items()
    }
    cases = full_texts | {
        text.partition("END OF TERMS AND CONDITIONS")[0].upper(): spdx_id
        for text, spdx_id in full_texts.items()
    }
    result = collect_sorted_rows(scan_licenses(documents(enumerate(cases))))
    assert [(row.license, row.scope) for row in result] == [
        (spdx_id, "text") for spdx_id in cases.values()
    ]


def test_accepts_catalog_of_text_files_or_digests(spark, documents, tmp_path):
    (tmp_path / "Example-1.0.txt").write_text(
        "Use this freely,\nbut on Mondays only.\n"
    )
    df = documents(
        [(1, "USE THIS FREELY - but on mondays only"), (2, "Use this freely")]
    )
    result_df = scan_licenses(df, read_license_texts(spark, str(tmp_path)))
    assert collect_sorted_rows(result_df.select("doc_id", "license")) == [
        (1, "Example-1.0"),
        (2, None),
    ]
    assert collect_sorted_rows(
        scan_licenses(df, result_df.select("license", "canonical_sha256"))
    ) == collect_sorted_rows(result_df)


def test_known_licenses_have_unique_canonical_texts(spark):
    digest = F.coalesce("canonical_sha256", F.sha2(canonicalize_text("text"), 256))
    license_counts_df = (
        load_known_licenses(spark)
        .groupBy(digest)
        .agg(F.count_distinct("license").alias("names"))
    )
    assert license_counts_df.filter("names > 1").collect() == []


def test_edge_cases_with_custom_catalog(spark, documents, monkeypatch):
    monkeypatch.setattr("clickwake.llm.licenses._MOST_DIGESTS_BROADCAST", 0)
    catalog_rows = [
        ("B", "one"),
        ("A", "ONE!"),
        ("C", "two words"),
        ("blank", "..."),
        ("missing", None),
        (None, "x" * 5_000),
    ]
    rows = [*EDGE_CASE_ROWS, (99, "Two words\nOne")]
    result = collect_sorted_rows(
        scan_licenses(
            documents(rows),
            spark.createDataFrame(catalog_rows, "license string, text string"),
        )
    )
    assert (len(result), sum(row.copies for row in result)) == (
        len(set(rows)),
        len(rows),
    )
    matches = [
        (row.doc_id, row.license, row.licenses) for row in result if row.licenses
    ]
    assert matches == [
        (1, "A", ["A"]),
        (2, "C", ["C"]),
        (99, "A", ["A", "C"]),
        (None, "A", ["A"]),
    ]


def test_empty_input(documents):
    assert scan_licenses(documents([])).collect() == []


def test_query_finds_license_notices_in_sample_data(spark, sample_data):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }

    def normalize_line(line):
        return "".join(filter(str.isalnum, line.lower()))

    def find_declared_licenses(text):
        lines = set(map(normalize_line, text.splitlines()))
        return ",".join(
            sorted(
                name
                for notice, name in notices.items()
                if normalize_line(notice) in lines
            )
        )

    expected = sorted(
        (doc_id, find_declared_licenses(text))
        for doc_id, text in read_documents(sample_data)
    )
    assert (
        collect_sorted_rows(
            queries.license_findings(spark, sample_data).select("doc_id", "licenses")
        )
        == expected
    )
    assert {names for _, names in expected} >= set(notices.values())
