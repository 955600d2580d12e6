"""The default set of recognised licence texts and notices, keyed by SPDX identifier."""

from importlib.resources import files
from itertools import product

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Common aliases for each licence. One-line notices are generated from a subject, a verb and an alias.
_LICENSE_ALIASES = {
    "MIT": ["MIT"],
    "ISC": ["ISC"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD"],
    "Apache-2.0": ["Apache 2.0", "Apache License 2.0", "Apache License, Version 2.0"],
    "MPL-2.0": [
        "MPL 2.0",
        "Mozilla Public License 2.0",
        "Mozilla Public License, version 2.0",
    ],
    "GPL-2.0-only": ["GPLv2", "GNU GPL v2", "GNU General Public License, version 2"],
    "GPL-3.0-only": ["GPLv3", "GNU GPL v3", "GNU General Public License, version 3"],
    "LGPL-3.0-only": ["LGPLv3", "GNU Lesser General Public License, version 3"],
    "AGPL-3.0-only": ["AGPLv3", "GNU Affero General Public License, version 3"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ],
}
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_NOTICE_ARTICLES = ("", "the", "a", "the terms of the")

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def get_known_license_texts() -> list[tuple[str, str]]:
    """Return (identifier, text) pairs for full licence texts, standard headers and one-line notices."""
    directory = files("clickwake.llm") / "license_texts"
    texts = [
        (file.name.removesuffix(".txt"), file.read_text("utf-8"))
        for file in directory.iterdir()
    ]
    texts += [
        (identifier, f"SPDX-License-Identifier: {identifier}")
        for identifier in {*dict(texts), *_LICENSE_ALIASES}
    ]
    for identifier, aliases in _LICENSE_ALIASES.items():
        notices = product(
            _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_ARTICLES, aliases, ("", "License")
        )
        texts += [(identifier, " ".join(filter(None, parts))) for parts in notices]
    return sorted([*texts, (ALL_RIGHTS_RESERVED, "All rights reserved.")])


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Load the default lookup table, where each row has a ``license`` and a ``text`` or ``canonical_sha256``.

    Add rows to recognise more licences. Long licences, such as the Apache, GNU and Mozilla ones, are listed
    by digest, both in full and without the trailing appendix that copies often omit. Use ``scan_licenses``
    to get the digest of any text.
    """
    texts = pa.table(list(zip(*get_known_license_texts())), ["license", "text"])
    with (files("clickwake.llm") / "license_digests.csv").open("rb") as file:
        digests = csv.read_csv(file).drop_columns("extent")
    return spark.createDataFrame(
        pa.concat_tables([texts, digests], promote_options="default")
    )


def read_license_texts(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``license`` and ``text`` from a directory with one file per licence, such as the SPDX License List."""
    texts = spark.read.text(directory, wholetext=True)
    return texts.select(
        F.regexp_replace("_metadata.file_name", r"\.txt$", ""), "value"
    ).toDF("license", "text")
