"""Tests that licence detection ignores formatting but requires the full wording to match."""

import os
import re
import textwrap
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from leasetrail.llm.licence_scan import (
    EQUIVALENT_SPELLINGS,
    build_licence_catalogue,
    scan_licences,
)
from leasetrail.llm.licence_texts import STANDARD_TEXTS, iter_known_licences
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, with_clashing_columns

MIT = STANDARD_TEXTS["MIT"]
BSD = STANDARD_TEXTS["BSD-3-Clause"]


def test_ignores_formatting_copyright_lines_and_spelling_but_not_wording(spark):
    # The copyright holders are fictional.
    bulleted = (
        BSD.replace("1.", "*")
        .replace("2.", "*")
        .replace("3.", "(iii)")
        .replace("HOLDER OR", "OWNER OR")
    )
    respelled = (
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace(" and ", " & ")
    )
    cases = {
        f"MIT License\r\n\r\nCopyright (c) 2021 Some One\r\n\r\n{MIT}": (["MIT"], True),
        textwrap.indent(textwrap.fill(MIT.upper(), 37), " * "): (["MIT"], True),
        f"© 2020 Acme\n{respelled}": (["MIT"], True),
        f"Copyright 1999-2004 Acme.\nAll rights reserved.\n\n{bulleted}": (
            ["BSD-3-Clause"],
            True,
        ),
        STANDARD_TEXTS["BSD-2-Clause"]: (["BSD-2-Clause"], True),
        f"The MIT License (MIT)\n\nCopyright (c) 2015-present jdoe and contributors\n\n{MIT}": (
            ["MIT"],
            True,
        ),
        f"Copyright (c) 2020 J. R. Doe, Acme Co. Ltd. {' '.join(MIT.split())}": (
            ["MIT"],
            True,
        ),
        f"Copyright 2020 Acme {' '.join(MIT.split())}": (["MIT"], True),
        f"BSD 3-Clause License\n\n{BSD.replace('the copyright holder', 'Acme Inc.')}": (
            ["BSD-3-Clause"],
            True,
        ),
        f"Copyright 2020 Acme. Commercial use is forbidden.\n\n{MIT}": ([], False),
        f"Copyright 2020 Acme, commercial use is forbidden\n\n{MIT}": ([], False),
        f"MIT License for schools only\n\n{MIT}": ([], False),
        MIT.replace("free of charge", "for a fee"): ([], False),
        MIT + " The Software shall be used for good.": ([], False),
        "Some prose.\nLicenced under the Apache Licence, v2.0\nMore prose.": (
            ["Apache-2.0"],
            False,
        ),
        "A\nSPDX-License-Identifier: GPL-3.0\nLicensed under CC BY-NC 4.0.": (
            ["CC-BY-NC-4.0", "GPL-3.0"],
            False,
        ),
        f"int x;\n\n{textwrap.indent(STANDARD_TEXTS['MPL-2.0'], '// ')}\n\nint y;": (
            ["MPL-2.0"],
            False,
        ),
        "Title\nThis is not licensed under the MIT License.": ([], False),
    }
    result = sorted(scan_licences(corpus(spark, list(cases))).collect())
    assert [(row.licences, row.is_licence) for row in result] == list(cases.values())


def test_detects_published_full_licence_texts(spark):
    licence_by_filename = {
        "Apache-2.0": "Apache-2.0",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-2.1": "LGPL-2.1",
    }
    licence_by_filename |= {
        "LGPL-3": "LGPL-3.0",
        "MPL-1.1": "MPL-1.1",
        "MPL-2.0": "MPL-2.0",
        "BSD": "BSD-3-Clause",
    }
    paths = {
        licence: Path("/usr/share/common-licenses", name)
        for name, licence in licence_by_filename.items()
    }
    if not all(path.exists() for path in paths.values()):
        pytest.skip("this system does not ship the texts of common licences")
    texts = {
        licence: path.read_text(encoding="utf-8") for licence, path in paths.items()
    }
    cases = {
        textwrap.indent(text, "# ").replace("\n", "\r\n"): [licence]
        for licence, text in texts.items()
    }
    apache = texts["Apache-2.0"]
    cases[apache.replace("[yyyy] [name of copyright owner]", "2021 Acme Inc.")] = [
        "Apache-2.0"
    ]
    cases[apache.partition("APPENDIX")[0]] = ["Apache-2.0"]
    cases[apache.replace("royalty-free", "royalty-bearing")] = False
    result = sorted(scan_licences(corpus(spark, list(cases))).collect())
    assert [row.is_licence and row.licences for row in result] == list(cases.values())


def test_full_table_scan_matches_line_and_paragraph_reference(spark):
    def normalize(text: str) -> str:
        cleaned = re.sub(r"(?<=\d)\.0\b|\bv(ersion)? ?(?=\d)", "", text.lower())
        return "".join(
            EQUIVALENT_SPELLINGS.get(word, word)
            for word in re.findall(r"[^\W_]+", cleaned)
        )

    def detect_licences(text: str) -> list[str]:
        lines = [
            line
            for line in text.split("\n")
            if not re.match(r"(?i)\W*copyright\W+(c\b|\d{4})", line)
        ]
        parts = set(
            map(normalize, ["\n".join(lines), *"\n".join(lines).split("\n\n"), *lines])
        )
        return sorted(
            {licence_by_text[part] for part in parts if part in licence_by_text}
        )

    licence_by_text = {
        normalize(text): licence for licence, text in iter_known_licences()
    }
    path = f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet"
    expected = {
        row["doc_id"]: detect_licences(row["text"])
        for row in pq.read_table(path).to_pylist()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.licences
        for row in scan_licences(spark.read.parquet(path)).collect()
    } == expected


def test_edge_case_rows_with_custom_catalogue(spark):
    custom_licences = [("Own", "Take it."), ("Twin", "take it"), ("Twin", "take it")]
    custom_licences += [(None, "word"), ("Blank", "..."), ("Null", None)]
    texts = [*EDGE_CASE_TEXTS, "TAKE IT!", "TAKE IT!"]
    ids = [*range(len(EDGE_CASE_TEXTS)), None, None]
    result = scan_licences(
        with_clashing_columns(corpus(spark, texts, ids)),
        build_licence_catalogue(spark, custom_licences),
    ).collect()
    assert len(result) == len(EDGE_CASE_TEXTS) + 1
    assert {row.doc_id: row.licences for row in result if row.licences} == {
        None: ["Own", "Twin"]
    }
    assert {row.digest for row in result if row.doc_id in (0, 1, 2)} == {
        sha256(b"").hexdigest()
    }


def test_empty_tables(spark):
    assert scan_licences(corpus(spark, [])).isEmpty()
    assert (
        scan_licences(corpus(spark, [MIT]), build_licence_catalogue(spark, []))
        .first()
        .licences
        == []
    )
