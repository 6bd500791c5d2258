"""Test license scanning, including which differences canonicalization ignores or preserves."""

import hashlib
import re
import textwrap
from collections import Counter
from pathlib import Path

import pytest

from basketcast.llm import jobs
from basketcast.llm.license_texts import (
    EQUIVALENT_PHRASES,
    EQUIVALENT_SPELLINGS,
    FILE_HEADERS,
    FULL_TEXTS,
    LONG_LICENSES,
)
from basketcast.llm.licenses import compute_license_digests, scan_licenses
from basketcast.sources.tables import create_local_table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    table,
)

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]
NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}

# Directory and file names of the official license texts on Debian-based systems.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
SYSTEM_NAMES = {
    "BSD-3-Clause": "BSD",
    "GPL-2.0": "GPL-2",
    "GPL-3.0": "GPL-3",
    "LGPL-3.0": "LGPL-3",
}

LICENSE_KEYWORDS = (
    "permission redistribution licensed released distributed this use is may must"
)


def reference_canonical_text(text):
    """Return the canonical form of a text. Only the most common copyright formats are handled."""
    chars = []
    for line in text.lower().split("\n"):
        if notice := re.search(
            r"^\W*copyright (\(c\)|\[)|copyright (\(c\) )?\d{4}", line
        ):
            words = re.split(r"\b", line[notice.end() :])
            while words and words[0] not in LICENSE_KEYWORDS.split():
                del words[0]
            line = line[: notice.start()] + "".join(words)
        chars += filter(str.isalnum, line.replace("&", "and"))
    canonical = "".join(chars)
    for old, new in (EQUIVALENT_SPELLINGS | EQUIVALENT_PHRASES).items():
        canonical = canonical.replace(old, new)
    return canonical.replace("allrightsreserved", "")


def load_license_texts(names):
    """Yield ``(name, text)`` for each license, plus a variant without the appendix if it has one."""
    for name in names:
        text = (SYSTEM_LICENSES / SYSTEM_NAMES.get(name, name)).read_text()
        terms, end_marker, appendix = text.partition("END OF TERMS AND CONDITIONS")
        yield from (
            [(name, text), (name, terms + end_marker)] if appendix else [(name, text)]
        )


def run_license_scan(spark, texts):
    results = scan_licenses(make_documents(spark, texts)).collect()
    return [(row.licenses, row.is_license) for row in sorted(results)]


def test_detects_license_regardless_of_formatting(spark):
    # The copyright holders are fictional.
    commented = textwrap.indent(
        f"(c) 1999 Nobody\nAll rights reserved.\n\n{MIT}", " * "
    )
    variants = [
        f"The MIT Licence (MIT)\n\nCopyright (c) 2020 A. Person\n\n{MIT}\n",
        f"© Example Ltd\nCopyright The Example Authors\n{MIT.upper()}",
        MIT.replace('"', "”")
        .replace("sublicense", "sub-licence")
        .replace(" and ", " & "),
        commented.replace("\n", "\r\n"),
    ]
    assert run_license_scan(spark, variants) == [(["MIT"], True)] * 4


def test_wrapped_license_text_is_not_mistaken_for_copyright_notice(spark):
    bsd_variant = BSD.replace("copyright holder", "copyright owner")
    wrapped = [textwrap.fill(bsd_variant, width) for width in range(16, 100)]
    assert run_license_scan(spark, wrapped) == [(["BSD-3-Clause"], True)] * len(wrapped)


def test_only_entire_texts_paragraphs_and_lines_match(spark):
    near_misses = [
        MIT.replace("free of charge", "for a fee"),
        MIT[:-40],
        "It was never released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        "Copyright 2020 Nobody",
        *EDGE_CASE_TEXTS,
    ]
    assert run_license_scan(spark, near_misses) == [([], False)] * len(near_misses)
    text_with_licenses = f"{generate_text(0, 50_000)}\n\n{MIT}\n\n{generate_text(1, 30)}\nSPDX-License-Identifier: GPL-2.0"
    assert run_license_scan(spark, [text_with_licenses]) == [
        (["GPL-2.0", "MIT"], False)
    ]


def test_detects_licenses_in_realistic_files(spark):
    # The copyright holders are fictional.
    paragraphs = MIT.replace("\nThe above", "\n\nThe above").replace(
        "\nTHE S", "\n\nTHE S"
    )
    one_line = MIT.replace("\n", " ")
    apache = FILE_HEADERS["Apache-2.0"].replace("\nh", "\n\n h")
    code = "\n\nint main() {}"
    bsd_variant = BSD.replace("copyright holder", "copyright\nowner")
    cases = {
        f"# A small tool\n\n{paragraphs}": (["MIT"], False),
        f"Copyright (c) 2020 A. Person {one_line}": (["MIT"], True),
        f"MIT License Copyright (c) 2020 Example, Inc. {one_line}": (["MIT"], True),
        f"Copyright 2020 X. Commercial use is forbidden.\n{paragraphs}": (
            ["MIT"],
            False,
        ),
        f"Notes\nAll rights reserved.\n{bsd_variant}{code}": (["BSD-3-Clause"], False),
        textwrap.indent(f"Copyright 2020 X\n\n{apache}", "// ")
        + code: (["Apache-2.0"], False),
        f"/* tool.c\n{FILE_HEADERS['GPL-3.0']} */{code}": (["GPL-3.0"], False),
        f"# A small tool\n\n{paragraphs} Except on Sundays.": ([], False),
        f"# A small tool\n\n{paragraphs.replace('sell', 'lend')}": ([], False),
    }
    assert run_license_scan(spark, list(cases)) == list(cases.values())


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the system's licence texts"
)
def test_detects_all_long_licenses_from_official_texts(spark):
    names, texts = zip(
        *load_license_texts({name for name, *_ in LONG_LICENSES}), strict=True
    )
    assert len(texts) == len(LONG_LICENSES)
    assert run_license_scan(spark, texts) == [([name], True) for name in names]
    embedded = [
        f"{generate_text(0, 30)}\n{text}\n{generate_text(1, 30)}" for text in texts
    ]
    assert run_license_scan(spark, embedded) == [([name], False) for name in names]


def test_custom_catalog_handles_edge_case_rows(spark):
    texts = [
        ("A", "Do as you like."),
        ("B", "DO AS YOU LIKE"),
        ("C", None),
        (None, "other"),
    ]
    catalog = compute_license_digests(
        create_local_table(spark, texts, "license_id string, text string")
    )
    rows = [(1, "do as you like", None)] * 2 + [(None, None, None), (1, "other", None)]
    actual = scan_licenses(table(spark, rows, DOCUMENTS_SCHEMA), catalog).collect()
    expected = [(1, "A", "B"), (None,), (1,)]
    assert Counter((row.doc_id, *row.licenses) for row in actual) == Counter(expected)
    assert scan_licenses(make_documents(spark, []), catalog).collect() == []


def test_job_detects_notices_without_python_udfs(spark, medium_shop):
    expected = {}
    for row in read_table_rows(medium_shop, "documents"):
        license_ids = {
            license_id
            for notice, license_id in NOTICES.items()
            if notice in row["text"]
        }
        digest = hashlib.sha256(
            reference_canonical_text(row["text"]).encode()
        ).hexdigest()
        rights_reserved = "All rights reserved" in row["text"]
        expected[row["doc_id"]] = (
            digest,
            " AND ".join(sorted(license_ids)) or None,
            rights_reserved,
        )
    scanned = jobs.scan_licenses(spark, medium_shop)
    assert {
        row.doc_id: row[1:] for row in scanned.drop("is_license").collect()
    } == expected
    assert {licenses for _, licenses, _ in expected.values()} >= set(NOTICES.values())
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "HashJoin" in plan and "Python" not in plan and "Arrow" not in plan
