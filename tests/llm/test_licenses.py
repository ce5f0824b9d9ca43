"""Tests for license detection: normalization, non-matches and execution without Python UDFs."""

from __future__ import annotations

import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from cagewatch.llm.license_texts import FULL_TEXT_DIGESTS, LICENSE_TEXTS
from cagewatch.llm.licenses import scan_licenses
from cagewatch.llm.queries import document_licenses
from tests.llm.corpus import documents, edge_case_rows, read_sample_rows

MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]

# Location of the full license texts on Debian and its derivatives.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def _detect_licenses(spark, texts: list[str], **options: object) -> list[tuple]:
    rows = scan_licenses(documents(spark, enumerate(texts)), **options).collect()
    return [(row.license, row.licenses) for row in sorted(rows)]


def test_ignores_formatting_and_spelling_variants(spark):
    # The copyright holders are fictional.
    variants = {
        MIT.upper(): "MIT",
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019 Ada Example\r\n{MIT}": "MIT",
        textwrap.indent(textwrap.fill("© 2020 Example Ltd", 30) + MIT, " * "): "MIT",
        MIT.replace("copyright notice", "\ncopyright notice").replace('"', "“"): "MIT",
        MIT.replace("sublicense", "sub-licence").replace(" and ", " & "): "MIT",
        MIT.replace("COPYRIGHT HOLDERS", "COPYRIGHT\nOWNERS"): "MIT",
        "\n".join(MIT.split()): "MIT",
        f"Copyright The Example Authors\nAll rights reserved.\n{BSD}": "BSD-3-Clause",
        re.sub(r"(?m)^\d\.", "  -", BSD): "BSD-3-Clause",
        LICENSE_TEXTS["Apache-2.0"].replace("http:", "https:"): "Apache-2.0",
        **{text: name for name, text in LICENSE_TEXTS.items()},
    }
    assert [name for name, _ in _detect_licenses(spark, list(variants))] == list(
        variants.values()
    )


def test_modified_license_text_does_not_match(spark):
    texts = [
        MIT.replace("free of charge", "for a fee"),
        MIT + "Commercial use is forbidden.",
        MIT[:-40],
        "Not released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
    ]
    assert _detect_licenses(spark, texts) == [(None, [])] * len(texts)


def test_detects_notices_on_any_line(spark):
    text = (
        "Licensed under CC BY-NC 4.0.\n"
        + "text\n" * 20_000
        + "# released under the MIT licence"
    )
    assert _detect_licenses(spark, [text]) == [(None, ["CC-BY-NC-4.0", "MIT"])]


def test_reports_all_licenses_with_same_normalized_text(spark):
    known_licenses = {
        "B": ["House rules apply"],
        "A": ["house-rules apply!"],
        "Blank": ["..."],
    }
    actual = _detect_licenses(
        spark, ["HOUSE RULES APPLY", "", MIT], known=known_licenses
    )
    assert actual == [("A", ["A", "B"]), (None, []), (None, [])]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="The system has no licence texts."
)
def test_detects_long_licenses_with_or_without_appendix(spark):
    expected = {}
    for name in FULL_TEXT_DIGESTS:
        text = (
            SYSTEM_LICENSES / (name.removesuffix(".0") if "GPL" in name else name)
        ).read_text()
        expected |= {
            text: name,
            "".join(text.partition(END_OF_TERMS)[:2]): name,
            textwrap.indent(text.replace("License", "LICENCE"), "# "): name,
            text.replace(" not ", " ", 1): None,
        }
    assert [name for name, _ in _detect_licenses(spark, list(expected))] == list(
        expected.values()
    )


def test_matches_license_by_previously_scanned_digest(spark):
    digest = scan_licenses(documents(spark, [(1, "House rules apply")])).first().digest
    actual = _detect_licenses(
        spark, ["house-rules apply!", MIT], known_digests={"A": [digest]}
    )
    assert actual == [("A", ["A"]), (None, [])]


def test_edge_case_rows_produce_one_result_per_document(spark, odd_docs):
    actual = scan_licenses(odd_docs).collect()
    assert len(actual) == len(set(edge_case_rows()))
    assert {
        row.doc_id for row in actual if row.digest == hashlib.sha256().hexdigest()
    } == {1, 2, 3}
    assert not any(row.license or row.licenses for row in actual)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_scans_sample_corpus_without_python_udfs(spark, sample_dir, capsys):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = {
        row["doc_id"]: [
            name for line, name in notices.items() if line in row["text"].split("\n")
        ]
        for row in read_sample_rows(sample_dir, "documents")
    }
    result_df = document_licenses(spark, sample_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|RDD", plan)
    assert plan.count("Exchange hashpartitioning") == 1
    assert {row.doc_id: row.licenses for row in result_df.collect()} == expected
