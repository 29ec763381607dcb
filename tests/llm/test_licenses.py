import re

import pytest

from cohortlab.llm.licenses import BASE_NOTICES, evaluate, license_notices, license_report


@pytest.mark.parametrize(
    "expression, licenses, restriction",
    [
        ("MIT", ["mit"], 0.1),
        ("GPL-3.0-only OR MIT", ["gpl-3.0-only", "mit"], 0.1),
        ("MIT AND GPL-2.0+", ["mit", "gpl-2.0+"], 0.7),
        ("MIT OR GPL-2.0 AND CC-BY-NC-4.0", ["mit", "gpl-2.0", "cc-by-nc-4.0"], 0.1),
        ("(MIT OR GPL-2.0) AND CC-BY-NC-4.0", ["mit", "gpl-2.0", "cc-by-nc-4.0"], 0.9),
        ("GPL-2.0-only WITH Classpath-exception-2.0", ["gpl-2.0-only"], 0.4),
        ("GPL-2.0 WITH Classpath-exception-2.0 AND AGPL-3.0", ["gpl-2.0", "agpl-3.0"], 0.8),
        ("MIT. This file is short", ["mit"], 0.1),
        ("MIT OR", ["mit"], 0.1),
        ("(MIT OR (", ["mit"], 0.1),
        ("(MIT", ["mit"], 0.1),
        ("Some-Own-License", ["some-own-license"], 1.0),
    ],
)
def test_expressions(expression, licenses, restriction):
    assert evaluate(expression) == (licenses, restriction)


@pytest.mark.parametrize("text", ["", "OR MIT", ")", "(", "***"])
def test_no_expression(text):
    assert evaluate(text) is None


def test_notices_and_tags(spark):
    rows = [
        (1, "// SPDX-License-Identifier: GPL-2.0 OR Apache-2.0\nint x; // All rights  reserved-"),
        (2, "CC BY CC-BY-NC 4.0, the GNU Lesser General Public License"),
        (3, None),
        (4, ""),
        (5, "general publicé license; call rights reserved"),
        (6, "word " * 200_000 + "ALL RIGHTS RESERVED"),
        (6, "word " * 200_000 + "ALL RIGHTS RESERVED"),
        (7, "spdx license identifier"),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, labels string")
    found = {r.doc_id: r for r in license_report(docs).collect()}
    assert found[1][1:] == (15, 1, 12, 12, "reserved", "apache-2.0,gpl-2.0,reserved", 1.0)
    assert found[2][1:] == (13, 3, 0, 10, "cc-by,gpl", "cc-by,cc-by-nc,gpl,lgpl", 0.9)
    assert found[3][1:] == found[4][1:] == (0, 0, None, None, "", "", 0.0)
    assert found[5][2:] == (0, None, None, "", "", 0.0)
    assert found[6][1:5] == (200_003, 1, 200_000, 200_000)
    assert found[7][1:] == (3, 0, None, None, "", "", 0.0)
    assert license_report(docs).count() == len(rows) and license_report(docs.limit(0)).count() == 0


def test_a_notice_inside_a_longer_one_does_not_restrict(spark):
    docs = spark.createDataFrame([("under the Lesser General Public License",)], "text string")
    assert docs.select(license_notices("text").restriction).first()[0] == 0.4


def test_base_notices_equal_a_search_at_every_word(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = {r.doc_id: r for r in license_report(docs).collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for i in range(len(words)) for phrase, label in BASE_NOTICES.items() if words[i : i + phrase.count(" ") + 1] == phrase.split()]
        expected = (len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None)
        assert found[doc_id][1:5] == expected
