import pytest

from ebbwatch.llm import licenses, queries
from ebbwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_dataframe,
    generate_text,
    write_tables,
)

LICENSE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "LICENSED UNDER THE APACHE LICENSE,\n * Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "See the GNU General Public License version 2.": "GPL-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
    "All rights were reserved by the license of the general public.": None,
}


def test_detects_every_template_and_notice_at_any_offset(spark, tmp_path):
    cases = [*LICENSE_NOTICES.items()] * 5 + [
        (template.text, template.license) for template in TEMPLATES
    ]
    indexed = enumerate(cases)
    texts = [
        f"{generate_text(i, i % 11)} {text} {generate_text(1, i % 3)}"
        for i, (text, _) in indexed
    ]
    result = queries.license_scan(
        spark, write_tables(tmp_path, documents=list(enumerate(texts)))
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    for row, (text, license) in zip(sorted(result.collect()), cases, strict=True):
        assert [match.license for match in row.matches] == [license] * bool(
            license
        ), text


def test_matches_edited_notices_by_exact_containment(spark):
    notice = generate_text(7, 60)
    texts = [
        f"{generate_text(i, i)} {apply_random_edits(notice, i, i % 12)} end"
        for i in range(100, 160)
    ]

    def bigrams(text):
        return set(zip(text.split(), text.split()[1:]))

    template = LicenseTemplate("Own", "Own", "restricted", notice)
    result = licenses.scan_licenses(
        make_dataframe(spark, list(enumerate(texts))), [template]
    )
    scores = [
        len(bigrams(text) & bigrams(notice)) / len(bigrams(notice)) for text in texts
    ]
    actual = [
        [match.containment for match in row.matches] for row in sorted(result.collect())
    ]
    assert actual == [[score] * (score >= 0.8) for score in scores]


def test_handles_edge_cases_and_reports_most_restrictive_license(spark, nothing_fits):
    two_notices = f"the MIT License {generate_text(1, 50_000)} All rights reserved"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, two_notices),
        (None, "CC0 1.0"),
        (51, "CC0 1.0"),
        (51, "CC0 1.0"),
    ]
    result = licenses.scan_licenses(
        make_dataframe(spark, [*rows, (51, "another text")])
    ).collect()
    assert len(result) == len(rows) + 1
    actual = [
        (row.doc_id or 0, len(row.matches), row.terms) for row in result if row.matches
    ]
    assert sorted(actual) == [
        (0, 1, "public-domain"),
        (50, 2, "reserved"),
        (51, 1, "public-domain"),
        (51, 1, "public-domain"),
    ]


def test_bands_meet_target_recall_and_short_templates_are_rejected(spark):
    bands = licenses.BandingConfig(width=10, rows=3).bands(
        containment=0.8, recall=0.999
    )
    assert 1 - (1 - (8 / 12) ** 3) ** bands >= 0.999
    with pytest.raises(ValueError, match="three words"):
        licenses.scan_licenses(
            make_dataframe(spark, []),
            [LicenseTemplate("X", "X", "reserved", "two words")],
        )
