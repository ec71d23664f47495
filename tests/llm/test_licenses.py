"""Tests for license detection."""

import re
import textwrap
from itertools import pairwise

import pytest

from dailybars.llm.license_templates import TEMPLATES
from dailybars.llm.licenses import scan_licenses
from tests.builders import collect_sorted
from tests.llm.corpus import documents, random_text


def dice(left, right):
    x, y = (set(pairwise(re.findall(r"\w+", text))) for text in (left, right))
    return 2 * len(x & y) / (len(x) + len(y))


def test_scan_with_size_pruning_matches_brute_force(spark):
    templates = [
        (f"T{size:02}", random_text(size, size, vocabulary=4))
        for size in (2, 3, 5, 8, 13, 30)
    ]
    texts = [random_text(seed, seed % 25, vocabulary=5) for seed in range(300)]
    best_matches = [
        min((-dice(text, license_text), name) for name, license_text in templates)
        for text in texts
    ]
    expected = [
        (i, name, -score) if -score >= 0.6 else (i, None, None)
        for i, (score, name) in enumerate(best_matches)
    ]
    assert (
        collect_sorted(
            scan_licenses(documents(spark, texts), templates, 0.6),
            "doc_id",
            "license",
            "dice",
        )
        == expected
    )
    assert 30 < sum(name is not None for _, name, _ in expected) < 270


def test_each_template_matches_only_its_own_license(spark):
    result = collect_sorted(
        scan_licenses(documents(spark, (text for _, text in TEMPLATES))),
        "doc_id",
        "licenses",
    )
    assert [licenses for _, licenses in result] == [[name] for name, _ in TEMPLATES]


def test_detects_licenses_as_lines_paragraphs_and_whole_files(spark):
    grant, full_text = [text for name, text in TEMPLATES if name == "MIT"][-2:]
    texts = [
        f"MIT License\n\nCopyright (c) 2024 A Made-Up Holder\n\n{full_text.upper()}",
        f"{random_text(1, 20_000)}\n\n// {grant.replace(' ', '  ').replace('merge', 'join')}\n\n{random_text(2, 50)}",
        f"Copyright 2020 Nobody. All rights reserved.\n{random_text(3, 50)}\nReleased under the ISC Licence",
        "We talked about the MIT License and all the rights that it has reserved.",
        None,
    ]
    result = collect_sorted(
        scan_licenses(documents(spark, texts)), "doc_id", "licenses"
    )
    assert [licenses for _, licenses in result] == [
        ["MIT"],
        ["MIT"],
        ["ISC", "LicenseRef-All-Rights-Reserved"],
        [],
        [],
    ]


def as_comment(license_text, marker):
    """Format a license as a wrapped source comment, with one paragraph per clause and `marker` on every line."""
    paragraphs = (
        textwrap.fill(paragraph, 60)
        for paragraph in re.split(r"\n\n|\n(?=\d\. )", license_text)
    )
    return textwrap.indent("\n\n".join(paragraphs), marker, lambda line: True)


@pytest.mark.parametrize("marker", ["", " * ", "# "])
def test_detects_multi_paragraph_license_in_middle_of_file(spark, marker):
    longest_templates = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))
    texts = (
        f"{random_text(1, 500)}\n{as_comment(license_text, marker)}\n{random_text(2, 500)}"
        for license_text in longest_templates.values()
    )
    result = collect_sorted(
        scan_licenses(documents(spark, texts)), "doc_id", "licenses", "dice"
    )
    assert result == [(i, [name], 1.0) for i, name in enumerate(longest_templates)]


def test_detects_notice_among_other_sentences_on_same_line(spark):
    texts = [
        f"{random_text(1, 30)}. Released under the MIT License. {random_text(2, 30)}.",
        "It is a pity. Nobody here knows whether the old tool was ever released under the MIT License or not.",
    ]
    assert collect_sorted(
        scan_licenses(documents(spark, texts)), "doc_id", "licenses"
    ) == [(0, ["MIT"]), (1, [])]


@pytest.mark.parametrize("templates", [[], [("Short", "word")]])
def test_no_matches_without_usable_templates(spark, templates):
    assert (
        collect_sorted(
            scan_licenses(documents(spark, ["word", "two words"]), templates), "license"
        )
        == [(None,)] * 2
    )


def test_plan_has_no_shuffles_joins_or_python_udfs(spark, odd_corpus, capsys):
    scan_licenses(spark.read.parquet(f"{odd_corpus}/documents.parquet")).explain()
    assert not re.search("Exchange|Join|Python|Arrow", capsys.readouterr().out)
