"""Test license detection against a brute-force comparison of every passage with every template."""

import random
import re
from itertools import groupby

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import get_executed_plan, collect_sorted_rows
from wattledger.llm.license_templates import TEMPLATES
from wattledger.llm.licenses import PASSAGE_BREAKS, scan_licenses


def bigrams(text: str) -> set[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    return set(zip(words, words[1:]))


def brute_force_license_match(text: str, templates: list[tuple[str, set]]) -> tuple:
    passages = [
        text,
        *(part for pattern in PASSAGE_BREAKS for part in re.split(pattern, text)),
    ]
    known_bigrams = set().union(*(template for _, template in templates))
    line_groups = groupby(
        text.split("\n"),
        lambda line: bool(bigrams(line)) and known_bigrams.isdisjoint(bigrams(line)),
    )
    passages += [
        " ".join(lines) for is_unrelated, lines in line_groups if not is_unrelated
    ]
    best_matches = (
        min(
            (-2 * len(passage & template) / (len(passage) + len(template)), name)
            for name, template in templates
        )
        for passage in map(bigrams, passages)
    )
    matches = sorted(match for match in best_matches if match[0] <= -0.8)
    return (
        (matches[0][1], -matches[0][0], sorted({name for _, name in matches}))
        if matches
        else (None, None, [])
    )


def test_pruning_preserves_all_matches(spark):
    # The corrupted license texts are synthetic test data.
    rng = random.Random(0)
    originals = [text for texts in TEMPLATES.values() for text in texts]

    def corrupt_text(text: str) -> str:
        words = [word for word in text.split(" ") if rng.random() > 0.05]
        return " ".join([*words, random_text(rng, rng.randint(0, len(words) // 2))])

    def generate_document() -> str:
        count = rng.randint(1, 3)
        parts = [
            (
                corrupt_text(rng.choice(originals))
                if rng.random() < 0.7
                else random_text(rng, 30)
            )
            for _ in range(count)
        ]
        return rng.choice(["\n", "\n\n", ". ", " "]).join(parts)

    texts = [generate_document() for _ in range(600)] + originals
    templates = [
        (name, bigrams(text))
        for name, variants in TEMPLATES.items()
        for text in variants
    ]
    expected = [
        (n, *brute_force_license_match(text, templates)) for n, text in enumerate(texts)
    ]
    assert 100 < sum(row[1] is None for row in expected) < 500
    assert (
        collect_sorted_rows(scan_licenses(documents(spark, enumerate(texts))))
        == expected
    )


def test_identifies_notices_and_full_license_texts(spark):
    filler = random_text(random.Random(1), 100_000)
    cases = {
        f"{filler}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Some text. RELEASED UNDER THE MIT LICENCE! More text, and more.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Copyright 2031 Made-Up Ltd. All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Copyright (c) 2031 Made-Up Ltd\n"
        + TEMPLATES["BSD-3-Clause"][0].replace("\n", "\n * "): "BSD-3-Clause",
        "The pilot was licensed under the old rules, with all rights that they gave.": None,
    }
    result_df = scan_licenses(documents(spark, enumerate(cases)))
    assert collect_sorted_rows(result_df, "doc_id", "license") == list(
        enumerate(cases.values())
    )


def test_detects_multi_paragraph_license_in_longer_file(spark):
    rng = random.Random(2)
    longest_variants = {
        name: max(variants, key=len) for name, variants in TEMPLATES.items()
    }
    body = "\n".join(random_text(rng, 12) for _ in range(100))
    files = [
        (
            name,
            "\n".join(
                [body, *(comment_prefix + line for line in text.split("\n")), body]
            ),
        )
        for name, text in longest_variants.items()
        for comment_prefix in ("", "# ", " * ")
    ]
    result_df = scan_licenses(documents(spark, enumerate(text for _, text in files)))
    assert collect_sorted_rows(result_df, "doc_id", "dice") == [
        (n, 1.0) for n in range(len(files))
    ]
    assert all(
        files[n][0] in names
        for n, names in collect_sorted_rows(result_df, "doc_id", "licenses")
    )


def test_handles_edge_case_rows_and_ties(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (1, "free to use"),
        (1, "free to use"),
        (1, None),
        (None, "free to use"),
    ]
    result_df = scan_licenses(
        documents(spark, rows), {"B": ["Free to use"], "A": ["free, to use"]}
    )
    expected_match = ("A", 1.0, ["A"])
    unmatched_rows = [(n, None, None, []) for n, _ in rows[: len(EDGE_CASE_TEXTS)]]
    assert collect_sorted_rows(result_df) == [
        (None, *expected_match),
        (1, *expected_match),
        *unmatched_rows,
    ]
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_executed_plan(result_df)
    )


@pytest.mark.parametrize(("rows", "templates"), [([], TEMPLATES), ([(1, "a b")], {})])
def test_handles_empty_input_or_no_templates(spark, rows, templates):
    assert collect_sorted_rows(scan_licenses(documents(spark, rows), templates)) == [
        (n, None, None, []) for n, _ in rows
    ]
