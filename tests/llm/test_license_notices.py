"""Licence notices: exact phrases against a plain search, edits against the notice they come from."""

from __future__ import annotations

import random
import re

from citylake.llm.license_notices import NOTICES, PHRASES, find_places, scan_licenses


def _phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for phrase, label in PHRASES:
        p = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i:i + len(p)] == p]
    return len(words), sorted(found)


def test_exact_phrases_equal_a_plain_search(spark):
    texts = [None, "", "...", "Under the MIT License.", "under the mit licenses", "CC-BY-NC cc_by_nc CC BY NC by nc",
             "cc by nc cc by nc", "É under\nthe\tMIT—license under the mit license", "Apache License, Version 2.0 " * 2000]
    out = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for text, row in zip(texts, out, strict=True):
        exact = sorted((p.start, p.label) for p in row.places if p.exact)
        assert (row.n_words, exact) == _phrases(text)


def test_misspelled_notices_are_found_where_they_stand():
    r = random.Random(5)
    for notice, label in NOTICES:
        for _ in range(20):
            at = r.randrange(3, len(notice) - 3)
            changed = notice[:at] + "q" + notice[at + 1:] if notice[at].isalpha() else notice
            places = find_places(f"some words before {changed} and after")[1]
            near = [p for p in places if not p["exact"]]
            assert label in {p["label"] for p in near}, changed
            assert near[0]["start"] == 3 and near[-1]["end"] == 3 + len(changed.split())


def test_misspelled_phrases_need_no_longer_notice():
    labels = lambda text: {p["label"] for p in find_places(text)[1]}
    assert labels("Licensed under the MIT Licence") == labels("available under teh MIT license") == {"mit"}
    assert labels("see the Apache Lisence, Version 2.0") == {"apache-2"} and labels("shared as CC BYY NC") == {"cc-by-nc"}
    assert not labels("sold under the city license") and not labels("shared as CC BY ND") and not labels("Apache Lisence, version 1")


def test_other_versions_and_plain_prose_are_no_notices():
    assert not find_places("licensed under the gnu general public license version 7")[1]
    assert not find_places("she was released under the old bridge and the permission was never granted")[1]
    assert {p["label"] for p in find_places("Licensed under the GNU General Public Licence, version 2")[1]} == {"gpl-2"}


def test_names_of_other_licences_are_no_misspellings():
    for text in ("licensed under the mpl license", "released under the mpl license", "licensed under cc by nd"):
        assert not find_places(text)[1], text


def test_thousands_of_notices_in_one_text():
    words, places = find_places("released under the mit licence and so on. " * 16_000)
    assert words == 16_000 * 8 and [p["start"] for p in places] == list(range(0, words, 8))
