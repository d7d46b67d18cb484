"""License templates against plain searches, on texts made up here."""

import random
import re

import pytest

from ledgerstar.llm.queries import licensed_documents
from ledgerstar.llm.license_scan import PHRASES, TEMPLATES, Automaton, license_matches, license_words, parsed

DOCS = "doc_id long, text string, n_words string, matches int, label string"


def pattern(template):
    """The template as a regular expression over words of one letter."""
    made = re.sub(r"\{\{(\d+)-(\d+)\}\}", r"\\w{\1,\2}", template.replace("[[", "(?:").replace("]]", ")?"))
    return made.replace(" ", "")


def longest(template, text, first):
    ends = [end for end in range(len(text), first, -1) if re.fullmatch(pattern(template), text[first:end])]
    return ends[0] - first if ends else None


def test_matches_equal_those_of_regular_expressions():
    draw = random.Random(3)
    templates = ["a b", "a [[b]] c", "a [[b [[c]] ]] {{0-3}} d", "[[a]] b {{2-2}} a", "b {{1-4}} [[c]]", "a {{0-2}} b {{0-2}} c", "d"]
    for _ in range(150):
        text = "".join(draw.choice("abcd") for _ in range(draw.randrange(30)))
        expected = [(t, i, n) for i in range(len(text)) for t, template in enumerate(templates) if (n := longest(template, text, i))]
        assert Automaton(templates).matches(license_words(" ".join(text))) == expected


@pytest.mark.parametrize("template", ["a [[b", "a ]]", "{{0-2}} a", "[[a]]", "a {{3-1}}", ""])
def test_templates_without_clear_meaning_are_refused(template):
    with pytest.raises(ValueError):
        Automaton([template])


def test_every_license_is_found_in_its_own_text():
    automaton = Automaton([t for _, t in TEMPLATES])
    for i, (_, template) in enumerate(TEMPLATES):
        words = [w or b"someone" for w in parsed(template)[0]]
        assert (i, 1, len(words)) in automaton.matches([b"x", *words, b"x"])
        # one word of the wording changed: the place no longer matches whole
        changed = [*words[:-1], b"otherwise"]
        assert (i, 1, len(words)) not in automaton.matches([b"x", *changed, b"x"])


def test_scan_of_odd_texts(spark):
    mit = next(t for label, t in TEMPLATES if label == "MIT" and "hereby" in t).replace("{{1-12}}", "the authors").replace("[[(including the next paragraph)]]", "")
    texts = [None, "", " ,; ", "Gnu GENERAL public-license; the MIT\nLicense", "İ mit license", "mit " * 50_000 + "license", mit]
    rows = [(i, t, "", 0, "") for i, t in enumerate(texts)] + [(3, texts[3], "", 0, "")]
    found = license_matches(spark.createDataFrame(rows, DOCS), [*PHRASES.items(), *TEMPLATES])
    got = sorted((r["doc_id"], r["n_words"], r["covered"], [tuple(m) for m in r["matches"]]) for r in found.collect())
    named = (3, 7, 6, [("gpl", 0, 4), ("mit", 5, 2)])
    size = len(license_words(mit))
    assert got == [
        (0, 0, 0, []), (1, 0, 0, []), (2, 0, 0, []), named, named, (4, 3, 2, [("mit", 1, 2)]),
        (5, 50_001, 2, [("mit", 49_999, 2)]), (6, size, size, [("MIT", 0, size)]),
    ]
    assert license_matches(spark.createDataFrame([], DOCS), TEMPLATES).count() == 0


def test_named_licenses_of_stored_documents(spark, odd):
    found = {r["doc_id"]: r for r in licensed_documents(spark, odd).collect()}
    for row in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect():
        lowered = (row["text"] or "").translate({c: c + 32 for c in range(65, 91)})
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [
            (i, label) for label, phrase in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
        ]
        got = found[row["doc_id"]]
        firsts = [i for i, _ in places]
        assert (got["n_words"], got["n_base"]) == (len(words), len(places))
        assert (got["first_word"], got["last_word"]) == (min(firsts, default=None), max(firsts, default=None))
        assert got["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(got["base_labels"].split(",")) <= set(got["labels"].split(",")) or not places
        assert 0 <= got["score"] <= 1
