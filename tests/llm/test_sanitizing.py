"""Tests for PII sanitization. All addresses, numbers and names are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import array, when

from tests.llm import corpus, plainly
from tests.support import assert_same_rows
from tipsmith.llm import queries, sanitizing, tables
from tipsmith.llm.disclosure import DisclosurePolicy, learn_disclosures
from tipsmith.llm.identifiers import find_mentions
from tipsmith.llm.sanitizing import sanitize
from tipsmith.operators import lookups

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_identifier(kind, value):
    digits = [int(char) for char in value if char.isdigit()]
    luhn_sum = sum(digits[-1::-2]) + sum(
        int("0246813579"[digit]) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def find_expected_identifiers(text):
    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *m.span()) for kind, m in matches if is_valid_identifier(kind, m[0])),
        key=lambda s: s[1],
    )


def terms(text):
    """Yield each term, its start and end offsets, and whether it lies outside all identifiers."""
    spans = find_expected_identifiers(text)
    lowered = text.translate(plainly.ASCII_LOWERCASE_TABLE)
    for m in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered):
        yield m[0], *m.span(), all(
            m.end() <= start or end <= m.start() for _, start, end in spans
        )


def compute_expected_disclosures(texts, policy=DisclosurePolicy()):
    """Yield each disclosing term with its disclosure score and replacement.

    The score is the term's pointwise mutual information (PMI) with an entity divided by that
    entity's information content, maximized over entities.
    """
    term_counts = Counter()
    contexts = defaultdict(dict)
    for doc_idx, text in enumerate(texts):
        tokens = list(terms(text))
        term_counts.update(term for term, *_ in tokens)
        for kind, start, end in find_expected_identifiers(text):
            before = [token for token in tokens if token[2] <= start][-policy.window :]
            after = [token for token in tokens if token[1] >= end][: policy.window]
            window_terms = {
                offset: term
                for term, offset, _, no_overlap in before + after
                if no_overlap
            }
            value = text[start:end].lower()
            entity = re.sub(r"\D", "", value) if kind in ("card", "phone") else value
            for offset, term in window_terms.items():
                contexts[entity].setdefault(
                    (doc_idx, offset), (term, tuple(window_terms.values()))
                )

    def with_prefixes(term):
        return [term, *(f"{term[:n]}*" for n in (4, 2, 1) if n < len(term))]

    total, scores = term_counts.total(), Counter()
    form_counts = Counter(
        form for term in term_counts.elements() for form in with_prefixes(term)
    )
    for occurrences in contexts.values():
        windows_by_form = defaultdict(list)
        for term, window in occurrences.values():
            for form in with_prefixes(term):
                windows_by_form[form].append(window)
        for form, windows in windows_by_form.items():
            if (
                len(set(windows)) >= policy.min_wordings
                or len(windows) == form_counts[form]
            ):
                p_entity = len(occurrences) / total
                p_form = form_counts[form] / total
                p_joint = len(windows) / total
                score = math.log2(p_joint / (p_entity * p_form)) / -math.log2(p_entity)
                scores[form] = max(scores[form], score)
    unsafe_forms = {
        form for form, score in scores.items() if score * policy.strictness >= 1
    }
    for term in unsafe_forms & term_counts.keys():
        yield term, scores[term], next(
            (form for form in with_prefixes(term) if form not in unsafe_forms), None
        )


def find_expected_spans(text, disclosing_terms):
    term_spans = (
        ("term", *span)
        for term, *span, no_overlap in terms(text)
        if no_overlap and term in disclosing_terms
    )
    return sorted(
        [*find_expected_identifiers(text), *term_spans], key=lambda span: span[1]
    )


def format_spans(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


def test_query_matches_reference(spark, larger_dir):
    rows = corpus.read_fixture_rows(larger_dir)
    disclosing_terms = {
        term for term, *_ in compute_expected_disclosures([text for _, text in rows])
    }
    assert disclosing_terms
    expected = []
    for doc_id, text in rows:
        identifier_spans = find_expected_identifiers(text)
        assert identifier_spans or not find_expected_spans(text, disclosing_terms)
        counts = (
            sum(span[0] == kind for span in identifier_spans) for kind in PATTERNS
        )
        digest = sha256(format_spans(identifier_spans).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *counts,
                digest,
                format_spans(find_expected_spans(text, disclosing_terms)),
            )
        )
    assert_same_rows(queries.personal_data(spark, larger_dir).collect(), expected)


def test_linear_time_search_matches_reference_regexes():
    fragments = [*"@@..-+ ()_aé", "x.y", "1", "25", "256", "007", "1.2.3", "+1 555"]
    fragments.append("4111111111111111")
    rng, kind_counts = random.Random(0), Counter()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        assert [
            mention[:3] for mention in find_mentions(text)
        ] == find_expected_identifiers(text)
        kind_counts.update(kind for kind, *_ in find_expected_identifiers(text))
    assert all(kind_counts[kind] > 10 for kind in PATTERNS)
    for adversarial in ("x", "1", "@a", "1 ", "+1(", "0" * 5000 + "256."):
        assert find_mentions(adversarial * (1_000_000 // len(adversarial))) == []


def make_disclosure_docs():
    """Build rows with an email next to two rare words and a phone number in duplicated text."""
    rows = [(i, corpus.generate_text(i, 150)) for i in range(40)]
    rows += [
        (
            i,
            f"{corpus.generate_text(i, 30)} Kaloquist, zebrine {name}@a.example {corpus.generate_text(i - 50, 9)}",
        )
        for i, name in enumerate(["ann", "Ann", "ANN", "ann", "ann", "ann"], 50)
    ]
    rows += [(60 + i, "only quokka knows +1 (555) 010-9999") for i in range(6)]
    rows.append((69, "only who knows may call or ask"))
    return [*rows, (70, "é😀 ask kaloquist."), (71, "call +4222222222222 or 10.0.0.1")]


@pytest.mark.parametrize("shuffled", [False, True])
def test_generalizes_or_removes_disclosing_terms_in_all_documents(
    spark, monkeypatch, shuffled
):
    if shuffled:
        monkeypatch.setattr(tables, "MAX_BROADCAST_ENTRIES", 0)
        monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(sanitizing, "MAX_FILTER_WORDS", 1)
    rows = [
        *make_disclosure_docs(),
        *corpus.make_edge_case_rows(),
        (None, "zebrine"),
        (70, "é😀 ask kaloquist."),
    ]
    docs_df = corpus.make_docs_df(spark, rows)
    disclosures_df = learn_disclosures(docs_df)
    expected = list(compute_expected_disclosures([text or "" for _, text in rows]))
    assert_same_rows(disclosures_df.collect(), expected)
    replacements = {term: replacement for term, _, replacement in expected}
    assert replacements == {"kaloquist": "kalo*", "zebrine": None, "quokka": None}

    result_df = sanitize(docs_df, disclosures_df)
    actual = result_df.collect()
    assert_same_rows(
        [(row.doc_id, [span[:3] for span in row.spans]) for row in actual],
        [
            (doc_id, find_expected_spans(text or "", replacements))
            for doc_id, text in rows
        ],
    )
    texts = {row.doc_id: row.sanitized for row in actual}
    assert " kalo*,  [email] " in texts[50]
    assert texts[60] == "only  knows [phone]"
    assert (texts[70], texts[71]) == ("é😀 ask kalo*.", "call [phone] or [ip]")
    assert all(row.sanitized == (row.text or "") for row in actual if not row.spans)
    corpus.assert_extra_columns_preserved(result_df)


def test_redacts_names_and_generalizes_with_custom_taxonomy(spark):
    rows = [(i, f"{corpus.generate_text(i, 60)} aspirin") for i in range(30)]
    rows += [
        (30 + i, f"{corpus.generate_text(i, 5)} Moon Fever needs lunazol")
        for i in range(3)
    ]

    def get_hypernyms(term):
        return array(when(term.isin("lunazol", "aspirin"), "medicine"))

    docs_df = corpus.make_docs_df(spark, rows)
    policy = DisclosurePolicy(names=["moon fever"], window=2, broader=get_hypernyms)
    actual = (
        sanitize(docs_df, learn_disclosures(docs_df, policy), policy)
        .filter("doc_id = 30")
        .first()
    )
    assert actual.sanitized == f"{corpus.generate_text(0, 5)} [name]  medicine"


def test_handles_empty_input(spark):
    docs_df = corpus.make_docs_df(spark, [])
    assert sanitize(docs_df, learn_disclosures(docs_df)).collect() == []
