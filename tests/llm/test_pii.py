"""Tests for PII detection. All addresses, numbers and keys are synthetic."""

import random
import re
import time
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.llm import pii_rules
from tallyfit.llm.pii import (
    BootstrapConfig,
    find_mentions,
    find_personal_data,
    learn_patterns,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_luhn_valid(match):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(
            doubled[d] if n % 2 else d
            for n, d in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19 and is_luhn_valid(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = ["a", "@", "@b.c", ".", " ", "-", "+", "+1", "(", "0", "255", "256", "1.2"]
FRAGMENTS += ["é", "😀", "٣", "4111 1111", "1111 1111", "4111111111111111", "10.0.0.1"]


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_rule_spans_match_reference_regexes(text):
    assert pii_rules.find_rule_spans(text) == find_reference_spans(text)


def test_long_runs_are_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ["a", "1", "a@", "@a.b@", "1.", "+1 ", "_-"]:
        text = fragment * 100_000
        list(pii_rules.find_other_identifiers(text, pii_rules.find_rule_spans(text)))
        list(pii_rules.known_values(text, bool))
    assert pii_rules.find_rule_spans("0" * 9000 + ".1.1.1") == [("ip", 0, 9006)]
    assert time.process_time() - start_time < 10


def make_bootstrap_corpus():
    """Build a corpus that requires multiple bootstrapping steps.

    The seed emails yield the pattern "write to". The handles it extracts yield the pattern
    "alias", which is the only one that extracts ``far_777``.
    """
    rng = random.Random(0)
    phrases = [f"write to user{n}@example.org" for n in range(12)]
    phrases += [f"write to handle_{n}" for n in range(5)] + [
        f"alias handle_{n}" for n in range(5)
    ]
    phrases += ["alias far_777", "😀 far_777"]
    phrases += [f"order AB-1000{n}" for n in range(8)]
    phrases += (
        [f"the 10.0.0.{n}" for n in range(8)] + ["the X-ray9000"] + ["the end"] * 60
    )
    phrases += ["spam sam@example.org"] * 20 + ["spam item_12345"]
    return [
        (n, f"{generate_text(rng, 5)} {phrase}, {generate_text(rng, 5)}")
        for n, phrase in enumerate(phrases)
    ]


def test_learned_patterns_find_unseen_identifiers_without_false_positives(spark):
    rows = make_bootstrap_corpus()
    texts = dict(rows)
    learned_counts = Counter()
    for doc_id, spans in find_personal_data(make_documents_df(spark, rows)).collect():
        assert [span[:3] for span in spans if span.by_rule] == find_reference_spans(
            texts[doc_id]
        )
        learned_counts.update(
            (s.kind, texts[doc_id][s.start : s.end]) for s in spans if not s.by_rule
        )
    expected = ["far_777", *(f"handle_{n}" for n in range(5))]
    assert learned_counts == {("email_like", value): 2 for value in expected}


def test_high_confidence_patterns_extract_values_of_any_format(spark):
    # These passwords, numbers and keys are synthetic test data.
    rng = random.Random(1)
    keys = ["".join(rng.sample("0123456789abcdef", 16)) for _ in range(12)]
    training_texts = [f"password {key}" for key in keys]
    training_texts += [f"call me +1 555 010 00{n:02} tonight" for n in range(12)] + [
        "it is so"
    ] * 9
    expected = {
        "My Password: Swordfish.": ["Swordfish"],
        "İ said (Swordfish) again": ["Swordfish"],
        "password=xyzzy": ["xyzzy"],
        "password abc123def/GHI+jkl/9== then": ["abc123def/GHI+jkl/9=="],
        "call me 555 123 4567, please": ["555 123 4567"],
        "try (555) 765 4321 tonight": ["(555) 765 4321"],
        "a password is needed": [],
        "room 555 000 1111": [],
    }
    texts = [*expected, *training_texts]
    spans_by_doc = dict(
        find_personal_data(make_documents_df(spark, list(enumerate(texts)))).collect()
    )
    values_by_text = {
        text: [text[s.start : s.end] for s in spans_by_doc[n]]
        for n, text in enumerate(texts)
    }
    assert {text: values_by_text[text] for text in expected} == expected
    assert [len(values_by_text[text]) for text in training_texts] == [1] * 24 + [0] * 9


def test_confidence_decays_with_each_bootstrap_step(spark):
    docs = make_documents_df(spark, make_bootstrap_corpus())
    mentions = find_mentions(docs)

    def get_confidences(config):
        patterns_df, _ = learn_patterns(docs, mentions, config)
        return {row.pattern: row.confidence for row in patterns_df.collect()}

    first_step = get_confidences(BootstrapConfig(max_steps=1))
    last_step = get_confidences(BootstrapConfig())
    assert "write to _" in first_step and "alias _" not in first_step
    assert 1 > last_step["write to _"] > last_step["alias _"] >= 0.5
    assert not {"the _", "order _", "spam _"} & last_step.keys()


def test_returns_spans_for_edge_case_and_duplicate_rows(spark):
    mixed_pii = "+1 (555) 010-0000 a@b.cd 4111-1111-1111-1111 x 1.2.3.4@e.fg 1.2.3.999"
    rows = EDGE_CASE_ROWS + [(9005, mixed_pii), (9005, mixed_pii), (None, mixed_pii)]
    actual = find_personal_data(make_documents_df(spark, rows)).collect()
    assert Counter(
        (doc_id, tuple(span[:3] for span in spans)) for doc_id, spans in actual
    ) == Counter((doc_id, tuple(find_reference_spans(text))) for doc_id, text in rows)


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).count() == 0
