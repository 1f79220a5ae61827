"""Test base PII spans against a regex reference, and test context-based PII discovery.

All addresses, numbers and credentials in this module are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re
import time

from tallyhouse.llm.identifiers import find_base_spans, mask_spans, mentions
from tallyhouse.llm.pii import find_pii, redact_pii
from tallyhouse.llm.queries import personal_data
from tallyhouse.operators.frames import literal_table
from tests.compare import collect_sorted_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    stored,
    with_conflicting_columns,
)


def passes_luhn(digits: str) -> bool:
    doubled = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


PII_DEFINITIONS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 8 <= len(digits) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_DEFINITIONS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def collect_discovered_pii(docs, **options) -> set[tuple[str, str]]:
    rows = find_pii(docs, **options).collect()
    return {
        (span.kind, row.text[span.start : span.end])
        for row in rows
        for span in row.pii
        if not span.is_base
    }


def test_base_spans_match_reference():
    rng, kinds = random.Random(0), set()
    fragments = [
        *"a_.@+-() 😀٣",
        "0",
        "1",
        ".1",
        ".0255",
        ".256",
        "b.c",
        "@b.c",
        "4111",
        "1111",
        "0000",
        "+49",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        assert find_base_spans(text) == reference_spans(text), text
        kinds.update(span.kind for span in find_base_spans(text))
    assert kinds == PII_DEFINITIONS.keys()


def test_scans_long_repetitive_input_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "a.", "1.", "1 ", "a1", "+1", "1-a", "a@", "token="):
        mentions(fragment * 100_000 + "é")
    assert time.process_time() - start_time < 20


def test_bootstrapping_discovers_new_identifiers_over_multiple_rounds(
    spark, as_if_huge
):
    texts = [f"please ring me on +1 555 010 {1000 + n} today" for n in range(30)]
    first_round = [f"555-020-{1000 + n}" for n in range(20)]
    texts += [f"you may ring me on {number} soon" for number in first_round] + [
        f"our front desk {n} opens" for n in first_round
    ]
    texts += [
        "the front desk (555) 030-9999 opens",
        "ring me on 2024-05-17 please",
        "part 555-040-1234 is sold out",
    ]
    docs = documents(spark, enumerate(texts + [texts[0]] * 40))
    assert collect_discovered_pii(docs, rounds=1) == {
        ("phone", number) for number in first_round
    }
    assert collect_discovered_pii(docs) == {
        ("phone", number) for number in (*first_round, "(555) 030-9999")
    }


def test_learns_new_kind_from_custom_seeds_and_ignores_ambiguous_patterns(spark):
    badges = [f"EMP-{7000 + n}" for n in range(25)]
    texts = [
        f"{random_text(n, 3)} staff badge {badge} {random_text(-n, 3)}"
        for n, badge in enumerate(badges)
    ]
    texts += [
        f"as of {value} we"
        for n in range(10, 25)
        for value in (f"10.0.0.{n}", f"2024-01-{n}")
    ]
    texts.append("as of 777888 we")
    seeds = literal_table(
        spark, [("badge", badge) for badge in badges[:10]], "kind STRING, value STRING"
    )
    assert collect_discovered_pii(documents(spark, enumerate(texts)), seeds=seeds) == {
        ("badge", badge) for badge in badges
    }


def test_discovers_other_identifier_formats_from_email_context(spark):
    unseen = ["@ann_lee", "ann@intranet", "U-778812"]
    values = [*(f"user{n}@example.org" for n in range(12)), *unseen, "noon", "v1.2.30"]
    docs = documents(
        spark, [(n, f"write to me at {value} thanks") for n, value in enumerate(values)]
    )
    assert collect_discovered_pii(docs) == {("email", value) for value in unseen}


def test_redacts_sensitive_field_values_in_any_format(spark):
    expected = {
        "password: correcthorse": "password: [SECRET]",
        "(passwd=grüne!Wiese), passport: ABCDEFG.": "(passwd=[SECRET]), passport: [NATIONAL_ID].",
        'secret = "battery staple" ends': 'secret = "[SECRET]" ends',
        "token: abc123!tail": "token: [SECRET]",
        "a password: required": "a password: [SECRET]",
        "note: required reading": "note: required reading",
    }
    redacted = redact_pii(documents(spark, enumerate(expected)))
    assert collect_sorted_rows(redacted.select("doc_id", "text")) == list(
        enumerate(expected.values())
    )


def test_redacts_custom_seeds_in_any_format(spark):
    expected = {
        "ask Ann Lee or Zoë": "ask [NAME] or [NAME]",
        "bluebird, bluebird": "[PROJECT], [PROJECT]",
        "bluebirds and Ann Leeds": "bluebirds and Ann Leeds",
        None: None,
    }
    seed_rows = [
        ("name", "Ann Lee"),
        ("name", "Zoë"),
        ("project", "bluebird"),
        ("name", ""),
        ("name", None),
    ]
    seeds = literal_table(spark, seed_rows, "kind STRING, value STRING")
    redacted = redact_pii(documents(spark, enumerate(expected)), seeds)
    assert collect_sorted_rows(redacted.select("doc_id", "text")) == list(
        enumerate(expected.values())
    )


def test_masking_repeats_until_no_pii_remains():
    text = "call +1 555 010 7713 97.51.17.173 or a.1.2.3.4@example.org"
    assert mask_spans(text, find_base_spans(text)) == "call [PHONE] [IP] or [EMAIL]"


def test_detection_and_redaction_handle_edge_case_rows(spark):
    filler = random_text(1, 100_000)
    pii_rows = [
        (50, "😀 ann@example.org"),
        (50, "😀 ann@example.org"),
        (None, f'{filler} token = "a1b2c3d4" end'),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*enumerate(EDGE_CASE_TEXTS), *pii_rows, (51, "again a1b2c3d4")]
        ),
        "pii",
    )
    annotated = find_pii(docs)
    spans = annotated.selectExpr("doc_id", "inline(pii)").select(
        "doc_id", "kind", "start", "end"
    )
    assert collect_sorted_rows(spans) == [
        *[(50, "email", 2, 17)] * 2,
        (51, "secret", 6, 14),
    ] + [(None, "secret", len(filler) + 10, len(filler) + 18)]
    assert annotated.where("size(pii) = 0").count() == len(EDGE_CASE_TEXTS)
    assert_conflicting_columns_preserved(annotated)

    redacted = redact_pii(docs)
    assert redacted.dtypes == docs.dtypes
    assert collect_sorted_rows(redacted.select("doc_id", "text")) == [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "😀 [EMAIL]")] * 2,
        (51, "again [SECRET]"),
        (None, f'{filler} token = "[SECRET]" end'),
    ]
    assert redact_pii(documents(spark, [])).collect() == []


def test_personal_data_report_matches_reference(spark, sample_dir):
    rows_by_id = {row.doc_id: row for row in personal_data(spark, sample_dir).collect()}
    docs = stored(sample_dir, "documents")
    assert len(rows_by_id) == len(docs)
    for doc in docs:
        row, spans = rows_by_id[doc["doc_id"]], reference_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert [row[f"n_{kind}"] for kind in PII_DEFINITIONS] == [
            serialized.count(kind) for kind in PII_DEFINITIONS
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
    assert any("likely_" in row.spans for row in rows_by_id.values())
