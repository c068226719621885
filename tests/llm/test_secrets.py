"""The combined automaton against each rule's pattern on its own.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re

from hypothesis import given, settings, strategies as st

from pageflow.llm.secrets import BASE_RULES, RULES, find_secrets, scanner, secrets_in_documents

PARTS = st.lists(st.sampled_from([
    "token", "SECRET", "api_key", "apikey", "password", '"', "'", " ", "  ", ":", "=", "==", "\n", "é", ".",
    "AKIA", "AKIA" + "Q7" * 6, "deadbeef", "0123456789abcdef" * 2, "f" * 31, "abc", "Zz9/+-_", "ghp_",
    "-----BEGIN RSA PRIVATE KEY-----", "😀"]), max_size=14).map("".join)


def plain_spans(text, rules=RULES):
    return sorted((m.start(), k, m.end()) for k, r in enumerate(rules) for m in re.finditer(r.pattern, text)
                  if m.end(r.group) - m.start(r.group) >= r.least)


def test_scan_equals_each_pattern_alone():
    scan = scanner()

    @settings(max_examples=1500, deadline=None)
    @given(PARTS)
    def same(text):
        data = text.encode()
        assert [(len(data[:a].decode()), k, len(data[:b].decode())) for a, k, b in scan(data)] == plain_spans(text)

    same()


def test_odd_rows_and_redaction(spark):
    key = "0123456789abcdef" * 2
    rows = [(1, f"é token: '{key}' end", 7), (1, None, 7), (2, "", 7), (None, "nothing here " * 20000 + key, 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, secret_spans int")
    out = find_secrets(df, mask="[secret]").collect()
    assert [r["text"] for r in out] == ["é [secret]' end", None, "", "nothing here " * 20000 + "[secret]"]
    assert [tuple(s) for s in out[0]["secret_spans"]] == [("assign", 2, 42), ("hex", 10, 42)]
    assert out[1]["secret_spans"] == out[2]["secret_spans"] == []
    assert find_secrets(df.limit(0)).count() == 0


def test_documents_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    want = []
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        spans = plain_spans(text or "", BASE_RULES)
        names = ",".join(f"{BASE_RULES[k].kind}:{a}:{b}" for a, k, b in spans)
        want.append((doc_id, *(sum(k == i for _, k, _ in spans) for i in range(3)),
                     hashlib.sha256(names.encode()).hexdigest()))
    got = [tuple(r)[:5] for r in secrets_in_documents(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any(w[1] for w in want)
