"""Fill-in-the-middle examples against a plain Python version. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from postsift.llm import infilling, queries

MARKERS = ("<P>", "<S>", "<M>")


def _expected(doc_id, text, pattern, percent=100, suffix_first=50):
    text = text or ""
    units = re.findall(pattern, text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or any(marker in text for marker in MARKERS) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _texts():
    rng = random.Random(4)
    fixed = [None, "", "\n", "\n\n\n", "a", "a\n", "\nb", "é\n漢\n😀", "<P>\nb", "x<M", "<S\n>\nc", "\r\n\r\n", "long line " * 9000, "ab\n" * 70_000]
    return fixed + ["".join(rng.choice("ab\n\né漢😀<>PSM \t\r") for _ in range(rng.randrange(1, 60))) for _ in range(400)]


@pytest.mark.parametrize(("units", "pattern"), [("lines", r"[^\n]*\n|[^\n]+"), ("characters", r"(?s).")])
def test_examples_match_plain_python(spark, units, pattern):
    rows = list(enumerate(_texts())) + [(None, "a\nb\nc"), (5, "again\nthe same id")]
    table = spark.createDataFrame([(k, text, "clash", 1) for k, text in rows], "doc_id long, text string, form string, cut int")
    found = infilling.fill_in_middle(table, units, percent=80, suffix_first_percent=30)
    found = found.withColumn("restored", infilling.restore(found.output, found.form)).collect()
    assert sorted(map(repr, ((row.doc_id, *row[1:6]) for row in found))) == \
        sorted(map(repr, ((k, *_expected(k, text, pattern, 80, 30)) for k, text in rows)))
    assert sorted(row.restored for row in found) == sorted(text or "" for _, text in rows)
    assert infilling.fill_in_middle(table.limit(0), units).count() == 0


def test_the_job_digests_outputs_and_restored_texts(spark, tmp_path):
    rows = dict(enumerate(_texts()))
    spark.createDataFrame(list(rows.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in queries.infilling_examples(spark, str(tmp_path)).collect():
        n, form, prefix, middle, output = _expected(row.doc_id, rows[row.doc_id], r"[^\n]*\n|[^\n]+")
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (n, form, prefix, middle)
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((rows[row.doc_id] or "").encode()).hexdigest()
