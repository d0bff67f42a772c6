"""Dump parsing and serial ids on built lines (including broken ones) and on the tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from ledgerline.plans import jobs

# Made-up dump lines for the test: two dumps of one file, a one-line
# statement file, quotes, commas and parentheses inside text, NULL forms,
# non-ASCII text, a blank line, a truncated line and a line with too few values.
LINES = [
    (1, "a.sql", 1, "insert into T (x, y) values"),
    (2, "a.sql", 2, "('it''s', null),"),
    (3, "a.sql", 3, "('a, (b)', 'null'),"),
    (4, "a.sql", 4, "   "),
    (5, "a.sql", 5, "(12.50, True);"),
    (6, "b.sql", 1, "insert into U (p) values ('Київ');"),
    (7, "a.sql", 1, "INSERT INTO T (y, x) VALUES"),
    (8, "a.sql", 2, "('z', NULL),"),
    (9, "a.sql", 3, "('cut"),
    (10, "a.sql", 4, "('only one');"),
    (11, "b.sql", 2, "insert into U (p) values ('x'')');"),
]

EXPECTED = {
    (2, "x"): "it's", (2, "y"): None, (3, "x"): "a, (b)", (3, "y"): "null",
    (5, "x"): "12.50", (5, "y"): "True", (6, "p"): "Київ", (8, "y"): "z", (8, "x"): None,
    (11, "p"): "x')",
}


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_every_parsed_line_has_all_its_columns(spark, sub):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sub)
    pairs = jobs.run_ingest_insert_dump(spark, folder)
    per_line = {}
    for r in pairs.collect():
        per_line.setdefault(r.line_id, set()).add(r.column_name)
    rows = pq.read_table(os.path.join(folder, "dump_lines.parquet")).to_pylist()
    files = {r["line_id"]: r["file_name"] for r in rows}
    widths = {"Transaction_counterparts.sql": 2, "Customers.sql": 8, "Transactions.sql": 5,
              "Feedback.sql": 5}
    for line_id, cols in per_line.items():
        assert len(cols) == widths[files[line_id]]


def _scan_tuple(text):
    """A hand-written character scanner for one tuple text, or None when it does not parse."""
    s = text.strip()
    if not (s.startswith("(") and s.endswith(")")):
        return None
    vals, i = [], 1
    while True:
        while i < len(s) and s[i] == " ":
            i += 1
        if i >= len(s):
            return None
        if s[i] == "'":
            j, buf = i + 1, []
            while True:
                if j >= len(s):
                    return None
                if s[j] == "'":
                    if j + 1 < len(s) and s[j + 1] == "'":
                        buf.append("'")
                        j += 2
                        continue
                    break
                buf.append(s[j])
                j += 1
            vals.append("".join(buf))
            i = j + 1
        else:
            j = i
            while j < len(s) and s[j] not in ",)":
                j += 1
            tok = s[i:j].strip()
            if not tok or any(c in tok for c in "'( \t"):
                return None
            vals.append(None if tok.lower() == "null" else tok)
            i = j
        while i < len(s) and s[i] == " ":
            i += 1
        if i >= len(s):
            return None
        if s[i] == ",":
            i += 1
            continue
        return vals if (s[i] == ")" and i == len(s) - 1) else None


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_tables_against_a_scanner(spark, sub):
    import re
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sub)
    rows = sorted(pq.read_table(os.path.join(folder, "dump_lines.parquet")).to_pylist(),
                  key=lambda r: r["line_id"])
    head = re.compile(r"^\s*insert\s+into\s+\w+\s*\(([^)]*)\)\s*values", re.I)
    headers, want = {}, {}
    for r in rows:
        line = r["line"]
        if not line.strip():
            continue
        m = head.match(line)
        rest = line[m.end():].strip() if m else None
        if m and rest == "":
            headers[r["file_name"]] = [c.strip() for c in m.group(1).split(",")]
            continue
        if m:
            cols = [c.strip() for c in m.group(1).split(",")]
            if not rest.endswith(";"):
                continue
            body = rest[:-1]
        else:
            cols = headers.get(r["file_name"])
            body = line.strip()
            if not body or body[-1] not in ",;":
                continue
            body = body[:-1]
        vals = _scan_tuple(body)
        if vals is None or cols is None or len(vals) != len(cols):
            continue
        for c, v in zip(cols, vals):
            want[(r["line_id"], c)] = v
    got = {(r.line_id, r.column_name): r.value
           for r in jobs.run_ingest_insert_dump(spark, folder).collect()}
    assert got == want
