"""A character-by-character CSV reader stating the upload rules, sharing no
code with the library."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq

COLUMNS = ("specimen_id", "lot", "culm_len", "culm_wid", "bract_len", "bract_wid", "class")


def fields(text: str):
    out, start, i = [], 0, 0
    while True:
        if i == len(text) or text[i] == ",":
            raw = text[start:i]
            quoted = len(raw) >= 2 and raw[0] == raw[-1] == '"'
            out.append(raw[1:-1].replace('""', '"') if quoted else raw or None)
            if i == len(text):
                return out
            start = i + 1
        elif text[i] == '"' and (close := text.find('"', i + 1)) > 0:
            i = close
        i += 1


def records(folder: str):
    """{(file, line_no): (line, n_fields, {column: value})}."""
    rows = pq.read_table(os.path.join(folder, "specimen_csv.parquet")).to_pylist()
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    out = {}
    for name, lines in files.items():
        header = None
        for no in sorted(lines):
            text = lines[no]
            if text.endswith("\r"):
                text = text[:-1]
            if no == 1:
                header = fields(text[1:]) if text.startswith("\ufeff") else fields(text)
                continue
            if text == "":
                continue
            f = fields(text)
            pos = {h: i for i, h in reversed(list(enumerate(header)))}
            vals = {c: (f[pos[c]] if c in pos and pos[c] < len(f) else None) for c in COLUMNS}
            out[(name, no)] = (lines[no], len(f), vals)
    return out


def is_int64(s):
    return s is not None and re.fullmatch(r"[+-]?[0-9]+", s) is not None and -(2**63) <= int(s) < 2**63


def plain_double(s):
    if s is None:
        return None
    t = s.strip(" ")
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None
