"""The Spark line parser against a plain-Python statement of the same rules, on random lines."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wxlake.schemas import HEADER_LINE
from wxlake.sources.observations import parse_observation_lines

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def expected(line: str):
    """One parsed row, or None when the line is dropped."""
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    if line == "" or line == HEADER_LINE:
        return None
    parts = line.split(",")
    fields = []
    for i in range(8):
        f = parts[i] if i < len(parts) else None
        if f is not None and len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1]
        fields.append(f if f else None)
    v = fields[3]
    fields[3] = float(v) if v is not None and NUMBER.fullmatch(v) else None
    return tuple(fields)


field = st.one_of(
    st.sampled_from(["", "VMM00000001", "20200229", "TAVG", "150", "-55", "+7", "12.5", "1O5", "NaN", "abc", "12.5.1",
                     "H", "S", "0700", " 1 ", '"TMAX"', '"', '""', "1e5", "-0", "--"]),
    st.text(alphabet="AZ09 .-+\"\t", max_size=6),
)
line = st.builds(
    lambda fs, bom, cr: ("\ufeff" if bom else "") + ",".join(fs) + ("\r" if cr else ""),
    st.lists(field, min_size=1, max_size=11), st.booleans(), st.booleans(),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=50, max_size=200) | st.just([HEADER_LINE, "", "\r", "\ufeff" + HEADER_LINE]))
def test_parser_matches_rules(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")
    got = sorted((tuple(r)[1:] for r in parse_observation_lines(df, keep=["line_id"]).collect()), key=repr)
    want = sorted((e for e in map(expected, lines) if e is not None), key=repr)
    assert got == want
